-- uses: report_base
SELECT pkid_, entityid, financialid, statementid, statementyear, sourcepopulateddate_, ebitda FROM p12
