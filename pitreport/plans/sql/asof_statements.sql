-- uses: report_base
SELECT pkid_, entityid, financialid, statementid, statementyear, statementmonths, sourcepopulateddate_,
       commonsharecapital, sharepremium, entityversion
FROM anyp
