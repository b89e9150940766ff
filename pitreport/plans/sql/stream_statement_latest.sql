SELECT DISTINCT pkid_, entityid, financialid, statementid, statementyear, statementmonths, sourcepopulateddate_
FROM statements
QUALIFY rank() OVER (PARTITION BY pkid_ ORDER BY sourcepopulateddate_ DESC) = 1
