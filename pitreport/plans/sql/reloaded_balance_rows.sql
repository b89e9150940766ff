SELECT financialid, statementid, versionid_, accountid, originrounding, originbalance,
       count(*) AS copies, count(DISTINCT sourcepopulateddate_) AS loads,
       min(sourcepopulateddate_) AS first_load, max(sourcepopulateddate_) AS last_load
FROM balances
GROUP BY financialid, statementid, versionid_, accountid, originrounding, originbalance
HAVING count(*) > 1
