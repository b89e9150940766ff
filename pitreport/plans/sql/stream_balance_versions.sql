SELECT financialid, statementid, versionid_, sourcepopulateddate_
FROM balances
QUALIFY row_number() OVER (PARTITION BY financialid, statementid ORDER BY sourcepopulateddate_ DESC, versionid_ DESC) = 1
