SELECT CAST(financialid AS INTEGER) AS financialid, statementid, versionid_, sourcepopulateddate_, accountid,
       originrounding, CAST(originbalance AS DECIMAL(19,2)) AS originbalance
FROM balances
WHERE originbalance IS NULL OR regexp_full_match(originbalance, '-?[0-9]+(\.[0-9]+)?')
