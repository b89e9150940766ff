SELECT CAST(financialid AS INTEGER) AS financialid, statementid, versionid_, sourcepopulateddate_, accountid, originrounding,
       CAST(coalesce(CASE originrounding WHEN '0' THEN CAST(originbalance AS DECIMAL(19,2))
                                         WHEN '1' THEN CAST(originbalance AS DECIMAL(19,2)) * 1000
                                         WHEN '2' THEN CAST(originbalance AS DECIMAL(19,2)) * 100000 END, 0) AS DECIMAL(19,2)) AS scaled_amount
FROM balances
WHERE originbalance IS NULL OR regexp_full_match(originbalance, '-?[0-9]+(\.[0-9]+)?')
