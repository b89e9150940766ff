WITH b AS (
    SELECT CAST(financialid AS INTEGER) AS financialid, statementid, versionid_, sourcepopulateddate_ AS ld, accountid,
           CAST(coalesce(CASE originrounding WHEN '0' THEN CAST(originbalance AS DECIMAL(19,2))
                                             WHEN '1' THEN CAST(originbalance AS DECIMAL(19,2)) * 1000
                                             WHEN '2' THEN CAST(originbalance AS DECIMAL(19,2)) * 100000 END, 0) AS DECIMAL(19,2)) AS amount
    FROM balances
    WHERE (originbalance IS NULL OR regexp_full_match(originbalance, '-?[0-9]+(\.[0-9]+)?'))
      AND sourcepopulateddate_ < TIMESTAMP '2022-08-05 00:00:00'
), pick AS (
    SELECT financialid, statementid, versionid_ FROM b
    QUALIFY row_number() OVER (PARTITION BY financialid, statementid ORDER BY ld DESC, versionid_ DESC) = 1
)
SELECT DISTINCT b.financialid, b.statementid, b.versionid_, b.accountid, b.amount
FROM b JOIN pick USING (financialid, statementid, versionid_)
