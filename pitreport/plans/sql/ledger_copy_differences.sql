-- uses: report_base
, latest_version AS (
    SELECT fin, statementid, versionid_ FROM bal
    QUALIFY row_number() OVER (PARTITION BY fin, statementid ORDER BY ld DESC, versionid_ DESC) = 1
),
figures AS (
    SELECT DISTINCT 'history' AS side, fin, statementid, versionid_, accountid, originrounding, cents
    FROM bal SEMI JOIN latest_version USING (fin, statementid, versionid_)
    UNION
    SELECT 'copy', CAST(financialid AS INTEGER), statementid, versionid_, accountid, originrounding, originbalance
    FROM balances_latest
),
scaled AS (
    SELECT DISTINCT side, fin, statementid, versionid_, accountid,
           CAST(coalesce(CASE originrounding WHEN '0' THEN cents WHEN '1' THEN cents * 1000
                                             WHEN '2' THEN cents * 100000 END, 0) AS DECIMAL(19,2)) AS amount
    FROM figures
    WHERE cents IS NOT NULL AND accountid IN (SELECT accountid FROM acct_map)
),
sides AS (
    SELECT fin AS financialid, statementid, versionid_, accountid,
           CAST(sum(amount) FILTER (side = 'history') AS DECIMAL(19,2)) AS history_total,
           CAST(sum(amount) FILTER (side = 'copy') AS DECIMAL(19,2)) AS copy_total
    FROM scaled GROUP BY ALL
)
SELECT financialid, statementid, versionid_, accountid,
       CASE WHEN copy_total IS NULL THEN 'missing' WHEN history_total IS NULL THEN 'extra' ELSE 'differs' END AS status,
       history_total, copy_total
FROM sides WHERE history_total IS DISTINCT FROM copy_total
