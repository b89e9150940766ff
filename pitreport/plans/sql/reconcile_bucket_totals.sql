-- uses: report_base
, wl AS (
    SELECT CAST(financialid AS INTEGER) AS fin, statementid, accountid,
           CAST(coalesce(CASE originrounding WHEN '0' THEN originbalance WHEN '1' THEN originbalance * 1000
                                             WHEN '2' THEN originbalance * 100000 END, 0) AS DECIMAL(19,2)) AS amount
    FROM balances_latest
),
wsum AS (
    SELECT w.fin, w.statementid, a.bucket, CAST(sum(a.sgn * w.amount) AS DECIMAL(19,2)) AS total
    FROM wl w JOIN acct_map a USING (accountid) GROUP BY ALL
    UNION ALL
    SELECT w.fin, w.statementid, 'totalbankingdebt', CAST(sum(w.amount) AS DECIMAL(19,2))
    FROM wl w JOIN acct_map a USING (accountid)
    WHERE a.bucket IN ('shorttermbankingdebt', 'longtermbankingdebt') GROUP BY ALL
),
rep_long AS (
    UNPIVOT (SELECT * EXCLUDE (max_versionid_) FROM totals)
    ON inventory, nettradereceivables, tradepayables, totalbankingdebt, shorttermbankingdebt, longtermbankingdebt,
       dividends, interestexpense
    INTO NAME bucket VALUE report_total
),
keys AS (
    SELECT t.entityid, t.financialid, t.statementid, b.bucket
    FROM totals t, (VALUES ('inventory'), ('nettradereceivables'), ('tradepayables'), ('totalbankingdebt'),
                           ('shorttermbankingdebt'), ('longtermbankingdebt'), ('dividends'), ('interestexpense')) b(bucket)
)
SELECT k.entityid, k.financialid, k.statementid, k.bucket, r.report_total, w.total AS warehouse_total
FROM keys k
LEFT JOIN rep_long r ON r.entityid = k.entityid AND r.financialid = k.financialid AND r.statementid = k.statementid AND r.bucket = k.bucket
LEFT JOIN wsum w ON w.fin = k.financialid AND w.statementid = k.statementid AND w.bucket = k.bucket
WHERE r.report_total IS DISTINCT FROM w.total
