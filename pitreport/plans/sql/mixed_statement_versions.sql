-- uses: report_base
, first_loads AS (
    SELECT fin, statementid, versionid_, min(ld) AS balance_load FROM bal GROUP BY ALL
)
SELECT a.e_entityid AS entityid, a.k_financialid AS financialid, CAST(a.k_statementid AS INTEGER) AS statementid,
       CASE WHEN f.balance_load IS NULL THEN 'no_balances'
            WHEN f.balance_load < a.sourcepopulateddate_ THEN 'older_balances' ELSE 'newer_balances' END AS cause,
       a.sourcepopulateddate_ AS statement_load, m.max_versionid_ AS versionid_, f.balance_load
FROM assembled a
LEFT JOIN maxv m ON m.entityid = a.k_entityid AND m.financialid = a.k_financialid AND m.statementid = a.k_statementid
LEFT JOIN first_loads f ON f.fin = m.financialid AND f.statementid = m.statementid AND f.versionid_ = m.max_versionid_
WHERE f.balance_load IS DISTINCT FROM a.sourcepopulateddate_
