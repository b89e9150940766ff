WITH lines AS (
    SELECT DISTINCT CAST(financialid AS INTEGER) AS financialid, statementid, versionid_, accountid,
           CAST(coalesce(CASE originrounding WHEN '0' THEN CAST(originbalance AS DECIMAL(19,2))
                                             WHEN '1' THEN CAST(originbalance AS DECIMAL(19,2)) * 1000
                                             WHEN '2' THEN CAST(originbalance AS DECIMAL(19,2)) * 100000 END, 0) AS DECIMAL(19,2)) AS amount
    FROM balances
    WHERE originbalance IS NULL OR regexp_full_match(originbalance, '-?[0-9]+(\.[0-9]+)?')
), totals AS (
    SELECT financialid, statementid, versionid_, accountid, CAST(sum(amount) AS DECIMAL(19,2)) AS total FROM lines GROUP BY ALL
), loads AS (
    SELECT CAST(financialid AS INTEGER) AS financialid, statementid, versionid_, min(sourcepopulateddate_) AS loaded_at
    FROM balances
    WHERE originbalance IS NULL OR regexp_full_match(originbalance, '-?[0-9]+(\.[0-9]+)?')
    GROUP BY ALL
), versions AS (
    SELECT *, lag(versionid_) OVER (PARTITION BY financialid, statementid ORDER BY loaded_at, versionid_) AS before FROM loads
), pairs AS (
    SELECT v.financialid, v.statementid, v.versionid_, v.loaded_at, t.accountid, NULL AS old_total, t.total AS new_total
    FROM versions v JOIN totals t USING (financialid, statementid, versionid_) WHERE v.before IS NOT NULL
    UNION ALL
    SELECT v.financialid, v.statementid, v.versionid_, v.loaded_at, t.accountid, t.total, NULL
    FROM versions v JOIN totals t ON t.financialid = v.financialid AND t.statementid = v.statementid AND t.versionid_ = v.before
), met AS (
    SELECT financialid, statementid, versionid_, accountid, loaded_at, max(old_total) AS old_total, max(new_total) AS new_total
    FROM pairs GROUP BY ALL
)
SELECT financialid, statementid, versionid_, accountid, loaded_at,
       CASE WHEN old_total IS NULL THEN 'added' WHEN new_total IS NULL THEN 'removed' ELSE 'changed' END AS change, old_total, new_total
FROM met WHERE old_total IS DISTINCT FROM new_total
