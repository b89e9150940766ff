WITH loads AS (
    SELECT CAST(financialid AS INTEGER) AS financialid, statementid, sourcepopulateddate_ AS ld, max(versionid_) AS versionid_
    FROM balances
    WHERE originbalance IS NULL OR regexp_full_match(originbalance, '-?[0-9]+(\.[0-9]+)?')
    GROUP BY ALL
), starts AS (
    SELECT * FROM loads
    QUALIFY versionid_ IS DISTINCT FROM lag(versionid_) OVER (PARTITION BY financialid, statementid ORDER BY ld)
)
SELECT financialid, statementid, versionid_, ld AS valid_from,
       lead(ld) OVER (PARTITION BY financialid, statementid ORDER BY ld) AS valid_to
FROM starts
