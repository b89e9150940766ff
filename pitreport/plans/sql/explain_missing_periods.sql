-- uses: report_base
, y AS (SELECT DISTINCT entityid, financialid, CAST(fnc_year AS INTEGER) AS yr FROM report),
b AS (SELECT entityid, financialid, min(yr) AS lo, max(yr) AS hi FROM y GROUP BY ALL),
g AS (
    SELECT entityid, financialid, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS dates FROM b
    EXCEPT SELECT entityid, financialid, yr FROM y
), c AS (
    SELECT g.*, s.statementid, k.statementid AS rated, s.sourcepopulateddate_ <= k.cutoff AS known, s.statementmonths
    FROM g
    LEFT JOIN statements s ON CAST(s.entityid AS BIGINT) = CAST(g.entityid AS BIGINT)
         AND CAST(s.financialid AS INTEGER) = g.financialid AND s.statementyear = g.dates
    LEFT JOIN skeys k ON CAST(k.entityid AS BIGINT) = CAST(g.entityid AS BIGINT) AND k.statementid = s.statementid
)
SELECT entityid, financialid, dates,
       CASE WHEN count(statementid) = 0 THEN 'no_statement'
            WHEN count(rated) = 0 THEN 'not_in_rating'
            WHEN count(*) FILTER (known) = 0 THEN 'loaded_later'
            WHEN count(*) FILTER (known AND statementmonths = 12) = 0 THEN 'not_12_months'
            ELSE 'superseded' END AS reason
FROM c GROUP BY ALL
