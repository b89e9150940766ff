-- uses: report_base
, y AS (SELECT DISTINCT entityid, financialid, CAST(fnc_year AS INTEGER) AS yr FROM report),
b AS (SELECT entityid, financialid, min(yr) AS lo, max(yr) AS hi FROM y GROUP BY ALL),
g AS (SELECT entityid, financialid, unnest(range(lo, hi + 1)) AS dates FROM b)
SELECT entityid, financialid, CAST(dates AS INTEGER) AS dates FROM g
WHERE NOT EXISTS (SELECT 1 FROM y WHERE y.entityid = g.entityid AND y.financialid = g.financialid AND y.yr = g.dates)
