-- uses: report_base for two runs
, run1 AS (
    SELECT entityid, financialid, statementid, x AS v
    FROM (SELECT * EXCLUDE (reference_date, cdicode, pkid_, k_entityid, k_statementid, raw_debt, raw_interest,
                            raw_ebitda, rn_debt, rn_netdebt, rn_cover) FROM r1_report) x
),
run2 AS (
    SELECT entityid, financialid, statementid, x AS v
    FROM (SELECT * EXCLUDE (reference_date, cdicode, pkid_, k_entityid, k_statementid, raw_debt, raw_interest,
                            raw_ebitda, rn_debt, rn_netdebt, rn_cover) FROM r2_report) x
)
SELECT * FROM (
    SELECT coalesce(a.entityid, b.entityid) AS entityid,
           coalesce(a.financialid, b.financialid) AS financialid,
           coalesce(a.statementid, b.statementid) AS statementid,
           CASE WHEN a.entityid IS NULL THEN 'added'
                WHEN b.entityid IS NULL THEN 'removed'
                WHEN a.v IS DISTINCT FROM b.v THEN 'changed' END AS change
    FROM run1 a FULL OUTER JOIN run2 b
      ON a.entityid = b.entityid AND a.financialid = b.financialid AND a.statementid = b.statementid
) WHERE change IS NOT NULL
