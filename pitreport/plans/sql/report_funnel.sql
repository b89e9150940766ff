-- uses: report_base
SELECT * FROM (
    SELECT 1 AS step, 'ratings' AS stage, count(DISTINCT entityid) AS customers, CAST(NULL AS BIGINT) AS statements FROM src_ratings
    UNION ALL
    SELECT 2, 'eligible_ratings', count(DISTINCT entityid), NULL FROM elig
    UNION ALL
    SELECT 3, 'scope', count(DISTINCT entityid), count(DISTINCT (entityid, financialid, statementid)) FROM skeys
    UNION ALL
    SELECT 4, 'balance_version', count(DISTINCT entityid), count(DISTINCT (entityid, financialid, statementid)) FROM maxv
    UNION ALL
    SELECT 5, 'statement_version', count(DISTINCT k_entityid), count(DISTINCT (k_entityid, k_financialid, k_statementid)) FROM anyp
    UNION ALL
    SELECT 6, 'twelve_month_statement', count(DISTINCT k_entityid), count(DISTINCT (k_entityid, k_financialid, k_statementid)) FROM p12
    UNION ALL
    SELECT 7, 'report', count(DISTINCT k_entityid), count(DISTINCT (k_entityid, financialid, k_statementid)) FROM report
)
