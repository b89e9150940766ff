-- uses: report_base
, sc AS (SELECT DISTINCT entityid, financialid, statementid, entityversion FROM skeys),
c AS (
    SELECT k_entityid AS entityid, k_financialid AS financialid, k_statementid AS statementid,
           count(*) AS n_any, count(*) FILTER (WHERE statementmonths = 12) AS n_12
    FROM stc GROUP BY ALL
)
SELECT * FROM (
    SELECT sc.entityid, sc.financialid, sc.statementid,
        CASE WHEN c.n_any IS NULL THEN 'no_statement'
             WHEN c.n_12 = 0 THEN 'not_12_months'
             WHEN NOT EXISTS (SELECT 1 FROM ent e WHERE CAST(e.entityid AS BIGINT) = CAST(sc.entityid AS BIGINT)
                                                    AND e.versionid_ = sc.entityversion) THEN 'no_entity_version'
        END AS reason
    FROM sc LEFT JOIN c USING (entityid, financialid, statementid)
) WHERE reason IS NOT NULL
