-- uses: report_base
, who AS (SELECT entityid FROM expanded ORDER BY CAST(entityid AS BIGINT) LIMIT 1)
SELECT a.pkid_, a.entityid, a.financialid, a.statementid, a.statementyear, a.statementmonths, a.sourcepopulateddate_,
       e.versionid_, e.cdicode, e.gc18
FROM anyp a JOIN ent e ON CAST(e.entityid AS BIGINT) = CAST(a.k_entityid AS BIGINT) AND e.versionid_ = a.entityversion
WHERE a.k_entityid IN (SELECT entityid FROM who)
