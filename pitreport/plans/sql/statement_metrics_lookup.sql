-- uses: report_base
, who AS (SELECT entityid FROM expanded ORDER BY CAST(entityid AS BIGINT) LIMIT 1),
req AS (SELECT DISTINCT entityid, statementid FROM expanded WHERE entityid IN (SELECT entityid FROM who))
SELECT t.* EXCLUDE (max_versionid_) FROM totals t JOIN req USING (entityid, statementid)
