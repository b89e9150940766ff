WITH e AS (SELECT DISTINCT entityid, versionid_, gc18, cdicode FROM entities),
f AS (SELECT DISTINCT entityid, versionid_, gc18, cdicode FROM entity_facts)
SELECT * FROM (
    SELECT coalesce(e.entityid, f.entityid) AS entityid, coalesce(e.versionid_, f.versionid_) AS versionid_,
           CASE WHEN f.entityid IS NULL THEN 'missing_in_facts'
                WHEN e.entityid IS NULL THEN 'missing_in_entities'
                WHEN e.gc18 IS DISTINCT FROM f.gc18 OR e.cdicode IS DISTINCT FROM f.cdicode THEN 'differs' END AS status,
           e.gc18 AS entities_gc18, f.gc18 AS facts_gc18, e.cdicode AS entities_cdicode, f.cdicode AS facts_cdicode
    FROM e FULL OUTER JOIN f ON e.entityid = f.entityid AND e.versionid_ = f.versionid_
) WHERE status IS NOT NULL
