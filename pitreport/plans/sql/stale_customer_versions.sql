-- uses: report_base
, used AS (SELECT DISTINCT e_entityid, e_version, gc18, cdicode FROM assembled),
newest AS (
    SELECT DISTINCT entityid, versionid_, gc18, cdicode FROM src_entities
    QUALIFY rank() OVER (PARTITION BY CAST(entityid AS BIGINT) ORDER BY versionid_ DESC) = 1
)
SELECT u.e_entityid AS entityid, u.e_version AS report_version, n.versionid_ AS latest_version,
       u.gc18 IS DISTINCT FROM n.gc18 AS afm_changed, u.cdicode IS DISTINCT FROM n.cdicode AS cdi_changed
FROM used u JOIN newest n ON CAST(n.entityid AS BIGINT) = CAST(u.e_entityid AS BIGINT)
WHERE n.versionid_ > u.e_version
