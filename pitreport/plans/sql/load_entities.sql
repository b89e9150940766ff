SELECT DISTINCT CAST(entityid AS BIGINT) AS entityid, versionid_, cdicode, gc18, entityname, sourcepopulateddate_
FROM entities
