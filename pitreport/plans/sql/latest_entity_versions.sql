SELECT DISTINCT entityid, versionid_, cdicode, gc18, entityname, sourcepopulateddate_
FROM entities
QUALIFY rank() OVER (PARTITION BY entityid ORDER BY versionid_ DESC) = 1
