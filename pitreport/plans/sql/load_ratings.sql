SELECT scenarioid, CAST(trim(entityid) AS BIGINT) AS entityid, financialcontext, approveddate, updateddate_,
       sourcepopulateddate_, isdeleted_, islatestapprovedscenario, isprimary, modelid
FROM ratings
WHERE try_cast(trim(entityid) AS BIGINT) IS NOT NULL
