SELECT financialid, statementid, latest_loaded_versionid, max_versionid FROM (
    SELECT financialid, statementid,
           arg_max(versionid_, (sourcepopulateddate_, versionid_)) AS latest_loaded_versionid,
           max(versionid_) AS max_versionid
    FROM balances GROUP BY financialid, statementid
) WHERE latest_loaded_versionid <> max_versionid
