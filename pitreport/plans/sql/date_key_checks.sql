SELECT * FROM (
    SELECT DISTINCT pkid_, sourcepopulateddate_, statementyear, statementdatekey_,
        CASE WHEN statementdatekey_ IS NULL THEN 'null'
             WHEN NOT regexp_full_match(CAST(statementdatekey_ AS VARCHAR), '[0-9]{8}')
                  OR try_strptime(CAST(statementdatekey_ AS VARCHAR), '%Y%m%d') IS NULL THEN 'invalid'
             WHEN CAST(substr(CAST(statementdatekey_ AS VARCHAR), 1, 4) AS INTEGER) <> statementyear THEN 'year_mismatch'
        END AS issue
    FROM statements
) WHERE issue IS NOT NULL
