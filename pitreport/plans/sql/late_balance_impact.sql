-- uses: report_base
, newest AS (
    SELECT fin, statementid, versionid_ AS latest_versionid_, ld AS latest_load FROM bal
    QUALIFY row_number() OVER (PARTITION BY fin, statementid ORDER BY ld DESC, versionid_ DESC) = 1
)
SELECT m.entityid, m.financialid, m.statementid, m.max_versionid_, l.latest_versionid_, l.latest_load
FROM maxv m JOIN newest l ON l.fin = m.financialid AND l.statementid = m.statementid
WHERE l.latest_versionid_ <> m.max_versionid_
