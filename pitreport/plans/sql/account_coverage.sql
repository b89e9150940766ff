-- uses: report_base
SELECT m.entityid, m.financialid, m.statementid, m.max_versionid_, a.accountid,
       a.bucket
FROM maxv m, acct_map a
WHERE NOT EXISTS (
    SELECT 1 FROM lines l WHERE l.entityid = m.entityid AND l.financialid = m.financialid
      AND l.statementid = m.statementid AND l.accountid = a.accountid)
