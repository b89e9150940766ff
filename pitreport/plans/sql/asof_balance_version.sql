-- uses: report_base
SELECT entityid, financialid, statementid, max_versionid_ FROM maxv
