-- uses: report_base
SELECT entityid, statementid, financialid, total AS nettradereceivables FROM bucket_sums WHERE bucket = 'nettradereceivables'
