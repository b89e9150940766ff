-- uses: report_base
SELECT entityid, statementid, financialid, total AS interestexpense FROM bucket_sums WHERE bucket = 'interestexpense'
