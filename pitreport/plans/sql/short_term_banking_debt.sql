-- uses: report_base
SELECT entityid, statementid, financialid, total AS shorttermbankingdebt FROM bucket_sums WHERE bucket = 'shorttermbankingdebt'
