-- uses: report_base
SELECT entityid, statementid, financialid, total AS longtermbankingdebt FROM bucket_sums WHERE bucket = 'longtermbankingdebt'
