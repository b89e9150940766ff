-- uses: report_base
SELECT entityid, statementid, financialid, total AS totalbankingdebts FROM bucket_sums WHERE bucket = 'totalbankingdebt'
