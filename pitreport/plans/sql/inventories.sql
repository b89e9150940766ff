-- uses: report_base
SELECT entityid, statementid, financialid, total AS inventories FROM bucket_sums WHERE bucket = 'inventory'
