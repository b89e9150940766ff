-- uses: report_base
SELECT entityid, statementid, financialid, total AS tradespayable FROM bucket_sums WHERE bucket = 'tradepayables'
