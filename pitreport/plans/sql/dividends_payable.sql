-- uses: report_base
SELECT entityid, statementid, financialid, total AS dividendspayables FROM bucket_sums WHERE bucket = 'dividends'
