-- uses: report_base
SELECT * FROM expanded
