-- uses: report_base
SELECT * FROM latest
