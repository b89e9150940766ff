-- uses: report_base
SELECT * FROM snap
