-- uses: report_base
SELECT * EXCLUDE (max_versionid_) FROM totals
