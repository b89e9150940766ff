-- uses: report_base
SELECT entityid, financialid, min(CAST(fnc_year AS INTEGER)) AS min_year, max(CAST(fnc_year AS INTEGER)) AS max_year
FROM report GROUP BY ALL
