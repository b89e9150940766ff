-- uses: report_base
SELECT fnc_year, count(*) AS n_statements, count(DISTINCT entityid) AS n_customers,
       CAST(sum(totalbankingdebt) AS DECIMAL(29,2)) AS sum_totalbankingdebt, CAST(sum(ebitda) AS DECIMAL(29,2)) AS sum_ebitda,
       count(*) FILTER (WHERE totalbankingdebttoebitda IS NULL) AS n_null_debt_ratio,
       count(*) FILTER (WHERE ebitda = 0) AS n_zero_ebitda
FROM report GROUP BY fnc_year
