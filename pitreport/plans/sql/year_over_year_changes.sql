-- uses: report_base
, w AS (
    SELECT entityid, financialid, statementid, fnc_year, sales_revenue, ebitda, totalbankingdebt,
           lag(sales_revenue) OVER o AS p_s, lag(ebitda) OVER o AS p_e, lag(totalbankingdebt) OVER o AS p_d
    FROM report WINDOW o AS (PARTITION BY entityid, financialid ORDER BY CAST(fnc_year AS INTEGER), statementid)
)
SELECT entityid, financialid, statementid, fnc_year,
       CAST(sales_revenue - p_s AS DECIMAL(20,2)) AS chg_sales_revenue,
       CASE WHEN p_s <> 0 THEN CAST(sales_revenue - p_s AS DOUBLE) / abs(CAST(p_s AS DOUBLE)) END AS pct_sales_revenue,
       CAST(ebitda - p_e AS DECIMAL(20,2)) AS chg_ebitda,
       CASE WHEN p_e <> 0 THEN CAST(ebitda - p_e AS DOUBLE) / abs(CAST(p_e AS DOUBLE)) END AS pct_ebitda,
       CAST(totalbankingdebt - p_d AS DECIMAL(20,2)) AS chg_totalbankingdebt,
       CASE WHEN p_d <> 0 THEN CAST(totalbankingdebt - p_d AS DOUBLE) / abs(CAST(p_d AS DOUBLE)) END AS pct_totalbankingdebt
FROM w
