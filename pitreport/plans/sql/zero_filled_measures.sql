-- uses: report_base
, filled AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (WHERE netfixedassets IS NULL) AS netfixedassets,
           count(*) FILTER (WHERE cashandequivalents IS NULL) AS csh,
           count(*) FILTER (WHERE totalassets IS NULL) AS totalassets,
           count(*) FILTER (WHERE totequityreserves IS NULL) AS eqty,
           count(*) FILTER (WHERE commonsharecapital IS NULL) AS commonsharecapital,
           count(*) FILTER (WHERE sharepremium IS NULL) AS sharepremium,
           count(*) FILTER (WHERE totalliabilities IS NULL) AS totalliabilities,
           count(*) FILTER (WHERE salesrevenues IS NULL) AS sales_revenue,
           count(*) FILTER (WHERE grossprofit IS NULL) AS grossprofit,
           count(*) FILTER (WHERE ebitda IS NULL) AS ebitda,
           count(*) FILTER (WHERE netprofit IS NULL) AS nt_incm,
           count(*) FILTER (WHERE workingcapital IS NULL) AS workingcapital,
           count(*) FILTER (WHERE dcfcffrmoperact IS NULL) AS flowsoperationalactivity,
           count(*) FILTER (WHERE dcfcffrominvestact IS NULL) AS flowsinvestmentactivity,
           count(*) FILTER (WHERE dcfcffromfinact IS NULL) AS flowsfinancingactivity,
           count(*) FILTER (WHERE grossprofitmargin IS NULL) AS grossprofitmargin,
           count(*) FILTER (WHERE netprofitmargin IS NULL) AS netprofitmargin,
           count(*) FILTER (WHERE ebitdamargin IS NULL) AS ebitdamargin,
           count(*) FILTER (WHERE debttoequity IS NULL) AS totalliabilitiestototalequity,
           count(*) FILTER (WHERE returnonassets IS NULL) AS returnonassets,
           count(*) FILTER (WHERE returnontoteqres IS NULL) AS returnonequity,
           count(*) FILTER (WHERE currentratio IS NULL) AS currentratio,
           count(*) FILTER (WHERE quickratio IS NULL) AS quickratio,
           count(*) FILTER (WHERE goodwill IS NULL) AS gdwill,
           count(*) FILTER (WHERE ebit IS NULL) AS ebit,
           count(*) FILTER (WHERE inventory IS NULL) AS inventory,
           count(*) FILTER (WHERE nettradereceivables IS NULL) AS nettradereceivables,
           count(*) FILTER (WHERE tradepayables IS NULL) AS tradepayables,
           count(*) FILTER (WHERE totalbankingdebt IS NULL) AS totalbankingdebt,
           count(*) FILTER (WHERE shorttermbankingdebt IS NULL) AS shorttermbankingdebt,
           count(*) FILTER (WHERE longtermbankingdebt IS NULL) AS longtermbankingdebt,
           count(*) FILTER (WHERE dividends IS NULL) AS balancedividendspayable
    FROM assembled
)
SELECT report_column, n_rows, n_filled FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME report_column VALUE n_filled)
