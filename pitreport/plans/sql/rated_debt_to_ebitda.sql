-- uses: report_base
SELECT entityid2, financialid, statementid, fnc_year, raw_debt AS totalbankingdebt, raw_ebitda AS ebitda,
       totalbankingdebttoebitda FROM report
