-- uses: report_base
SELECT r.entityid, r.financialid, r.statementid, r.fnc_year,
       CASE WHEN r.totalbankingdebttoebitda IS NOT NULL THEN
            count(*) FILTER (p.totalbankingdebttoebitda < r.totalbankingdebttoebitda) / nullif(count(p.totalbankingdebttoebitda), 0) END AS pct_totalbankingdebttoebitda,
       CASE WHEN r.netbankingdebttoebitda IS NOT NULL THEN
            count(*) FILTER (p.netbankingdebttoebitda < r.netbankingdebttoebitda) / nullif(count(p.netbankingdebttoebitda), 0) END AS pct_netbankingdebttoebitda,
       CASE WHEN r.interestcoverage IS NOT NULL THEN
            count(*) FILTER (p.interestcoverage < r.interestcoverage) / nullif(count(p.interestcoverage), 0) END AS pct_interestcoverage
FROM report r LEFT JOIN report p ON p.fnc_year = r.fnc_year AND p.pkid_ <> r.pkid_
GROUP BY r.pkid_, r.entityid, r.financialid, r.statementid, r.fnc_year, r.totalbankingdebttoebitda, r.netbankingdebttoebitda, r.interestcoverage
