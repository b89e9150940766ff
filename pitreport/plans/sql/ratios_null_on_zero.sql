-- uses: report_base
SELECT entityid, financialid, statementid, rn_debt AS totalbankingdebttoebitda, rn_netdebt AS netbankingdebttoebitda,
       rn_cover AS interestcoverage FROM report
