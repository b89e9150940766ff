-- uses: report_base
SELECT entityid, financialid, statementid, totalbankingdebttoebitda, netbankingdebttoebitda, interestcoverage FROM report
