-- uses: report_base
SELECT cdicode AS cdi, afm, csh, ebitda, eqty, gdwill, nt_incm, sales_revenue, netfixedassets, inventory,
       nettradereceivables, totalassets, commonsharecapital, tradepayables, totalbankingdebt, shorttermbankingdebt,
       longtermbankingdebt, totalliabilities, grossprofit, ebit, profitbeforetax, workingcapital, flowsoperationalactivity,
       flowsinvestmentactivity, flowsfinancingactivity, chgcommonsharecapital_chgsharepremium, balancedividendspayable,
       grossprofitmargin, netprofitmargin, ebitdamargin, totalbankingdebttoebitda, netbankingdebttoebitda,
       totalliabilitiestototalequity, returnonassets, returnonequity, interestcoverage, currentratio, quickratio,
       fnc_year, publish_date, approveddate, reference_date, entityid2 AS entityid, financialid, statementid
FROM report
