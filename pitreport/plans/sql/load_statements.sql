SELECT pkid_, CAST(entityid AS BIGINT) AS entityid, CAST(financialid AS INTEGER) AS financialid, statementid,
       sourcepopulateddate_, statementyear, statementmonths, statementdatekey_,
       CAST(try_strptime(CAST(statementdatekey_ AS VARCHAR), '%Y%m%d') AS DATE) AS publish_date, analyst,
       cashandequivalents, commonsharecapital, currentratio, dcfcffrmoperact, dcfcffromfinact, dcfcffrominvestact,
       debttoequity, ebit, ebitda, ebitdamargin, goodwill, grossprofit, grossprofitmargin, netfixedassets, netprofit,
       netprofitmargin, profitbeforetax, quickratio, returnonassets, returnontoteqres, salesrevenues, sharepremium,
       totalassets, totalliabilities, totequityreserves, workingcapital
FROM statements
WHERE statementdatekey_ IS NULL
   OR (regexp_full_match(CAST(statementdatekey_ AS VARCHAR), '[0-9]{8}')
       AND try_strptime(CAST(statementdatekey_ AS VARCHAR), '%Y%m%d') IS NOT NULL)
