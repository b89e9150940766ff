-- uses: report_base
SELECT entityid, financialid, statementid, statementyear, statementmonths, chg_commonsharecapital, chg_sharepremium,
       CAST(chg_commonsharecapital + chg_sharepremium AS DECIMAL(19,2)) AS chgcommonsharecapital_chgsharepremium
FROM cap
