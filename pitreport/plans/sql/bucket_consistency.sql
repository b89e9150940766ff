-- uses: report_base
SELECT entityid, financialid, statementid,
       coalesce(totalbankingdebt, 0) AS totalbankingdebt, coalesce(shorttermbankingdebt, 0) AS shorttermbankingdebt,
       coalesce(longtermbankingdebt, 0) AS longtermbankingdebt
FROM totals
WHERE coalesce(totalbankingdebt, 0) <> coalesce(shorttermbankingdebt, 0) + coalesce(longtermbankingdebt, 0)
