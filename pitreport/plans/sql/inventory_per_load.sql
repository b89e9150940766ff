-- uses: report_base
SELECT entityid, statementid, financialid, CAST(sum(amount) AS DECIMAL(19,2)) AS inventories
FROM (SELECT DISTINCT entityid, financialid, statementid, versionid_, accountid, ld, amount FROM lines
      WHERE accountid IN ('1520', '1521', '1522', '1523'))
GROUP BY ALL
