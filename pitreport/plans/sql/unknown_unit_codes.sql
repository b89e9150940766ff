-- uses: report_base
SELECT entityid, financialid, statementid, originrounding, count(*) AS n_lines,
       count(*) FILTER (WHERE originbalance IS NOT NULL AND CAST(originbalance AS DECIMAL(38,10)) <> 0) AS amount_text_nonzero
FROM lines
WHERE originrounding IS NULL OR originrounding NOT IN ('0', '1', '2')
GROUP BY ALL
