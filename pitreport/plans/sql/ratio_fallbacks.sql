-- uses: report_base
SELECT * FROM (
    SELECT entityid, financialid, statementid, coalesce(raw_ebitda = 0, false) AS zero_ebitda,
           (raw_interest IS NULL OR raw_interest = 0) AS no_interest FROM report
) WHERE zero_ebitda OR no_interest
