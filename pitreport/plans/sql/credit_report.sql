-- uses: report_base
SELECT * EXCLUDE (cdicode, pkid_, k_entityid, k_statementid, raw_debt, raw_interest, raw_ebitda, rn_debt, rn_netdebt, rn_cover)
FROM report
