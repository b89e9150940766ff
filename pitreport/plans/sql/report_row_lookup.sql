-- uses: report_base
, k AS (SELECT entityid2, publish_date FROM report WHERE entityid2 IS NOT NULL AND publish_date IS NOT NULL
       ORDER BY entityid2, publish_date LIMIT 1)
SELECT r.* EXCLUDE (cdicode, pkid_, k_entityid, k_statementid, raw_debt, raw_interest, raw_ebitda, rn_debt, rn_netdebt, rn_cover)
FROM report r JOIN k ON r.entityid2 = k.entityid2 AND r.publish_date = k.publish_date
