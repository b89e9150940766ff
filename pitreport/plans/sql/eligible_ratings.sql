-- uses: report_base
SELECT * FROM src_ratings
WHERE CAST(approveddate AS DATE) > DATE '{after}' AND CAST(approveddate AS DATE) <= DATE '{through}'
  AND isdeleted_ = false AND islatestapprovedscenario = true AND isprimary = true AND modelid = 'FA_FIN'
  AND financialcontext IS NOT NULL AND financialcontext NOT IN ('###', '0', '', '0:0#0;0#0:#0:0;0:0')
  AND length(financialcontext) > 16
