-- uses: report_base
SELECT k.entityid, k.financialid, k.statementid, b.versionid_, b.sourcepopulateddate_, b.accountid,
       b.originrounding, b.originbalance
FROM (SELECT DISTINCT entityid, financialid, statementid, cutoff FROM skeys) k
JOIN src_balances b ON CAST(b.financialid AS INTEGER) = k.financialid AND b.statementid = k.statementid
 AND b.sourcepopulateddate_ < k.cutoff
