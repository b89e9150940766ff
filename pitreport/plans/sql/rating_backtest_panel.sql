WITH rated AS (
    SELECT DISTINCT ON (scenarioid) scenarioid, entityid, approveddate, sourcepopulateddate_ AS cutoff, financialcontext AS ctx
    FROM ratings
    WHERE isdeleted_ = false AND isprimary = true AND modelid = 'FA_FIN' AND approveddate IS NOT NULL
      AND financialcontext NOT IN ('###', '0', '', '0:0#0;0#0:#0:0;0:0') AND length(financialcontext) > 16
), tokens AS (
    SELECT *, unnest(string_split(regexp_replace(ctx, '(?s)^.*#([^:*])', '\1'), ';')) AS token FROM rated
), scope AS (
    SELECT DISTINCT scenarioid, entityid, approveddate, cutoff, CAST(regexp_extract(ctx, '^([^:]*)', 1) AS INTEGER) AS financialid,
           regexp_extract(token, '^([0-9]+)', 1) AS statementid
    FROM tokens WHERE regexp_extract(token, '^([0-9]+)', 1) <> ''
), seen AS (
    SELECT k.*, s.pkid_, s.statementyear, CAST(s.ebitda AS DECIMAL(19,2)) AS ebitda
    FROM scope k JOIN statements s
      ON CAST(s.entityid AS BIGINT) = CAST(k.entityid AS BIGINT) AND CAST(s.financialid AS INTEGER) = k.financialid
     AND s.statementid = k.statementid AND s.sourcepopulateddate_ <= k.cutoff AND s.statementmonths = 12
    QUALIFY row_number() OVER (PARTITION BY k.scenarioid, s.pkid_ ORDER BY s.sourcepopulateddate_ DESC) = 1
), ledger AS (
    SELECT CAST(financialid AS INTEGER) AS financialid, statementid, versionid_, sourcepopulateddate_ AS ld, accountid,
           CAST(coalesce(CASE originrounding WHEN '0' THEN CAST(originbalance AS DECIMAL(19,2))
                                             WHEN '1' THEN CAST(originbalance AS DECIMAL(19,2)) * 1000
                                             WHEN '2' THEN CAST(originbalance AS DECIMAL(19,2)) * 100000 END, 0) AS DECIMAL(19,2)) AS amount
    FROM balances
    WHERE originbalance IS NULL OR regexp_full_match(originbalance, '-?[0-9]+(\.[0-9]+)?')
), loads AS (
    SELECT DISTINCT financialid, statementid, versionid_, ld FROM ledger
), picked AS (
    SELECT s.scenarioid, s.pkid_, s.financialid, s.statementid, s.cutoff, b.versionid_
    FROM seen s JOIN loads b ON b.financialid = s.financialid AND b.statementid = s.statementid AND b.ld < s.cutoff
    QUALIFY row_number() OVER (PARTITION BY s.scenarioid, s.pkid_ ORDER BY b.ld DESC, b.versionid_ DESC) = 1
), debt AS (
    SELECT scenarioid, pkid_, CAST(sum(amount) AS DECIMAL(19,2)) AS debt
    FROM (
        SELECT DISTINCT p.scenarioid, p.pkid_, l.accountid, l.amount
        FROM picked p JOIN ledger l
          ON l.financialid = p.financialid AND l.statementid = p.statementid AND l.versionid_ = p.versionid_ AND l.ld < p.cutoff
        WHERE l.accountid IN ('2400', '2410', '2415', '2420', '2430', '2440', '2450', '2460', '2470',
                              '2100', '2110', '2115', '2120', '2130', '2150')
    ) GROUP BY ALL
), cents AS (
    SELECT s.*, d.debt, CAST(round(s.ebitda * 100) AS HUGEINT) AS e, CAST(round(d.debt * 100) AS HUGEINT) AS d
    FROM seen s LEFT JOIN debt d USING (scenarioid, pkid_)
)
SELECT scenarioid, pkid_, entityid, approveddate, financialid, statementid, statementyear, debt AS totalbankingdebt, ebitda,
       CASE WHEN e = 0 THEN CAST(0 AS DECIMAL(19,2))
            WHEN d IS NULL OR e IS NULL THEN NULL
            ELSE CAST(sign(d) * sign(e) * ((200 * abs(d) + abs(e)) // (2 * abs(e))) * 0.01 AS DECIMAL(19,2)) END AS totalbankingdebttoebitda
FROM cents
