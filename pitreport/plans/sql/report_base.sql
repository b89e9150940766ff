-- Reference formulation of the credit report's intermediates for DuckDB,
-- written as plain SQL over the source tables (registered as views under
-- their table names).  Placeholders in braces are run parameters.
WITH
src_ratings AS (SELECT * FROM ratings WHERE {as_of_ratings}),
src_balances AS (SELECT * FROM balances WHERE {as_of_balances}),
src_statements AS (SELECT * FROM statements WHERE {as_of_statements}),
src_entities AS (SELECT * FROM entities WHERE {as_of_entities}),
elig AS (
    SELECT DISTINCT * FROM src_ratings
    WHERE CAST(approveddate AS DATE) > DATE '{after}'
      AND CAST(approveddate AS DATE) <= DATE '{through}'
      AND isdeleted_ = false AND islatestapprovedscenario = true AND isprimary = true
      AND modelid = 'FA_FIN'
      AND financialcontext IS NOT NULL
      AND financialcontext NOT IN ('###', '0', '', '0:0#0;0#0:#0:0;0:0')
      AND length(financialcontext) > 16
),
latest AS (
    SELECT entityid, financialcontext, approveddate, updateddate_, sourcepopulateddate_
    FROM elig
    QUALIFY row_number() OVER (
        PARTITION BY entityid
        ORDER BY approveddate DESC, sourcepopulateddate_ DESC, financialcontext DESC,
                 updateddate_ DESC NULLS LAST, scenarioid DESC) = 1
),
tokens AS (
    SELECT l.*, unnest(string_split(regexp_replace(financialcontext, '(?s)^.*#([^:*])', '\1'), ';')) AS tok
    FROM latest l
),
expanded AS (
    SELECT entityid, financialcontext, approveddate, updateddate_, sourcepopulateddate_,
           regexp_extract(tok, '^([0-9]+)', 1) AS statementid,
           CASE WHEN regexp_matches(financialcontext, ';([^;#]*)#')
                THEN CAST(regexp_extract(financialcontext, ';([^;#]*)#', 1) AS INTEGER) END AS entityversion,
           CAST(regexp_extract(financialcontext, '^([^:]*)', 1) AS INTEGER) AS financialid
    FROM tokens
    WHERE regexp_extract(tok, '^([0-9]+)', 1) <> ''
),
skeys AS (
    SELECT DISTINCT entityid, financialid, statementid, entityversion,
           sourcepopulateddate_ AS cutoff, approveddate AS r_approved
    FROM expanded
),
bal AS (
    SELECT CAST(financialid AS INTEGER) AS fin, statementid, versionid_, sourcepopulateddate_ AS ld,
           accountid, originrounding, originbalance, CAST(originbalance AS DECIMAL(19,2)) AS cents
    FROM src_balances
    WHERE originbalance IS NULL OR regexp_full_match(originbalance, '-?[0-9]+(\.[0-9]+)?')
),
maxv AS (
    SELECT k.entityid, k.financialid, k.statementid, k.cutoff, b.versionid_ AS max_versionid_
    FROM skeys k JOIN bal b
      ON b.fin = k.financialid AND b.statementid = k.statementid AND b.ld < k.cutoff
    QUALIFY row_number() OVER (
        PARTITION BY k.entityid, k.financialid, k.statementid ORDER BY b.ld DESC, b.versionid_ DESC) = 1
),
acct_map(accountid, bucket, sgn) AS (
    VALUES ('1520', 'inventory', 1), ('1521', 'inventory', 1), ('1522', 'inventory', 1), ('1523', 'inventory', 1),
           ('1640', 'nettradereceivables', 1), ('1641', 'nettradereceivables', 1), ('1642', 'nettradereceivables', 1),
           ('1643', 'nettradereceivables', 1), ('1646', 'nettradereceivables', 1), ('1650', 'nettradereceivables', -1),
           ('2680', 'tradepayables', 1), ('2685', 'tradepayables', 1), ('2686', 'tradepayables', 1), ('2687', 'tradepayables', 1),
           ('2400', 'shorttermbankingdebt', 1), ('2410', 'shorttermbankingdebt', 1), ('2415', 'shorttermbankingdebt', 1),
           ('2420', 'shorttermbankingdebt', 1), ('2430', 'shorttermbankingdebt', 1), ('2440', 'shorttermbankingdebt', 1),
           ('2450', 'shorttermbankingdebt', 1), ('2460', 'shorttermbankingdebt', 1), ('2470', 'shorttermbankingdebt', 1),
           ('2100', 'longtermbankingdebt', 1), ('2110', 'longtermbankingdebt', 1), ('2115', 'longtermbankingdebt', 1),
           ('2120', 'longtermbankingdebt', 1), ('2130', 'longtermbankingdebt', 1), ('2150', 'longtermbankingdebt', 1),
           ('5950', 'dividends', 1), ('5960', 'dividends', 1),
           ('3400', 'interestexpense', 1)
),
lines AS (
    SELECT m.entityid, m.financialid, m.statementid, m.cutoff, b.versionid_, b.ld, b.accountid,
           b.originrounding, b.originbalance, b.cents,
           CAST(coalesce(CASE b.originrounding WHEN '0' THEN b.cents WHEN '1' THEN b.cents * 1000
                                               WHEN '2' THEN b.cents * 100000 END, 0) AS DECIMAL(19,2)) AS amount
    FROM maxv m JOIN bal b
      ON b.fin = m.financialid AND b.statementid = m.statementid AND b.versionid_ = m.max_versionid_
     AND b.ld < m.cutoff
    WHERE b.accountid IN (SELECT accountid FROM acct_map)
),
snap AS (
    SELECT DISTINCT entityid, financialid, statementid, versionid_, accountid, amount FROM lines
),
bucket_sums AS (
    SELECT s.entityid, s.financialid, s.statementid, a.bucket, CAST(sum(a.sgn * s.amount) AS DECIMAL(19,2)) AS total
    FROM snap s JOIN acct_map a USING (accountid)
    GROUP BY ALL
    UNION ALL
    SELECT s.entityid, s.financialid, s.statementid, 'totalbankingdebt', CAST(sum(s.amount) AS DECIMAL(19,2))
    FROM snap s JOIN acct_map a USING (accountid)
    WHERE a.bucket IN ('shorttermbankingdebt', 'longtermbankingdebt')
    GROUP BY ALL
),
totals AS (
    SELECT m.entityid, m.financialid, m.statementid, m.max_versionid_,
           max(CASE WHEN bucket = 'inventory' THEN total END) AS inventory,
           max(CASE WHEN bucket = 'nettradereceivables' THEN total END) AS nettradereceivables,
           max(CASE WHEN bucket = 'tradepayables' THEN total END) AS tradepayables,
           max(CASE WHEN bucket = 'totalbankingdebt' THEN total END) AS totalbankingdebt,
           max(CASE WHEN bucket = 'shorttermbankingdebt' THEN total END) AS shorttermbankingdebt,
           max(CASE WHEN bucket = 'longtermbankingdebt' THEN total END) AS longtermbankingdebt,
           max(CASE WHEN bucket = 'dividends' THEN total END) AS dividends,
           max(CASE WHEN bucket = 'interestexpense' THEN total END) AS interestexpense
    FROM maxv m LEFT JOIN bucket_sums b
      ON b.entityid = m.entityid AND b.financialid = m.financialid AND b.statementid = m.statementid
    GROUP BY ALL
),
stc AS (
    SELECT k.entityid AS k_entityid, k.financialid AS k_financialid, k.statementid AS k_statementid,
           k.entityversion, k.cutoff, k.r_approved,
           s.pkid_, s.entityid, CAST(s.financialid AS INTEGER) AS financialid, s.statementid,
           s.sourcepopulateddate_, s.statementyear, s.statementmonths, s.statementdatekey_, s.analyst,
           s.cashandequivalents, s.commonsharecapital, s.currentratio, s.dcfcffrmoperact, s.dcfcffromfinact,
           s.dcfcffrominvestact, s.debttoequity, s.ebit, s.ebitda, s.ebitdamargin, s.goodwill, s.grossprofit,
           s.grossprofitmargin, s.netfixedassets, s.netprofit, s.netprofitmargin, s.profitbeforetax,
           s.quickratio, s.returnonassets, s.returnontoteqres, s.salesrevenues, s.sharepremium,
           s.totalassets, s.totalliabilities, s.totequityreserves, s.workingcapital
    FROM skeys k JOIN src_statements s
      ON CAST(s.entityid AS BIGINT) = CAST(k.entityid AS BIGINT)
     AND CAST(s.financialid AS INTEGER) = k.financialid
     AND s.statementid = k.statementid
     AND s.sourcepopulateddate_ <= k.cutoff
),
anyp AS (
    SELECT * FROM stc QUALIFY row_number() OVER (PARTITION BY pkid_ ORDER BY sourcepopulateddate_ DESC) = 1
),
p12 AS (
    SELECT * FROM stc WHERE statementmonths = {months}
    QUALIFY row_number() OVER (PARTITION BY pkid_ ORDER BY sourcepopulateddate_ DESC) = 1
),
cap AS (
    SELECT pkid_, entityid, financialid, statementid, statementyear, statementmonths,
           CAST(CAST(commonsharecapital AS DECIMAL(19,2)) - CAST(lag(commonsharecapital) OVER w AS DECIMAL(19,2)) AS DECIMAL(19,2)) AS chg_commonsharecapital,
           CAST(CAST(sharepremium AS DECIMAL(19,2)) - CAST(lag(sharepremium) OVER w AS DECIMAL(19,2)) AS DECIMAL(19,2)) AS chg_sharepremium
    FROM anyp
    WINDOW w AS (PARTITION BY entityid, financialid ORDER BY statementyear, CAST(statementid AS BIGINT), pkid_)
),
ent AS (
    SELECT DISTINCT entityid, versionid_, cdicode, gc18 FROM src_entities
),
assembled AS (
    SELECT p.*, e.entityid AS e_entityid, e.versionid_ AS e_version, e.cdicode, e.gc18,
           t.inventory, t.nettradereceivables, t.tradepayables, t.totalbankingdebt, t.shorttermbankingdebt,
           t.longtermbankingdebt, t.dividends, t.interestexpense,
           CAST(c.chg_commonsharecapital + c.chg_sharepremium AS DECIMAL(19,2)) AS capchg,
           CAST(p.ebitda AS DECIMAL(19,2)) AS e2, CAST(p.cashandequivalents AS DECIMAL(19,2)) AS c2,
           CAST(round(CAST(p.ebitda AS DECIMAL(19,2)) * 100) AS HUGEINT) AS e_c,
           CAST(round(t.totalbankingdebt * 100) AS HUGEINT) AS d_c,
           CAST(round((coalesce(t.totalbankingdebt, 0) - CAST(p.cashandequivalents AS DECIMAL(19,2))) * 100) AS HUGEINT) AS nd_c,
           CAST(round(t.interestexpense * 100) AS HUGEINT) AS i_c
    FROM p12 p
    JOIN ent e ON CAST(e.entityid AS BIGINT) = CAST(p.k_entityid AS BIGINT) AND e.versionid_ = p.entityversion
    LEFT JOIN totals t ON t.entityid = p.k_entityid AND t.financialid = p.k_financialid AND t.statementid = p.k_statementid
    LEFT JOIN cap c ON c.pkid_ = p.pkid_
),
ratios AS (
    SELECT *,
        CASE WHEN e_c = 0 THEN CAST(0 AS DECIMAL(19,2))
             WHEN d_c IS NULL OR e_c IS NULL THEN NULL
             ELSE CAST(sign(d_c) * sign(e_c) * ((200 * abs(d_c) + abs(e_c)) // (2 * abs(e_c))) * 0.01 AS DECIMAL(19,2)) END AS r_debt,
        CASE WHEN e_c = 0 THEN CAST(0 AS DECIMAL(19,2))
             WHEN nd_c IS NULL OR e_c IS NULL THEN NULL
             ELSE CAST(sign(nd_c) * sign(e_c) * ((200 * abs(nd_c) + abs(e_c)) // (2 * abs(e_c))) * 0.01 AS DECIMAL(19,2)) END AS r_netdebt,
        CASE WHEN i_c IS NULL OR i_c = 0 THEN CAST(0 AS DECIMAL(19,2))
             WHEN e_c IS NULL THEN NULL
             ELSE CAST(sign(e_c) * sign(i_c) * ((200 * abs(e_c) + abs(i_c)) // (2 * abs(i_c))) * 0.01 AS DECIMAL(19,2)) END AS r_cover,
        CASE WHEN e_c IS NULL OR e_c = 0 OR d_c IS NULL THEN NULL
             ELSE CAST(sign(d_c) * sign(e_c) * ((200 * abs(d_c) + abs(e_c)) // (2 * abs(e_c))) * 0.01 AS DECIMAL(19,2)) END AS rn_debt,
        CASE WHEN e_c IS NULL OR e_c = 0 OR nd_c IS NULL THEN NULL
             ELSE CAST(sign(nd_c) * sign(e_c) * ((200 * abs(nd_c) + abs(e_c)) // (2 * abs(e_c))) * 0.01 AS DECIMAL(19,2)) END AS rn_netdebt,
        CASE WHEN i_c IS NULL OR i_c = 0 OR e_c IS NULL THEN NULL
             ELSE CAST(sign(e_c) * sign(i_c) * ((200 * abs(e_c) + abs(i_c)) // (2 * abs(i_c))) * 0.01 AS DECIMAL(19,2)) END AS rn_cover
    FROM assembled
),
report AS (
    SELECT
        coalesce(cdicode, '') AS cdi, gc18 AS afm, e_entityid AS entityid,
        e_entityid || '|' || CAST(e_version AS VARCHAR) AS entityid2,
        k_financialid AS financialid, CAST(k_statementid AS INTEGER) AS statementid, analyst,
        CAST(statementyear AS VARCHAR) AS fnc_year,
        CASE WHEN regexp_full_match(CAST(statementdatekey_ AS VARCHAR), '[0-9]{{8}}')
             THEN strftime(try_strptime(CAST(statementdatekey_ AS VARCHAR), '%Y%m%d'), '%Y%m%d') END AS publish_date,
        strftime(r_approved, '%Y%m%d') AS approveddate,
        '{reference_date}' AS reference_date,
        coalesce(CAST(netfixedassets AS DECIMAL(19,2)), 0) AS netfixedassets,
        coalesce(inventory, 0) AS inventory,
        coalesce(nettradereceivables, 0) AS nettradereceivables,
        coalesce(CAST(cashandequivalents AS DECIMAL(19,2)), 0) AS csh,
        coalesce(CAST(totalassets AS DECIMAL(19,2)), 0) AS totalassets,
        coalesce(CAST(totequityreserves AS DECIMAL(19,2)), 0) AS eqty,
        coalesce(CAST(commonsharecapital AS DECIMAL(19,2)), 0) AS commonsharecapital,
        coalesce(CAST(sharepremium AS DECIMAL(19,2)), 0) AS sharepremium,
        coalesce(tradepayables, 0) AS tradepayables,
        coalesce(totalbankingdebt, 0) AS totalbankingdebt,
        coalesce(shorttermbankingdebt, 0) AS shorttermbankingdebt,
        coalesce(longtermbankingdebt, 0) AS longtermbankingdebt,
        coalesce(CAST(totalliabilities AS DECIMAL(19,2)), 0) AS totalliabilities,
        coalesce(CAST(salesrevenues AS DECIMAL(19,2)), 0) AS sales_revenue,
        coalesce(CAST(grossprofit AS DECIMAL(19,2)), 0) AS grossprofit,
        coalesce(CAST(ebitda AS DECIMAL(19,2)), 0) AS ebitda,
        CAST(profitbeforetax AS DECIMAL(19,2)) AS profitbeforetax,
        coalesce(CAST(netprofit AS DECIMAL(19,2)), 0) AS nt_incm,
        coalesce(CAST(workingcapital AS DECIMAL(19,2)), 0) AS workingcapital,
        coalesce(CAST(dcfcffrmoperact AS DECIMAL(19,2)), 0) AS flowsoperationalactivity,
        coalesce(CAST(dcfcffrominvestact AS DECIMAL(19,2)), 0) AS flowsinvestmentactivity,
        coalesce(CAST(dcfcffromfinact AS DECIMAL(19,2)), 0) AS flowsfinancingactivity,
        capchg AS chgcommonsharecapital_chgsharepremium,
        coalesce(dividends, 0) AS balancedividendspayable,
        coalesce(CAST(grossprofitmargin AS DECIMAL(19,2)), 0) AS grossprofitmargin,
        coalesce(CAST(netprofitmargin AS DECIMAL(19,2)), 0) AS netprofitmargin,
        coalesce(CAST(ebitdamargin AS DECIMAL(19,2)), 0) AS ebitdamargin,
        r_debt AS totalbankingdebttoebitda,
        r_netdebt AS netbankingdebttoebitda,
        coalesce(CAST(debttoequity AS DECIMAL(19,2)), 0) AS totalliabilitiestototalequity,
        coalesce(CAST(returnonassets AS DECIMAL(19,2)), 0) AS returnonassets,
        coalesce(CAST(returnontoteqres AS DECIMAL(19,2)), 0) AS returnonequity,
        r_cover AS interestcoverage,
        coalesce(CAST(currentratio AS DECIMAL(19,2)), 0) AS currentratio,
        coalesce(CAST(quickratio AS DECIMAL(19,2)), 0) AS quickratio,
        coalesce(CAST(goodwill AS DECIMAL(19,2)), 0) AS gdwill,
        coalesce(CAST(ebit AS DECIMAL(19,2)), 0) AS ebit,
        -- helpers for the checks built on the report
        cdicode, pkid_, k_entityid, k_statementid, totalbankingdebt AS raw_debt, interestexpense AS raw_interest,
        e2 AS raw_ebitda, rn_debt, rn_netdebt, rn_cover
    FROM ratios
)
