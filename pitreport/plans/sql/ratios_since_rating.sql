-- uses: report_base
, latest_statement AS (
    SELECT pkid_, CAST(ebitda AS DECIMAL(19,2)) AS e, CAST(cashandequivalents AS DECIMAL(19,2)) AS c
    FROM src_statements WHERE statementmonths = {months}
    QUALIFY row_number() OVER (PARTITION BY pkid_ ORDER BY sourcepopulateddate_ DESC) = 1
),
latest_version AS (
    SELECT fin, statementid, versionid_ FROM bal
    QUALIFY row_number() OVER (PARTITION BY fin, statementid ORDER BY ld DESC, versionid_ DESC) = 1
),
figures AS (
    SELECT DISTINCT fin, statementid, accountid,
           CAST(coalesce(CASE originrounding WHEN '0' THEN cents WHEN '1' THEN cents * 1000
                                             WHEN '2' THEN cents * 100000 END, 0) AS DECIMAL(19,2)) AS amount
    FROM bal SEMI JOIN latest_version USING (fin, statementid, versionid_)
),
latest_totals AS (
    SELECT fin, statementid,
           sum(amount) FILTER (bucket IN ('shorttermbankingdebt', 'longtermbankingdebt')) AS d,
           sum(amount) FILTER (bucket = 'interestexpense') AS i
    FROM figures JOIN acct_map USING (accountid) GROUP BY ALL
),
in_cents AS (
    SELECT r.e_entityid, r.k_financialid, r.k_statementid, r.statementyear, r.r_debt, r.r_netdebt, r.r_cover,
           CAST(round(s.e * 100) AS HUGEINT) AS e, CAST(round(t.d * 100) AS HUGEINT) AS d,
           CAST(round((coalesce(t.d, 0) - s.c) * 100) AS HUGEINT) AS nd, CAST(round(t.i * 100) AS HUGEINT) AS i
    FROM ratios r
    LEFT JOIN latest_statement s ON s.pkid_ = r.pkid_
    LEFT JOIN latest_totals t ON t.fin = r.k_financialid AND t.statementid = r.k_statementid
),
now AS (
    SELECT *,
        CASE WHEN e = 0 THEN 0 ELSE CAST(sign(d) * sign(e) * ((200 * abs(d) + abs(e)) // (2 * abs(e))) * 0.01 AS DECIMAL(19,2)) END AS n_debt,
        CASE WHEN e = 0 THEN 0 ELSE CAST(sign(nd) * sign(e) * ((200 * abs(nd) + abs(e)) // (2 * abs(e))) * 0.01 AS DECIMAL(19,2)) END AS n_netdebt,
        CASE WHEN coalesce(i, 0) = 0 THEN 0 ELSE CAST(sign(e) * sign(i) * ((200 * abs(e) + abs(i)) // (2 * abs(i))) * 0.01 AS DECIMAL(19,2)) END AS n_cover
    FROM in_cents
)
SELECT e_entityid AS entityid, k_financialid AS financialid, CAST(k_statementid AS INTEGER) AS statementid, CAST(statementyear AS VARCHAR) AS fnc_year,
       r_debt AS rated_totalbankingdebttoebitda, n_debt AS current_totalbankingdebttoebitda,
       r_netdebt AS rated_netbankingdebttoebitda, n_netdebt AS current_netbankingdebttoebitda,
       r_cover AS rated_interestcoverage, n_cover AS current_interestcoverage
FROM now
WHERE r_debt IS DISTINCT FROM n_debt OR r_netdebt IS DISTINCT FROM n_netdebt OR r_cover IS DISTINCT FROM n_cover
