-- uses: report_base
, groups AS (
    WITH RECURSIVE members AS (
        SELECT DISTINCT CAST(entityid AS BIGINT) AS node, CAST(financialid AS INTEGER) AS link FROM statements
    ),
    linked AS (
        SELECT DISTINCT a.node AS src, b.node AS dst FROM members a JOIN members b ON a.link = b.link
    ),
    reached(src, dst) AS (
        SELECT src, dst FROM linked
        UNION
        SELECT r.src, l.dst FROM reached r JOIN linked l ON l.src = r.dst
    )
    SELECT src AS node, min(dst) AS group_id FROM reached GROUP BY src
),
grouped AS (
    SELECT g.group_id, r.*, k.cutoff
    FROM report r JOIN groups g ON g.node = CAST(r.entityid AS BIGINT)
    JOIN (SELECT DISTINCT entityid, cutoff FROM skeys) k ON k.entityid = r.k_entityid
),
counting AS (
    SELECT * FROM grouped
    QUALIFY row_number() OVER (
        PARTITION BY group_id, financialid
        ORDER BY CAST(fnc_year AS INTEGER) DESC, publish_date DESC NULLS LAST, statementid DESC, cutoff DESC, CAST(entityid AS BIGINT)) = 1
),
sums AS (
    SELECT group_id, count(*) AS n_financialids, sum(totalbankingdebt) AS d, sum(ebitda) AS e,
           CAST(round(sum(totalbankingdebt) * 100) AS HUGEINT) AS dc, CAST(round(sum(ebitda) * 100) AS HUGEINT) AS ec
    FROM counting GROUP BY group_id
)
SELECT s.group_id, c.n_customers, s.n_financialids, s.d AS totalbankingdebt, s.e AS ebitda,
       CASE WHEN ec = 0 THEN 0 ELSE CAST(sign(dc) * sign(ec) * ((200 * abs(dc) + abs(ec)) // (2 * abs(ec))) * 0.01 AS DECIMAL(19,2)) END AS totalbankingdebttoebitda
FROM sums s JOIN (SELECT group_id, count(DISTINCT entityid) AS n_customers FROM grouped GROUP BY group_id) c USING (group_id)
