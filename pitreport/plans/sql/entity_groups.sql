WITH RECURSIVE e AS (
    SELECT DISTINCT entityid, CAST(entityid AS BIGINT) AS node, CAST(financialid AS INTEGER) AS link FROM statements
),
adj AS (
    SELECT DISTINCT a.node AS src, b.node AS dst FROM e a JOIN e b ON a.link = b.link
),
reach(src, dst) AS (
    SELECT src, dst FROM adj
    UNION
    SELECT r.src, a.dst FROM reach r JOIN adj a ON a.src = r.dst
),
comp AS (SELECT src AS node, min(dst) AS group_id FROM reach GROUP BY src),
sizes AS (SELECT group_id, count(*) AS group_size FROM comp GROUP BY group_id)
SELECT DISTINCT e.entityid, c.group_id, s.group_size
FROM e JOIN comp c ON c.node = e.node JOIN sizes s USING (group_id)
