-- uses: report_base
, chosen AS (
    SELECT entityid, scenarioid FROM (SELECT DISTINCT * FROM elig)
    QUALIFY row_number() OVER (
        PARTITION BY entityid
        ORDER BY approveddate DESC, sourcepopulateddate_ DESC, financialcontext DESC,
                 updateddate_ DESC NULLS LAST, scenarioid DESC) = 1
),
approved AS (
    SELECT DISTINCT * FROM src_ratings
    WHERE CAST(approveddate AS DATE) > DATE '{after}' AND CAST(approveddate AS DATE) <= DATE '{through}'
      AND isdeleted_ = false AND isprimary = true AND modelid = 'FA_FIN'
      AND financialcontext IS NOT NULL AND financialcontext NOT IN ('###', '0', '', '0:0#0;0#0:#0:0;0:0')
      AND length(financialcontext) > 16
),
positioned AS (
    SELECT *, row_number() OVER (
        PARTITION BY entityid
        ORDER BY approveddate DESC, sourcepopulateddate_ DESC, financialcontext DESC,
                 updateddate_ DESC NULLS LAST, scenarioid DESC) AS pos
    FROM approved
),
chosen_pos AS (SELECT p.entityid, p.pos FROM positioned p JOIN chosen c USING (entityid, scenarioid)),
picked AS (
    SELECT p.entityid, p.financialcontext, 1 AS rn FROM positioned p JOIN chosen_pos c ON p.entityid = c.entityid AND p.pos = c.pos
    UNION ALL
    SELECT p.entityid, p.financialcontext, 2 AS rn FROM positioned p JOIN chosen_pos c ON p.entityid = c.entityid AND p.pos = c.pos + 1
),
toks AS (
    SELECT entityid, rn, financialcontext,
           unnest(string_split(regexp_replace(financialcontext, '(?s)^.*#([^:*])', '\1'), ';')) AS tok
    FROM picked
),
sets AS (
    SELECT DISTINCT entityid, rn,
           CAST(regexp_extract(financialcontext, '^([^:]*)', 1) AS INTEGER) AS financialid,
           regexp_extract(tok, '^([0-9]+)', 1) AS statementid
    FROM toks WHERE regexp_extract(tok, '^([0-9]+)', 1) <> ''
),
now_ AS (SELECT entityid, financialid, statementid FROM sets WHERE rn = 1),
before_ AS (SELECT entityid, financialid, statementid FROM sets WHERE rn = 2),
has_previous AS (SELECT DISTINCT entityid FROM picked WHERE rn = 2)
SELECT * FROM (
    SELECT coalesce(n.entityid, b.entityid) AS entityid, coalesce(n.financialid, b.financialid) AS financialid,
           coalesce(n.statementid, b.statementid) AS statementid,
           CASE WHEN b.entityid IS NULL THEN 'added' WHEN n.entityid IS NULL THEN 'dropped' END AS change
    FROM now_ n FULL OUTER JOIN before_ b
      ON n.entityid = b.entityid AND n.financialid = b.financialid AND n.statementid = b.statementid
) WHERE change IS NOT NULL AND entityid IN (SELECT entityid FROM has_previous)
