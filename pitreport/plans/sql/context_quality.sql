WITH r AS (SELECT DISTINCT scenarioid, financialcontext AS c FROM ratings),
s AS (
    SELECT scenarioid, c,
        CASE WHEN c IS NULL THEN 'null'
             WHEN c IN ('###', '0', '', '0:0#0;0#0:#0:0;0:0') THEN 'placeholder'
             WHEN length(c) <= 16 THEN 'short'
             WHEN NOT regexp_matches(c, ';([^;#]*)#') THEN 'no_version'
             ELSE 'ok' END AS status
    FROM r
),
t AS (
    SELECT scenarioid, status,
           CASE WHEN status IN ('ok', 'no_version')
                THEN string_split(regexp_replace(c, '(?s)^.*#([^:*])', '\1'), ';') END AS toks
    FROM s
)
SELECT scenarioid, status,
       CAST(len(list_filter(toks, lambda x: regexp_matches(x, '^[0-9]'))) AS INTEGER) AS n_statements,
       CAST(len(list_filter(toks, lambda x: NOT regexp_matches(x, '^[0-9]'))) AS INTEGER) AS n_bad_tokens,
       CASE WHEN toks IS NOT NULL THEN len(list_filter(toks, lambda x: regexp_matches(x, '^0[0-9]'))) > 0 END AS zero_padded
FROM t
