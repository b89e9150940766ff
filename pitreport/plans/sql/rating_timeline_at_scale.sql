WITH e AS (
    SELECT DISTINCT scenarioid, entityid, approveddate, sourcepopulateddate_, financialcontext
    FROM rating_simulations
    WHERE CAST(approveddate AS DATE) > DATE '2021-01-05' AND CAST(approveddate AS DATE) <= DATE '2022-08-05'
      AND isdeleted_ = false AND islatestapprovedscenario = true AND isprimary = true AND modelid = 'FA_FIN'
      AND financialcontext NOT IN ('###', '0', '', '0:0#0;0#0:#0:0;0:0') AND length(financialcontext) > 16
), r AS (
    SELECT *, rank() OVER (PARTITION BY entityid ORDER BY approveddate DESC, sourcepopulateddate_ DESC, financialcontext DESC) AS rank,
           count(*) OVER (PARTITION BY entityid) AS n
    FROM e
), d AS (
    SELECT entityid, rank, lead(any_value(approveddate)) OVER (PARTITION BY entityid ORDER BY rank) AS previous FROM r GROUP BY entityid, rank
)
SELECT scenarioid, entityid, approveddate, CAST(rank AS INTEGER) AS rank, CAST(n AS INTEGER) AS n_eligible,
       CAST(date_diff('day', CAST(previous AS DATE), CAST(approveddate AS DATE)) AS INTEGER) AS days_to_previous
FROM r JOIN d USING (entityid, rank)
