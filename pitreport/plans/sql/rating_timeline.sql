-- uses: report_base
, d AS (SELECT DISTINCT * FROM elig)
SELECT scenarioid, entityid, approveddate,
       CAST(rank() OVER (PARTITION BY entityid ORDER BY approveddate DESC, sourcepopulateddate_ DESC, financialcontext DESC) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY entityid) AS INTEGER) AS n_eligible,
       CAST(CAST(approveddate AS DATE) - CAST(lead(approveddate) OVER (
            PARTITION BY entityid ORDER BY approveddate DESC, sourcepopulateddate_ DESC, financialcontext DESC,
                                           updateddate_ DESC NULLS LAST, scenarioid DESC) AS DATE) AS INTEGER) AS days_to_previous
FROM d
