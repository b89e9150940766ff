-- uses: report_base
SELECT financialid, count(DISTINCT entityid) AS n_entities,
       min(sourcepopulateddate_) AS first_cutoff, max(sourcepopulateddate_) AS last_cutoff
FROM expanded GROUP BY financialid HAVING count(DISTINCT entityid) > 1
