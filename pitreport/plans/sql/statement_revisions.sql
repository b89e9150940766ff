SELECT pkid_, count(DISTINCT sourcepopulateddate_) AS versions,
       min(sourcepopulateddate_) AS first_load, max(sourcepopulateddate_) AS last_load,
       count(DISTINCT statementmonths) > 1 AS months_changed,
       arg_max(statementmonths, sourcepopulateddate_) AS latest_months
FROM statements GROUP BY pkid_
