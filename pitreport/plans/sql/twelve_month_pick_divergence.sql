-- uses: report_base
, agg AS (
    SELECT pkid_, any_value(entityid) AS entityid, any_value(financialid) AS financialid, any_value(statementid) AS statementid,
           max(sourcepopulateddate_) AS latest_any,
           arg_max(statementmonths, sourcepopulateddate_) AS months_any,
           max(sourcepopulateddate_) FILTER (WHERE statementmonths = 12) AS latest_12
    FROM stc GROUP BY pkid_
)
SELECT pkid_, entityid, financialid, statementid, latest_any, months_any, latest_12 FROM agg
WHERE latest_12 < latest_any
