SELECT true AS status, CAST(NULL AS VARCHAR) AS error
