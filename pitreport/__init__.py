"""Point-in-time credit reporting on Spark.

The package rebuilds a bank's credit report as DataFrame jobs: pick each
customer's latest approved rating, decode the statements it used, rebuild
those statements and their ledger balances as they were loaded when the
rating was, and derive account totals, capital movement and debt ratios.

Layout:

* ``functions`` -- ``Column -> Column`` helpers (money, dates, packed context).
* ``operators`` -- general ``DataFrame -> DataFrame`` operators over
  versioned tables (latest per key, as-of joins, roll-ups, periods, sketches).
* ``sources``  -- declared schemas, typed loads with quarantine, safe sinks.
* ``plans``    -- the credit report and its checks, composed from the above.
* ``streaming`` -- incremental and streaming maintenance of the same results.
"""

from pitreport.params import ReportParams

__all__ = ["ReportParams"]
