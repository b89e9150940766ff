"""Reference SQL of the report's queries, for checking results with DuckDB.

Each ``sql/<name>.sql`` file states in plain SQL what one query returns.
Files whose first line is ``-- uses: report_base`` build on the shared CTE
chain in ``sql/report_base.sql``; the others stand alone.  They are tests of
the Spark jobs, not part of them.
"""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

from pitreport.params import ReportParams

SQL_DIR = Path(__file__).with_name("sql")
BASE_MARK = "-- uses: report_base"
TWO_RUNS_MARK = "-- uses: report_base for two runs"

SOURCE_TABLES = (
    "ratings", "balances", "statements", "entities", "entity_facts", "balances_latest", "run_parameters", "rating_simulations",
)


# Parameters of the queries that do not run with the report's defaults.
QUERY_PARAMS: dict[str, ReportParams] = {
    "scheduled_credit_report": ReportParams().for_run_date(dt.date(2022, 8, 5)),
    "report_as_of_load_time": ReportParams().as_of_moment(dt.datetime(2022, 1, 1)),
}


# Queries that compare the report of two runs: parameters of run 1 and run 2.
RUN_PAIRS: dict[str, tuple[ReportParams, ReportParams]] = {
    "report_run_diff": (
        ReportParams().for_run_date(dt.date(2022, 3, 31)),
        ReportParams().for_run_date(dt.date(2022, 8, 5)),
    ),
}


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "report_base")


def _fill(text: str, params: ReportParams) -> str:
    if params.as_of is None:
        cond = "TRUE"
    else:
        cond = f"sourcepopulateddate_ <= TIMESTAMP '{params.as_of.isoformat(sep=' ')}'"
    return text.format(
        after=params.after.isoformat(),
        through=params.through.isoformat(),
        reference_date=params.reference_date,
        months=params.months,
        as_of_ratings=cond,
        as_of_balances=cond,
        as_of_statements=cond,
        as_of_entities=cond,
    )


def _prefixed_chain(params: ReportParams, prefix: str) -> str:
    """The base CTE definitions (without ``WITH``) with every CTE renamed ``prefix + name``."""
    body = _fill((SQL_DIR / "report_base.sql").read_text(), params)
    body = body[body.index("WITH") + len("WITH"):]
    names = re.findall(r"^([a-z_0-9]+)(?:\([^)]*\))? AS \(", body, flags=re.M)
    for n in sorted(names, key=len, reverse=True):
        body = re.sub(rf"\b{n}\b", prefix + n, body)
    return body


def reference_sql(name: str, params: ReportParams | None = None) -> str:
    """The full DuckDB SQL text of query ``name``."""
    params = params or QUERY_PARAMS.get(name, ReportParams())
    text = (SQL_DIR / f"{name}.sql").read_text()
    if text.startswith(TWO_RUNS_MARK):
        first, second = RUN_PAIRS[name]
        return "WITH " + _prefixed_chain(first, "r1_") + ",\n" + _prefixed_chain(second, "r2_") + "\n" + text
    if text.startswith(BASE_MARK):
        base = (SQL_DIR / "report_base.sql").read_text()
        return _fill(base + "\n" + text, params)
    return text
