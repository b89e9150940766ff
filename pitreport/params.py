"""Run parameters of the credit report."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class ReportParams:
    """Parameters of one report run.

    ``after`` and ``through`` bound the approval window ``(after, through]``
    by calendar day.  ``reference_date`` is printed in every row as
    ``yyyyMMdd`` text.  ``as_of`` optionally restricts every source to rows
    loaded at or before that moment, to rebuild a past run.
    """

    after: dt.date = dt.date(2021, 1, 5)
    through: dt.date = dt.date(2022, 8, 5)
    reference_date: str = "20210930"
    models: tuple[str, ...] = ("FA_FIN",)
    months: int = 12
    as_of: dt.datetime | None = None
    # Ratios return 0.00 on a zero denominator, as the report does; "null"
    # follows the written requirement instead.
    on_zero: str = "zero"
    # Count a reloaded copy of an inventory line again (the first script).
    inventory_per_load: bool = False
    extra: dict = field(default_factory=dict)

    def for_run_date(self, run_date: dt.date) -> "ReportParams":
        """Parameters of a scheduled run: the window and printed date end at ``run_date``."""
        return replace(self, through=run_date, reference_date=run_date.strftime("%Y%m%d"))

    def as_of_moment(self, moment: dt.datetime) -> "ReportParams":
        """Parameters of a report rebuilt from the data loaded by ``moment``."""
        day = moment.date()
        return replace(self, through=day, reference_date=day.strftime("%Y%m%d"), as_of=moment)


DEFAULT_PARAMS = ReportParams()
