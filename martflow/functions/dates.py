"""Date expressions for sale dates and post times.

Timestamps are zone-less (``TIMESTAMP_NTZ``), so year, month and day never
move with the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_index(year: str | Column, month: str | Column) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return _col(year) * 12 + _col(month) - 1


def iso_weekday(day: str | Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(_col(day)) + 1


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds between two zone-less timestamps, without any time-zone
    shift: their difference is an interval, whose fields are added up."""
    gap = _col(end) - _col(start)
    days, hours, minutes, seconds = (F.extract(F.lit(f), gap) for f in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return (days.cast("long") * 86400 + hours * 3600 + minutes * 60 + seconds).cast("long")


def hour_start(time: str | Column) -> Column:
    """A zone-less timestamp cut to its hour; ``date_trunc`` would make it a zoned one."""
    minute, second = (F.extract(F.lit(f), _col(time)) for f in ("MINUTE", "SECOND"))
    return _col(time) - F.make_dt_interval(mins=minute, secs=second)


def ntz_literal(value: datetime | str) -> Column:
    """A zone-less timestamp literal. A Python ``datetime`` would otherwise
    become a zoned timestamp read in the process's time zone; going through
    its text keeps the wall-clock value whatever the session time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")
