"""Row filters of the reports: source, exact attribute match and time period.

All comparisons are exact and case-sensitive; a NULL attribute never matches.
They are plain column predicates, so Catalyst pushes them into the Parquet
scan and skips row groups whose statistics exclude them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD_RULES = ("neither", "left", "both")


def ts(value) -> Column:
    """A timestamp literal from text ``yyyy-MM-dd[ HH:mm:ss]`` or a datetime."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_timestamp(F.lit(str(value)))


def by_source(events: DataFrame, source: str) -> DataFrame:
    """Traffic (``"T"``) or weather (``"W"``) rows."""
    return events.filter(F.col("source") == F.lit(source))


def matching(events: DataFrame, **equal_to) -> DataFrame:
    """Rows whose columns equal the given values exactly (``None`` = no test)."""
    cond = F.lit(True)
    for name, value in equal_to.items():
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    return events.filter(cond)


def period_condition(lo, hi, closed: str = "both", start="start_time", end="end_time") -> Column:
    """Period rule on the stored times.

    * ``"neither"``: ``start > lo`` and ``end < hi``
    * ``"left"``:    ``start >= lo`` and ``end < hi``
    * ``"both"``:    start and end both within ``[lo, hi]``; events straddling
      a bound are dropped.
    """
    s, e, lo_c, hi_c = F.col(start), F.col(end), ts(lo), ts(hi)
    if closed == "neither":
        return (s > lo_c) & (e < hi_c)
    if closed == "left":
        return (s >= lo_c) & (e < hi_c)
    if closed == "both":
        return s.between(lo_c, hi_c) & e.between(lo_c, hi_c)
    raise ValueError(f"closed must be one of {PERIOD_RULES}, not {closed!r}")


def in_period(events: DataFrame, lo, hi, closed: str = "both") -> DataFrame:
    """Rows whose stored interval satisfies the period rule (see ``period_condition``)."""
    return events.filter(period_condition(lo, hi, closed))
