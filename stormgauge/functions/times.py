"""Truncating local wall-clock timestamps (``timestamp_ntz``) without the session time zone.

``date_trunc`` works on zoned timestamps, so on a ``timestamp_ntz`` it goes through the session
zone and returns a zoned value.  These helpers build the truncated value from the wall-clock
fields, so the result is ``timestamp_ntz`` and the same in every session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trunc_day(ts: Column) -> Column:
    return ts.cast("date").cast("timestamp_ntz")


def trunc_hour(ts: Column) -> Column:
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def trunc(unit: str, ts: Column) -> Column:
    if unit == "day":
        return trunc_day(ts)
    if unit == "hour":
        return trunc_hour(ts)
    raise ValueError(f"unsupported unit {unit!r}")
