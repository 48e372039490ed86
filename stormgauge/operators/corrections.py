"""Corrections: stored observations brought up to date with later readings of the same hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormgauge.functions import times
from stormgauge.functions.numbers import parse_measure
from stormgauge.operators.dedupe import OBS_KEY
from stormgauge.operators.ingest import (READING_MEASURES, UTC_OFFSET_HOURS, computed_once, hour_label, in_span_of,
                                         with_lead_cells)


def last_ended_hour(captured_at: Column, hour: Column) -> Column:
    """Start of the latest hour of the day ``hour`` that was over at ``captured_at``."""
    start = times.trunc_day(captured_at) + F.make_dt_interval(hours=hour)
    over = start + F.make_dt_interval(hours=F.lit(1)) <= captured_at
    return F.when(over, start).otherwise(start - F.make_dt_interval(days=F.lit(1)))


def newest_readings(raw: DataFrame, offset_hours: int = UTC_OFFSET_HOURS) -> DataFrame:
    """For each station-hour its reading captured last (of several, the last row of the highest run), as
    ``station_id, observed_at, newest``.  Rows without a valid hour and four plain numbers don't count; the
    forecast plays no part.  Repeated readings of an hour are combined before they are shuffled."""
    values = {m: parse_measure(F.col(f"_c{i}"), empty_is_zero=False, trimmed=True) for i, m in enumerate(READING_MEASURES, 1)}
    read = computed_once(with_lead_cells(raw), {"_hour": hour_label(F.col("_c0")), **values}).dropna(
        subset=["_hour", *READING_MEASURES])
    observed = last_ended_hour(F.col("captured_at"), F.col("_hour")) + F.make_dt_interval(hours=F.lit(offset_hours))
    return read.withColumn("observed_at", observed).groupBy(*OBS_KEY).agg(
        F.max(F.struct("captured_at", "run_id", "row_no", *READING_MEASURES)).alias("newest"))


def revisions(obs: DataFrame, newest: DataFrame) -> DataFrame:
    """The rows of ``obs`` whose station-hour was read again later with another result: the new measures,
    the stored ones as ``old_*``, and the run that the new ones come from.  A missing value differs from
    every number."""
    differs = F.lit(False)
    for m in READING_MEASURES:
        differs = differs | ~F.col(m).eqNullSafe(F.col(f"newest.{m}"))
    stale = in_span_of(newest, obs).join(newest, list(OBS_KEY)).filter((F.col("newest.captured_at") > F.col("captured_at")) & differs)
    return stale.select("id", *OBS_KEY, *[F.col(f"newest.{m}").alias(m) for m in READING_MEASURES],
                        *[F.col(m).alias(f"old_{m}") for m in READING_MEASURES], "newest.run_id", "newest.captured_at")


def corrected(obs: DataFrame, revised: DataFrame) -> DataFrame:
    """``obs`` with the measures of ``revised`` in place of older ones; all else stays, ids and capture times
    too.  Rows meet by station-hour, so repeated ids do no harm."""
    new = revised.select(*OBS_KEY, F.struct("captured_at", *READING_MEASURES).alias("_new")).distinct()
    later = F.col("_new.captured_at") > F.col("captured_at")
    measures = {m: F.when(later, F.col(f"_new.{m}")).otherwise(F.col(m)) for m in READING_MEASURES}
    return obs.join(new, list(OBS_KEY), "left").withColumns(measures).select(*obs.columns)
