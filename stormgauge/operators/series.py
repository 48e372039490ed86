"""Per-station ordered series: positions, bounded row windows, trailing totals and trends.

Readings of a station are ordered by ``(captured_at, id)``.  A plain ``Window.partitionBy("station_id")``
would put every reading of a station into one task, and one busy station can hold a large share of
all rows.  The operators here never do that:

1. :func:`with_positions` numbers the rows of each station.  Rows are numbered inside
   ``(station, capture hour)`` buckets, and each bucket is offset by the row count of the station's
   earlier buckets.  The offsets come from a per-bucket count table, which is small (one row per
   station-hour) and is the only thing windowed per station.
2. :func:`blocked` cuts each station's positions into blocks of at most ``block_rows`` rows and copies
   the last ``preceding`` rows of every block into the next one as a halo.  A window partitioned by
   ``(station, block)`` and framed at most ``preceding`` rows back then gives exactly the result of the
   per-station window, with every task bounded by ``block_rows + preceding`` rows.

Trailing totals use the frame ``rowsBetween(1 - n, 0)``; NULL rain counts as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormgauge.functions import times
from stormgauge.scale import HORIZONS

STATION = "station_id"
ORDER = ("captured_at", "id")
BLOCK_ROWS = 1 << 16
POS = "_pos"
BLOCK = "_blk"
HALO = "_halo"
SUM_TYPE = "decimal(15,2)"


def rain0(col: str = "precip") -> Column:
    return F.coalesce(F.col(col), F.lit(0).cast("decimal(5,2)"))


def with_positions(df: DataFrame, by: str = STATION, order: Sequence[str] = ORDER,
                   bucket: str = "hour", with_total: bool = False) -> DataFrame:
    """Add ``_pos``: the 1-based position of each row within its ``by`` group in ``order``, and with
    ``with_total`` also ``_total``, the group's row count.

    The first order column must be a timestamp; it is truncated to ``bucket`` to form the numbering
    buckets.  Rows with a NULL first order column sort first, as they would in the plain window.
    """
    time_col = order[0]
    b = "_bucket"
    # Rows without a time share the first bucket, where they come first.  So buckets are never NULL, and the
    # join below needs neither another shuffle nor another sort of all rows.
    first = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    keyed = df.withColumn(b, F.coalesce(times.trunc(bucket, F.col(time_col)).cast("timestamp_ntz"), first))
    local = Window.partitionBy(by, b).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    numbered = keyed.withColumn("_rn", F.row_number().over(local))
    counts = keyed.groupBy(by, b).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(by).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("_n").over(Window.partitionBy(by)).alias("_total")] if with_total else []
    offsets = counts.select(by, b, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"), *extra)
    joined = numbered.join(offsets, [numbered[by] == offsets[by], numbered[b] == offsets[b]])
    extra_out = [offsets["_total"]] if with_total else []
    return (joined.select(numbered["*"], (offsets["_off"] + numbered["_rn"]).alias(POS), *extra_out)
            .drop(b, "_rn"))


def blocked(df: DataFrame, preceding: int, by: str = STATION,
            block_rows: int = BLOCK_ROWS, following: int = 0) -> tuple[DataFrame, Window]:
    """Assign rows with ``_pos`` to bounded blocks with a halo of ``preceding`` rows (and, for
    ``lead``, of ``following`` rows from the next block).

    Returns the expanded rows (own rows have ``_halo`` false) and the window to evaluate over them.
    Drop the halo copies with :func:`own_rows` after computing window columns.
    """
    if preceding + following >= block_rows:
        raise ValueError("the halo must be smaller than a block")
    pos0 = F.col(POS) - 1
    blk = F.floor(pos0 / F.lit(block_rows)).cast("long")
    offset = F.pmod(pos0, F.lit(block_rows))
    nxt = F.when(offset >= F.lit(block_rows - preceding), F.array(blk + 1)).otherwise(F.array())
    prv = F.when((offset < F.lit(following)) & (blk > 0), F.array(blk - 1)).otherwise(F.array())
    blocks = F.concat(F.array(blk), nxt.cast("array<bigint>"), prv.cast("array<bigint>"))
    expanded = (df.withColumn("_own", blk)
                .withColumn(BLOCK, F.explode(blocks))
                .withColumn(HALO, F.col(BLOCK) != F.col("_own"))
                .drop("_own"))
    return expanded, Window.partitionBy(by, BLOCK).orderBy(POS)


def own_rows(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(HALO)).drop(BLOCK, HALO)


def run_starts(df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows with ``_pos`` and ``_start`` get ``_run``, the position of their station's latest start at or
    before them: a running maximum within blocks of positions, carried on through a table with a row per
    block."""
    start = F.when(F.col("_start"), F.col(POS))
    tagged = df.withColumn(BLOCK, F.floor((F.col(POS) - 1) / F.lit(block_rows)).cast("long"))
    so_far = Window.partitionBy(STATION, BLOCK).orderBy(POS).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(STATION).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = tagged.groupBy(STATION, BLOCK).agg(F.max(start).alias("_last")).select(
        STATION, BLOCK, F.max("_last").over(before).alias("_carried"))
    local = tagged.withColumn("_run", F.max(start).over(so_far))
    return local.join(carried, [STATION, BLOCK]).withColumn("_run", F.coalesce("_run", "_carried")).drop(BLOCK, "_carried")


def trailing_totals(df: DataFrame, w: Window, horizons: Sequence[int] = HORIZONS,
                    rain_col: str = "precip") -> list[Column]:
    """Columns ``precip_<n>h``: rain (NULL as 0) of the row and its ``n - 1`` predecessors."""
    r = rain0(rain_col)
    return [F.sum(r).over(w.rowsBetween(1 - n, 0)).cast(SUM_TYPE).alias(f"precip_{n}h")
            for n in horizons]


def accumulate_rainfall(obs: DataFrame, horizons: Sequence[int] = HORIZONS,
                        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every observation with its trailing rainfall totals over the last 1, 4 and 24 stored readings
    of its station, in ``(captured_at, id)`` order.  Short frames near a station's start count."""
    positioned = with_positions(obs)
    expanded, w = blocked(positioned, max(horizons) - 1, block_rows=block_rows)
    return own_rows(expanded.select("*", *trailing_totals(expanded, w, horizons)))


def series_features(obs: DataFrame, horizons: Sequence[int] = HORIZONS,
                    trends: Sequence[str] = ("temp", "humidity", "precip"),
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Trailing totals plus ``<col>_trend`` (value minus the previous row's value) in one pass."""
    positioned = with_positions(obs)
    expanded, w = blocked(positioned, max(max(horizons) - 1, 1), block_rows=block_rows)
    trend_cols = [(F.col(c) - F.lag(c).over(w)).alias(f"{c}_trend") for c in trends]
    return own_rows(expanded.select("*", *trailing_totals(expanded, w, horizons), *trend_cols))


def add_trends(obs: DataFrame, cols: Sequence[str] = ("temp", "humidity", "precip"),
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every observation with ``<col>_trend``: its value minus the previous stored reading's value of
    the same station.  NULL on a station's first row and beside a NULL."""
    positioned = with_positions(obs)
    expanded, w = blocked(positioned, 1, block_rows=block_rows)
    trend_cols = [(F.col(c) - F.lag(c).over(w)).alias(f"{c}_trend") for c in cols]
    return own_rows(expanded.select("*", *trend_cols))


def accumulate_rainfall_hours(obs: DataFrame, horizons: Sequence[int] = HORIZONS,
                              block_hours: int = 24 * 7) -> DataFrame:
    """Trailing totals over clock windows of observation time: for a row observed at ``t``, the rain
    of the station's rows observed in ``[t - (n - 1) h, t]``.  Capture order plays no part, so a
    late-stored row counts at its observation time.  Rows with NULL ``observed_at`` get NULL sums.

    Rain is first summed per station and observation instant (a partial aggregate, so repeated
    station-hours collapse before the shuffle).  The instants are then cut into time blocks of
    ``block_hours`` with a halo of the last ``max(horizons) - 1`` hours copied into the next block, and
    a RANGE window runs inside each block; no task holds more than one station-block.
    """
    span = max(horizons) - 1
    if block_hours <= span:
        raise ValueError("a time block must be longer than the halo of the longest horizon")
    hour_us = 3600 * 1_000_000
    block_us = block_hours * hour_us
    us = F.unix_micros(F.col("observed_at").cast("timestamp"))
    inst = (obs.filter(F.col("observed_at").isNotNull())
            .groupBy(STATION, "observed_at")
            .agg(F.sum(rain0()).alias("_rain"))
            .withColumn("_us", us))
    own = F.floor(F.col("_us") / F.lit(block_us)).cast("long")
    in_halo = F.pmod(F.col("_us"), F.lit(block_us)) >= F.lit(block_us - span * hour_us)
    expanded = (inst.withColumn("_own", own)
                .withColumn(BLOCK, F.explode(F.when(in_halo, F.array(own, own + 1))
                                             .otherwise(F.array(own)))))
    w = Window.partitionBy(STATION, BLOCK).orderBy("_us")
    sums = (expanded.select(STATION, "observed_at", "_own", BLOCK, *[
        F.sum("_rain").over(w.rangeBetween(-(n - 1) * hour_us, 0)).cast(SUM_TYPE).alias(f"precip_{n}h")
        for n in horizons])
            .filter(F.col(BLOCK) == F.col("_own"))
            .drop(BLOCK, "_own"))
    base = obs.select("id", STATION, "observed_at")
    joined = base.join(sums, [STATION, "observed_at"], "left")
    return joined.select("id", STATION, "observed_at", *[f"precip_{n}h" for n in horizons])


def latest_before(probes: DataFrame, at: Column, events: DataFrame, event_at: Column, value: Column,
                  name: str = "latest", by: str = STATION, block_days: int = 28) -> DataFrame:
    """``probes`` with ``name``: the ``value`` of the latest of ``events`` before time ``at``, however old;
    of those at one time the largest value.  Without such an event it is NULL.

    Both are merged in time order within blocks of ``block_days``, where each probe takes the last event
    before it.  A probe before the first event of its block takes the last one of the blocks before, from
    a table with a row per block.  No pairs are formed, and a busy station is spread over its blocks.
    """
    size = block_days * 24 * 3600 * 1_000_000
    us = lambda t: F.unix_micros(t.cast("timestamp"))
    asked = probes.select(F.col(by).alias("_by"), us(at).alias("_at"), F.lit(0).alias("_event"), F.struct(*probes.columns).alias("_row"))
    told = events.select(F.col(by).alias("_by"), us(event_at).alias("_at"), F.lit(1).alias("_event"), value.alias("_value")).filter("_at is not null")
    merged = asked.unionByName(told, allowMissingColumns=True).withColumn("_block", F.floor(F.col("_at") / size))
    order = Window.partitionBy("_by", "_block").orderBy("_at", "_event", "_value").rowsBetween(Window.unboundedPreceding, 0)
    own = merged.withColumn("_own", F.last("_value", True).over(order)).filter("_event = 0")
    blocks = merged.groupBy("_by", "_block").agg(F.max(F.when(F.col("_event") == 1, F.struct("_at", "_value"))).alias("_final"))
    earlier = Window.partitionBy("_by").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("_by", "_block", F.last("_final", True).over(earlier)["_value"].alias("_carried"))
    return own.join(carried, ["_by", "_block"]).select("_row.*", F.coalesce("_own", "_carried").alias(name))


def lookback(obs: DataFrame, as_of, days: float | None = None, hours: float | None = None,
             time_col: str = "captured_at") -> DataFrame:
    """Rows with ``as_of - period <= time_col <= as_of``.  The upper bound keeps replays from seeing
    the future; the lower bound is inclusive.  Both reach the Parquet scan as pushed filters."""
    start, end = window_bounds(as_of, days=days, hours=hours)
    t = F.col(time_col)
    return obs.filter((t >= start) & (t <= end))


def window_bounds(as_of, days: float | None = None, hours: float | None = None) -> tuple[Column, Column]:
    total_hours = (days or 0) * 24 + (hours or 0)
    end = F.lit(as_of).cast("timestamp_ntz") if not isinstance(as_of, Column) else as_of
    start = end - F.expr(f"INTERVAL {int(round(total_hours * 3600))} SECONDS")
    return start, end
