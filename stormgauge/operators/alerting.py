"""Alert decisions: current level per station, the hourly monitor cycle, history replay, and
combining model and threshold levels.

A decision for a station at time ``as_of`` looks at the station's observations captured in
``[as_of - 24 h, as_of]`` ordered by ``(captured_at, id)``: the trailing totals are the rain of the
window's last 1, 4 and 24 rows (NULL rain as 0), and the window's last row gives the reading time,
humidity and temperature.  Rows before the window never count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormgauge.functions import times
from stormgauge.functions.levels import level_of_rank, rank_of_level, threshold_rank
from stormgauge.operators import dedupe, series
from stormgauge.operators.series import SUM_TYPE, rain0
from stormgauge.scale import DEFAULT_HUMIDITY, DEFAULT_TEMP, HORIZONS, REPEAT_GAP_SECONDS

STATION = "station_id"
MEASURE_TYPE = "decimal(5,2)"


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp_ntz")


def window_decisions(obs: DataFrame, as_of, hours: int = 24,
                     horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """One row per station with rows in the window: the trailing totals of the window's last rows and
    the last row's reading time, humidity and temperature (raw; NULLs are kept).

    The last ``max(horizons)`` rows per station come from a ``row_number`` top-k, which Spark plans
    as a group limit on both sides of the shuffle, so a busy station sends at most that many rows
    per map task.
    """
    win = series.lookback(obs, as_of, hours=hours)
    k = max(horizons)
    newest = Window.partitionBy(STATION).orderBy(F.col("captured_at").desc(), F.col("id").desc())
    top = (win.select(STATION, "captured_at", "id", "precip", "humidity", "temp", "feels_like", "wind_max",
                      "observed_at")
           .withColumn("_rn", F.row_number().over(newest))
           .filter(F.col("_rn") <= k))
    r = rain0()
    last = ("humidity", "temp", "observed_at", "feels_like", "wind_max")
    return top.groupBy(STATION).agg(
        *[F.sum(F.when(F.col("_rn") <= n, r)).cast(SUM_TYPE).alias(f"precip_{n}h") for n in horizons],
        *[F.max(F.when(F.col("_rn") == 1, F.col(c))).alias(c) for c in last],
        *[F.max(F.when(F.col("_rn") == 2, F.col(c))).alias(f"_prev_{c}") for c in ("humidity", "temp")],
    ).select(STATION, *[f"precip_{n}h" for n in horizons], "humidity", "temp", "observed_at", "feels_like",
             "wind_max", "_prev_humidity", "_prev_temp")


def window_features(decided: DataFrame) -> DataFrame:
    """The ten model features of each station's current decision, from the window's last two rows:
    the window totals, the last row's measures and discomfort, and its change from the row before.
    NULL, NaN and infinities become 0, as in training."""
    from stormgauge.functions import weather
    from stormgauge.operators.features import FEATURES
    d = decided.select(
        STATION, "precip_1h", "precip_4h", "precip_24h", "humidity", "temp", "feels_like", "wind_max",
        weather.discomfort(F.col("temp"), F.col("humidity")).alias("discomfort"),
        (F.col("temp") - F.col("_prev_temp")).alias("temp_trend"),
        (F.col("humidity") - F.col("_prev_humidity")).alias("humidity_trend"))
    return d.select(STATION, *[weather.finite_or_zero(F.col(c)).alias(c) for c in FEATURES])


def current_alert(stations: DataFrame, obs: DataFrame, as_of, model=None, policy: str = "ml_first") -> DataFrame:
    """Each station's flood-risk level at ``as_of`` from the rain of its last 24 hours.

    A station without readings in the window gets the lowest level, zero totals, humidity 70,
    temperature 23, no reading time and ``no_data`` true.  With a fitted risk ``model`` the level is
    resolved from the model's prediction and the threshold level (see :func:`resolve_level`), and
    ``threshold_level``, ``model_level``, ``confidence`` and ``diverges`` are added.
    """
    decided = window_decisions(obs, as_of)
    if model is not None:
        return _with_model(current_alert(stations, obs, as_of), decided, model, policy)
    ids = stations.select(STATION).distinct()
    j = ids.join(decided, STATION, "left")
    zero = F.lit(0).cast(SUM_TYPE)
    no_data = F.col("precip_24h").isNull()
    out = j.select(
        STATION,
        *[F.coalesce(F.col(f"precip_{n}h"), zero).alias(f"precip_{n}h") for n in HORIZONS],
        F.coalesce(F.col("humidity"), F.lit(DEFAULT_HUMIDITY).cast(MEASURE_TYPE)).alias("humidity"),
        F.coalesce(F.col("temp"), F.lit(DEFAULT_TEMP).cast(MEASURE_TYPE)).alias("temp"),
        F.col("observed_at"),
        no_data.alias("no_data"),
    )
    rank = threshold_rank("precip_1h", "precip_4h", "precip_24h").cast("int")
    return out.select(STATION, level_of_rank(rank).alias("level"), rank.alias("rank"),
                      "precip_1h", "precip_4h", "precip_24h", "humidity", "temp", "observed_at",
                      "no_data")


def _with_model(current: DataFrame, decided: DataFrame, model, policy: str) -> DataFrame:
    from stormgauge.operators import ml
    scored = ml.score(model, window_features(decided)).select(
        STATION, F.col("predicted_level").alias("model_level"), "confidence")
    j = current.withColumnRenamed("level", "threshold_level").join(scored, STATION, "left")
    resolved = resolve_level(j, policy)
    return resolved.withColumn("rank", rank_of_level(F.col("level")))


def latest_alert(alerts: DataFrame) -> DataFrame:
    """Per station, the latest alert with a time (ties: highest id): its level and time.
    A partial aggregate of ``max(struct)``, so duplicates collapse before the shuffle."""
    timed = alerts.filter(F.col("occurred_at").isNotNull())
    latest = F.max(F.struct("occurred_at", "id", "level")).alias("_l")
    return (timed.groupBy(STATION).agg(latest)
            .select(STATION, F.col("_l.level").alias("last_level"),
                    F.col("_l.occurred_at").alias("last_at")))


def monitor_cycle(stations: DataFrame, obs: DataFrame, alerts: DataFrame, as_of,
                  gap_seconds: int = REPEAT_GAP_SECONDS, model=None, policy: str = "ml_first") -> DataFrame:
    """One hourly alert cycle: the current decision per station and whether it is saved.

    A decision is saved unless the station has no data, or its latest alert up to ``as_of`` has the
    same level and occurred less than ``gap_seconds`` before; later alerts play no part, so a cycle can be
    replayed.  With a fitted risk ``model`` the level is the one that :func:`resolve_level` gives, and
    ``threshold_level``, ``model_level``, ``diverges`` and two more columns are added: ``method``, ML
    where the level is the model's and THRESHOLD elsewhere, and ``confidence``, the model's or 1.
    """
    now = _ts(as_of)
    current = current_alert(stations, obs, as_of, model, policy)
    last = latest_alert(alerts.filter(F.col("occurred_at") <= now))
    j = current.join(last, STATION, "left")
    recent_same = ((F.col("last_level") == F.col("level"))
                   & ((F.unix_micros(now.cast("timestamp")) - F.unix_micros(F.col("last_at").cast("timestamp")))
                      < F.lit(gap_seconds * 1_000_000)))
    saved = ~F.col("no_data") & ~F.coalesce(recent_same, F.lit(False))
    source = []
    if model is not None:
        by_model = F.col("model_level") == F.col("level")
        source = ["threshold_level", "model_level", "diverges",
                  F.when(by_model, "ML").otherwise("THRESHOLD").alias("method"),
                  F.when(by_model, F.col("confidence")).otherwise(1.0).alias("confidence")]
    return j.select(STATION, "level", "precip_1h", "precip_4h", "precip_24h", "humidity", "temp",
                    "observed_at", "no_data", saved.alias("saved"), *source)


def current_conditions(obs: DataFrame, as_of, shift_hours: int = -3) -> DataFrame:
    """The weather card per station: the latest reading of the last 24 hours whose shifted capture
    time is not after ``as_of``, its nine measures (NULL as 0), its shifted time, and the station's
    current threshold level from the whole window.  Stations with an empty window give no row."""
    from stormgauge.schemas import MEASURES
    now = _ts(as_of)
    shift = F.make_dt_interval(hours=F.lit(shift_hours))
    win = series.lookback(obs, as_of, hours=24)
    eligible = win.filter(F.col("captured_at") + shift <= now)
    pick = F.max(F.struct("captured_at", "id", *MEASURES)).alias("_r")
    chosen = eligible.groupBy(STATION).agg(pick)
    decided = window_decisions(obs, as_of)
    rank = threshold_rank("precip_1h", "precip_4h", "precip_24h")
    levels = decided.select(STATION, level_of_rank(rank).alias("level"))
    zero = F.lit(0).cast(MEASURE_TYPE)
    return chosen.join(levels, STATION).select(
        STATION,
        (F.col("_r.captured_at") + shift).alias("reported_at"),
        *[F.coalesce(F.col(f"_r.{m}"), zero).alias(m) for m in MEASURES],
        "level",
    )


def evaluate_hourly(obs: DataFrame, start, end, window_hours: int = 24,
                    horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Replay the monitor at every whole hour ``t`` in ``[start, end]``: per station with rows in
    ``[t - window, t]``, the decision the hourly cycle would have made at ``t``.

    Each row knows its predecessor's 24-row frame (a bounded window, see :mod:`series`).  The
    predecessor ``p`` is the window's last row for the hours ``ceil(p.captured_at) <= t <
    captured_at`` (and the station's last row for the hours after it), up to 24 hours after ``p``;
    each such hour keeps the frame rows captured at or after ``t - window`` and sums its last 1, 4
    and 24 of them.  The work is proportional to the output: no joins, no per-hour scans.
    """
    k = max(horizons)
    t_start, t_end = _ts(start), _ts(end)
    span = F.make_dt_interval(hours=F.lit(window_hours))
    # No evaluation sees a reading outside these bounds, which the scan can prune by.
    obs = obs.filter(F.col("captured_at").between(t_start - span, t_end))
    positioned = series.with_positions(obs, with_total=True)
    expanded, w = series.blocked(positioned, k)
    cell = F.struct(F.col("captured_at").alias("t"), rain0().alias("r"))
    frame_prev = F.collect_list(cell).over(w.rowsBetween(-k, -1))
    frame_self = F.collect_list(cell).over(w.rowsBetween(-(k - 1), 0))
    lagged = expanded.select(
        STATION, "captured_at", series.POS, "_total", series.HALO,
        F.lag("captured_at").over(w).alias("_prev_t"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in ("humidity", "temp", "observed_at")],
        "humidity", "temp", "observed_at",
        frame_prev.alias("_frame_prev"), frame_self.alias("_frame_self"),
    )
    own = lagged.filter(~F.col(series.HALO))
    one_us = F.make_dt_interval(secs=F.lit(0.000001))

    def hours_between(lo: Column, hi: Column) -> Column:
        lo = F.greatest(_ceil_hour(lo), t_start)
        hi = F.least(times.trunc_hour(hi), t_end)
        return F.when(lo <= hi, F.sequence(lo, hi, F.make_dt_interval(hours=F.lit(1))))

    def evaluations(last_t, frame, humidity, temp, observed_at, hi) -> Column:
        return F.transform(
            F.coalesce(hours_between(last_t, hi), F.array().cast("array<timestamp_ntz>")),
            lambda t: F.struct(t.alias("evaluated_at"), frame.alias("frame"), humidity.alias("humidity"),
                               temp.alias("temp"), observed_at.alias("observed_at")))

    prev_evals = F.when(F.col("_prev_t").isNotNull(), evaluations(
        F.col("_prev_t"), F.col("_frame_prev"), F.col("_prev_humidity"), F.col("_prev_temp"),
        F.col("_prev_observed_at"), F.least(F.col("captured_at") - one_us, F.col("_prev_t") + span)))
    last_evals = F.when(F.col(series.POS) == F.col("_total"), evaluations(
        F.col("captured_at"), F.col("_frame_self"), F.col("humidity"), F.col("temp"),
        F.col("observed_at"), F.col("captured_at") + span))
    empty = F.array().cast("array<struct<evaluated_at:timestamp_ntz,"
                           "frame:array<struct<t:timestamp_ntz,r:decimal(5,2)>>,humidity:decimal(5,2),"
                           "temp:decimal(5,2),observed_at:timestamp_ntz>>")
    evs = own.select(STATION, F.explode(F.concat(F.coalesce(prev_evals, empty),
                                                 F.coalesce(last_evals, empty))).alias("e"))
    t = F.col("e.evaluated_at")
    keep = F.filter(F.col("e.frame"), lambda x: x["t"] >= t - span)
    n = F.size(keep)
    zero = F.lit(0).cast(SUM_TYPE)

    def total(arr: Column) -> Column:
        return F.aggregate(arr, zero, lambda acc, x: (acc + x["r"]).cast(SUM_TYPE))

    sums = [total(F.slice(keep, F.greatest(n - (h - 1), F.lit(1)), h)).alias(f"precip_{h}h")
            for h in horizons]
    out = evs.select(STATION, t.alias("evaluated_at"), *sums,
                     F.coalesce(F.col("e.humidity"), F.lit(DEFAULT_HUMIDITY).cast(MEASURE_TYPE)).alias("humidity"),
                     F.coalesce(F.col("e.temp"), F.lit(DEFAULT_TEMP).cast(MEASURE_TYPE)).alias("temp"),
                     F.col("e.observed_at").alias("observed_at"))
    rank = threshold_rank("precip_1h", "precip_4h", "precip_24h")
    return out.select(STATION, "evaluated_at", level_of_rank(rank).alias("level"),
                      "precip_1h", "precip_4h", "precip_24h", "humidity", "temp", "observed_at")


def _ceil_hour(ts: Column) -> Column:
    floor = times.trunc_hour(ts)
    return F.when(floor == ts, floor).otherwise(floor + F.make_dt_interval(hours=F.lit(1)))


def threshold_decisions(obs: DataFrame) -> DataFrame:
    """Every observation over the whole history with its trailing totals and threshold level."""
    acc = series.accumulate_rainfall(obs)
    rank = threshold_rank("precip_1h", "precip_4h", "precip_24h")
    return acc.withColumn("threshold_level", level_of_rank(rank)).withColumn("rank", rank.cast("int"))


def resolve_level(decisions: DataFrame, policy: str = "ml_first") -> DataFrame:
    """Combine ``model_level`` with ``threshold_level``.

    ``ml_first``: the model's level when present, even when it says lower; ``highest``: the more
    severe of the two.  ``diverges`` is true only when both exist and differ.
    """
    m, t = F.col("model_level"), F.col("threshold_level")
    if policy == "ml_first":
        level = F.coalesce(m, t)
    elif policy == "highest":
        level = F.when(m.isNull(), t).when(t.isNull(), m).otherwise(
            F.when(rank_of_level(m) >= rank_of_level(t), m).otherwise(t))
    else:
        raise ValueError(f"unknown policy {policy!r}")
    diverges = F.coalesce(m.isNotNull() & t.isNotNull() & (m != t), F.lit(False))
    return decisions.withColumn("level", level).withColumn("diverges", diverges)


def find_divergences(resolved: DataFrame) -> DataFrame:
    """Rows where model and thresholds both gave a level and disagree."""
    return resolved.filter(F.col("diverges"))


def conditions_as_of(obs: DataFrame, probes: DataFrame, window_hours: int = 24,
                     shift_hours: int = -3) -> DataFrame:
    """Backward as-of lookup for many probe times: for each ``(station_id, probe_at)`` the latest
    reading (by ``captured_at``, then ``id``) captured in ``[probe_at - window, probe_at]`` whose
    shifted capture time is not after the probe, with its nine measures (NULL as 0) and
    ``reported_at = captured_at + shift``.  Probes without such a reading give no row.

    Probes and readings are unioned per (station, capture day) and a running ``last(...,
    ignorenulls)`` finds each probe's latest same-day reading; a probe early in its day takes the
    previous day's last reading from a per-day table instead.  No task holds more than one
    station-day, and no probe is paired with more than that one candidate.
    """
    from stormgauge.schemas import MEASURES
    if window_hours > 24:
        raise ValueError("the lookup window spans at most one earlier day")
    lag = F.make_dt_interval(hours=F.lit(max(0, shift_hours)))
    span = F.make_dt_interval(hours=F.lit(window_hours))
    shift = F.make_dt_interval(hours=F.lit(shift_hours))
    rec = F.struct("captured_at", "id", *MEASURES)
    rows = obs.select(STATION, F.col("captured_at").alias("_t"), F.lit(0).alias("_kind"), F.col("id").alias("_id"),
                      rec.alias("_r"), F.lit(None).cast("timestamp_ntz").alias("probe_at"))
    asks = probes.select(STATION, (F.col("probe_at") - lag).alias("_t"), F.lit(1).alias("_kind"),
                         F.lit(None).cast("long").alias("_id"), F.lit(None).cast(rows.schema["_r"].dataType).alias("_r"),
                         "probe_at")
    both = rows.unionByName(asks).withColumn("_day", times.trunc_day(F.col("_t")))
    w = (Window.partitionBy(STATION, "_day").orderBy("_t", "_kind", "_id")
         .rowsBetween(Window.unboundedPreceding, 0))
    same_day = (both.withColumn("_m", F.last("_r", ignorenulls=True).over(w))
                .filter(F.col("_kind") == 1).select(STATION, "probe_at", "_day", "_m"))
    last_of_day = (rows.withColumn("_day", times.trunc_day(F.col("_t")))
                   .groupBy(STATION, "_day").agg(F.max("_r").alias("_carry"))
                   .withColumn("_day", F.col("_day") + F.make_dt_interval(days=F.lit(1))))
    j = same_day.join(last_of_day, [STATION, "_day"], "left")
    pick = F.coalesce(F.col("_m"), F.col("_carry"))
    found = j.select(STATION, "probe_at", pick.alias("_p")).filter(
        F.col("_p").isNotNull() & (F.col("_p.captured_at") >= F.col("probe_at") - span))
    zero = F.lit(0).cast(MEASURE_TYPE)
    return found.select(STATION, "probe_at", (F.col("_p.captured_at") + shift).alias("reported_at"),
                        *[F.coalesce(F.col(f"_p.{m}"), zero).alias(m) for m in MEASURES])


def level_transitions(decisions: DataFrame) -> DataFrame:
    """Readings whose threshold level differs from the station's previous stored reading, with
    both levels and the trailing totals: the escalations and stand-downs of each station.  A
    station's first reading is not a transition.  Uses the positions the decisions carry, in one
    more bounded lag window."""
    positioned = decisions if series.POS in decisions.columns else series.with_positions(decisions)
    expanded, w = series.blocked(positioned, 1)
    prev = F.lag("threshold_level").over(w)
    marked = series.own_rows(expanded.withColumn("from_level", prev))
    return marked.filter(F.col("from_level").isNotNull() & (F.col("from_level") != F.col("threshold_level"))).select(
        "id", STATION, "captured_at", "from_level", F.col("threshold_level").alias("to_level"),
        "precip_1h", "precip_4h", "precip_24h")


def verify_alert_log(obs: DataFrame, alerts: DataFrame, grace_hours: int = 2) -> DataFrame:
    """The station-hours at which the logged level was not the one that the rain up to then warranted:
    ``missed`` where it was lower, ``false_alarm`` where it was higher.

    A logged level stands until another is logged, and an alert may follow its hour by less than
    ``grace_hours``.  Alerts without a time or with an unknown level count as not logged, and station-hours
    before a station's first alert are not judged.
    """
    totals = series.accumulate_rainfall_hours(dedupe.counted_hours(obs))
    rank = threshold_rank("precip_1h", "precip_4h", "precip_24h")
    logged = alerts.filter(rank_of_level(F.col("level")).isNotNull())
    due = F.col("observed_at") + F.make_dt_interval(hours=F.lit(grace_hours))
    found = series.latest_before(totals.withColumn("_rank", rank), due, logged, F.col("occurred_at"), F.struct("id", "level"))
    given = rank_of_level(F.col("latest.level"))
    return found.filter(given != F.col("_rank")).select(
        STATION, "observed_at", "precip_1h", "precip_4h", "precip_24h", level_of_rank(F.col("_rank")).alias("warranted_level"),
        F.col("latest.level").alias("logged_level"), F.col("latest.id").alias("alert_id"),
        F.when(given < F.col("_rank"), "missed").otherwise("false_alarm").alias("verdict"))
