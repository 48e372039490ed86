"""Station reports: rainfall statistics, coverage, freshness, the statistics overview and chart
series.  Every report is an aggregate per station; Spark combines them map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormgauge.operators import series

STATION = "station_id"

# Chart periods and the days they cover; any other text means one day.
PERIOD_DAYS = {"24h": 1, "7d": 7, "30d": 30}


def precipitation_stats(obs: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per station over the last ``days``: mean and maximum hourly rain (NULLs skipped), readings
    stored (repeats included) and readings with rain (it counts readings, not days)."""
    win = series.lookback(obs, as_of, days=days)
    return win.groupBy(STATION).agg(
        F.avg(F.col("precip").cast("double")).alias("mean_precip"),
        F.max("precip").alias("max_precip"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("precip") > 0).alias("rainy_readings"))


def coverage_profile(obs: DataFrame) -> DataFrame:
    """Per station: rows stored and the first and last capture and observation times."""
    return obs.groupBy(STATION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("captured_at").alias("first_captured"), F.max("captured_at").alias("last_captured"),
        F.min("observed_at").alias("first_observed"), F.max("observed_at").alias("last_observed"))


def station_health(stations: DataFrame, obs: DataFrame, alerts: DataFrame, as_of) -> DataFrame:
    """Data freshness per station: readings in the last 24 hours and alert-log rows, graded
    ``unhealthy`` (no recent readings), ``warning`` (no alert log) or ``healthy``."""
    recent = series.lookback(obs, as_of, hours=24).groupBy(STATION).agg(
        F.count(F.lit(1)).alias("readings_24h"))
    logged = alerts.groupBy(STATION).agg(F.count(F.lit(1)).alias("alert_rows"))
    j = stations.select(STATION).distinct().join(recent, STATION, "left").join(logged, STATION, "left")
    r24 = F.coalesce(F.col("readings_24h"), F.lit(0)).cast("long")
    ar = F.coalesce(F.col("alert_rows"), F.lit(0)).cast("long")
    status = F.when(r24 == 0, "unhealthy").when(ar == 0, "warning").otherwise("healthy")
    return j.select(STATION, r24.alias("readings_24h"), ar.alias("alert_rows"), status.alias("status"))


def statistics_overview(stations: DataFrame, obs: DataFrame, alerts: DataFrame, as_of,
                        days: int = 30, last_alerts: int = 100) -> DataFrame:
    """Per station: 30-day rainfall figures (0 for an empty window), readings in the last 24 hours,
    and the level mix of its ``last_alerts`` newest timed alerts."""
    start24, end = series.window_bounds(as_of, hours=24)
    month = series.lookback(obs, as_of, days=days).groupBy(STATION).agg(
        F.avg(F.col("precip").cast("double")).alias("mean_precip_30d"),
        F.max(F.col("precip").cast("double")).alias("max_precip_30d"),
        F.count(F.lit(1)).alias("readings_30d"),
        F.count_if(F.col("precip") > 0).alias("rainy_readings_30d"),
        F.count_if((F.col("captured_at") >= start24) & (F.col("captured_at") <= end)).alias("readings_24h"))
    w = Window.partitionBy(STATION).orderBy(F.col("occurred_at").desc(), F.col("id").desc())
    newest = (alerts.filter(F.col("occurred_at").isNotNull())
              .select(STATION, "level", F.row_number().over(w).alias("_rn"))
              .filter(F.col("_rn") <= last_alerts))
    per_level = newest.groupBy(STATION, "level").agg(F.count(F.lit(1)).alias("_n"))
    mix = per_level.groupBy(STATION).agg(
        F.sum("_n").alias("recent_alerts"),
        F.map_from_entries(F.collect_list(F.struct("level", "_n"))).alias("level_counts"))
    j = stations.select(STATION).distinct().join(month, STATION, "left").join(mix, STATION, "left")
    return j.select(
        STATION,
        F.coalesce("mean_precip_30d", F.lit(0.0)).alias("mean_precip_30d"),
        F.coalesce("max_precip_30d", F.lit(0.0)).alias("max_precip_30d"),
        F.coalesce("readings_30d", F.lit(0)).cast("long").alias("readings_30d"),
        F.coalesce("rainy_readings_30d", F.lit(0)).cast("long").alias("rainy_readings_30d"),
        F.coalesce("readings_24h", F.lit(0)).cast("long").alias("readings_24h"),
        F.coalesce("recent_alerts", F.lit(0)).cast("long").alias("recent_alerts"),
        F.coalesce("level_counts", F.create_map().cast("map<string,bigint>")).alias("level_counts"))


def history_series(obs: DataFrame, as_of, period: str = "24h") -> DataFrame:
    """Chart series per station over the chosen period: time-ordered labels (``dd/MM HH:mm`` of the
    capture time), temperature, humidity and rain with NULL as 0, and the point count.  The arrays
    are the output itself, so each holds one station's readings of the period."""
    days = PERIOD_DAYS.get(period, 1)
    win = series.lookback(obs, as_of, days=days)
    zero = F.lit(0).cast("decimal(5,2)")
    pts = win.select(STATION, F.struct(
        "captured_at", "id",
        F.date_format("captured_at", "dd/MM HH:mm").alias("label"),
        F.coalesce("temp", zero).alias("temp"), F.coalesce("humidity", zero).alias("humidity"),
        F.coalesce("precip", zero).alias("precip")).alias("p"))
    g = pts.groupBy(STATION).agg(F.sort_array(F.collect_list("p")).alias("_p"))
    return g.select(
        STATION, F.lit(period).alias("period"),
        F.transform("_p", lambda p: p["label"]).alias("labels"),
        F.transform("_p", lambda p: p["temp"]).alias("temperature"),
        F.transform("_p", lambda p: p["humidity"]).alias("humidity"),
        F.transform("_p", lambda p: p["precip"]).alias("precipitation"),
        F.size("_p").alias("points"))


def regional_risk_summary(stations: DataFrame, current: DataFrame) -> DataFrame:
    """Per region (NULL region as its own group): stations, stations without data, the count at
    each level and the most severe current level, from per-station current decisions."""
    from stormgauge.functions.levels import level_of_rank
    from stormgauge.scale import LEVELS
    j = stations.select(STATION, F.trim("region").alias("region")).join(current, STATION)
    counts = [F.count_if(F.col("level") == F.lit(lv)).alias(lv.lower()) for lv in LEVELS]
    g = j.groupBy("region").agg(
        F.count(F.lit(1)).alias("stations"), F.count_if(F.col("no_data")).alias("no_data"), *counts,
        F.max("rank").alias("_top"))
    return g.select("region", "stations", "no_data", *[lv.lower() for lv in LEVELS],
                    level_of_rank(F.col("_top")).alias("worst_level"))


def storm_events(obs: DataFrame, block_rows: int = series.BLOCK_ROWS) -> DataFrame:
    """Rain spells per station: maximal runs of consecutive stored readings (in ``captured_at, id``
    order) with rain above 0 (NULL rain counts as dry), with first and last capture time, reading
    count, total and peak hourly rain.

    Spell starts come from a bounded lag window, each wet reading takes the latest start at or
    before it (a blocked prefix maximum), and the spells are summed by a partial aggregate - so a
    station, or a long spell, never has to sit in one task.
    """
    positioned = series.with_positions(obs.select(STATION, "id", "captured_at", "precip"))
    expanded, w = series.blocked(positioned, 1, block_rows=block_rows)
    wet = F.coalesce(F.col("precip") > 0, F.lit(False))
    prev_wet = F.coalesce(F.lag(wet).over(w), F.lit(False))
    marked = series.own_rows(expanded.withColumn("_wet", wet).withColumn("_start", wet & ~prev_wet))
    spells = series.run_starts(marked.filter(F.col("_wet")), block_rows)
    return spells.groupBy(STATION, "_run").agg(
        F.min("captured_at").alias("started_at"), F.max("captured_at").alias("ended_at"),
        F.count(F.lit(1)).alias("readings"),
        F.sum("precip").cast("decimal(15,2)").alias("total_precip"),
        F.max("precip").alias("peak_precip")).drop("_run")


def daily_station_record(obs: DataFrame) -> DataFrame:
    """Per station and local day: hours covered, rain, extremes of temperature and humidity, and how far
    that day's first forecast was off.  Implausible and missing values are left out, and a column without
    any value is NULL."""
    from stormgauge.operators.dedupe import counted_hours
    temp, humidity = F.when(F.col("temp").between(-20, 60), F.col("temp")), F.when(F.col("humidity").between(0, 100), F.col("humidity"))
    rain = F.when(F.col("precip") >= 0, F.col("precip"))
    first = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct("id", c)))[c]  # in id order
    days = counted_hours(obs).groupBy("station_id", F.to_date("observed_at").alias("day")).agg(
        F.count("*").alias("hours"), F.sum(rain).cast("decimal(15,2)").alias("rain_total"), F.max(rain).alias("rain_max"),
        F.min(temp).alias("temp_low"), F.max(temp).alias("temp_high"), F.min(humidity).alias("humidity_low"),
        *[first(c).alias(c) for c in ("temp_min", "temp_max", "humidity_min")])
    errors = {"low_error": ("temp_min", "temp_low"), "high_error": ("temp_max", "temp_high"), "humidity_error": ("humidity_min", "humidity_low")}
    return days.select("station_id", "day", "hours", "rain_total", "rain_max", "temp_low", "temp_high", "humidity_low",
                       *[(F.col(a) - F.col(b)).cast("decimal(6,2)").alias(c) for c, (a, b) in errors.items()])
