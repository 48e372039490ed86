"""Per-reading derived columns: threshold levels, training labels, weather features, model features
and alerting defaults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgauge.functions import weather
from stormgauge.functions.levels import horizon_rank, level_of_rank, threshold_rank
from stormgauge.operators import series
from stormgauge.scale import DEFAULT_HUMIDITY, DEFAULT_TEMP, HORIZONS

# Model features in the order the forest sees them.
FEATURES = ["precip_1h", "precip_4h", "precip_24h", "humidity", "temp", "feels_like", "wind_max",
            "discomfort", "temp_trend", "humidity_trend"]


def classify_by_threshold(with_totals: DataFrame) -> DataFrame:
    """Add ``level`` and ``rank`` from the trailing totals ``precip_1h/4h/24h``."""
    rank = threshold_rank("precip_1h", "precip_4h", "precip_24h")
    return with_totals.withColumn("rank", rank.cast("int")).withColumn("level", level_of_rank(rank))


def training_labels(with_totals: DataFrame) -> DataFrame:
    """Add the level of each horizon separately and ``label``, the most severe of the three."""
    ranks = [horizon_rank(f"precip_{n}h", i) for i, n in enumerate(HORIZONS)]
    cols = [level_of_rank(r).alias(f"level_{n}h") for r, n in zip(ranks, HORIZONS)]
    return with_totals.select("*", *cols, level_of_rank(F.greatest(*ranks)).alias("label"))


def weather_features(obs: DataFrame) -> DataFrame:
    """Discomfort, temperature and humidity trends and rain intensity per reading, in one pass."""
    trended = series.add_trends(obs, cols=("temp", "humidity"))
    return trended.select(
        "*",
        weather.discomfort(F.col("temp"), F.col("humidity")).alias("discomfort"),
        weather.rain_intensity(F.col("precip")).alias("intensity"),
    )


def model_features(obs: DataFrame) -> DataFrame:
    """The ten model features per reading as doubles, NULL, NaN and infinities as 0, plus the
    threshold ``label`` of the raw totals.  Totals and trends come from one bounded-window pass."""
    s = series.series_features(obs, trends=("temp", "humidity"))
    s = s.withColumn("discomfort", weather.discomfort(F.col("temp"), F.col("humidity")))
    labelled = classify_by_threshold(s).withColumnRenamed("level", "label")
    return labelled.select("id", "station_id", "captured_at",
                           *[weather.finite_or_zero(F.col(c)).alias(c) for c in FEATURES], "label")


def fill_defaults(obs: DataFrame, as_of, columns: Sequence[str] = ("precip", "humidity", "temp")) -> DataFrame:
    """Fill missing alerting inputs: rain 0, humidity 70, temperature 23, reading time ``as_of``.
    Out-of-range values pass unchanged; only missing values are filled."""
    defaults = {"precip": 0, "humidity": DEFAULT_HUMIDITY, "temp": DEFAULT_TEMP}
    filled = {c: F.coalesce(F.col(c), F.lit(defaults[c]).cast("decimal(5,2)")).alias(c) for c in columns}
    filled["observed_at"] = F.coalesce(F.col("observed_at"), F.lit(as_of).cast("timestamp_ntz")).alias(
        "observed_at")
    return obs.select(*[filled.get(c, F.col(c)) for c in obs.columns])


def latest_observation(obs: DataFrame) -> DataFrame:
    """The most recently captured row of each station (ties: highest id), all columns unchanged.
    A partial aggregate of ``max(struct)``: one row per station leaves each map task."""
    rest = [c for c in obs.columns if c not in ("captured_at", "id")]
    latest = obs.groupBy("station_id").agg(F.max(F.struct("captured_at", "id", *rest)).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in obs.columns])
