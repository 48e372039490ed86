"""History jobs: per-reading totals, trends, levels, labels and weather features over the stored
observation history, plus the lookback window and latest reading."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.functions import weather
from stormgauge.operators import features, series
from stormgauge.plans import DEFAULT_AS_OF
from stormgauge.plans.sql_parts import AS_OF, RANK, TOTALS_CTE, level_of, rank_1h, rank_4h, rank_24h
from stormgauge.sources.tables import read_table

# Reference SQL for the trailing 1/4/24-reading rain totals of every observation.
ACCUMULATE_RAINFALL_SQL = f"""
WITH {TOTALS_CTE.format(source="observations")}
SELECT id, station_id, captured_at, precip_1h, precip_4h, precip_24h FROM acc
"""

# Reference SQL for clock-window totals over observation time.
ACCUMULATE_RAINFALL_HOURS_SQL = """
SELECT o.id, o.station_id, o.observed_at,
  CASE WHEN o.observed_at IS NOT NULL THEN CAST(coalesce(sum(CASE WHEN p.observed_at = o.observed_at
       THEN coalesce(p.precip, 0) END), 0) AS DECIMAL(15,2)) END AS precip_1h,
  CASE WHEN o.observed_at IS NOT NULL THEN CAST(coalesce(sum(CASE WHEN p.observed_at >= o.observed_at - INTERVAL 3 HOUR
       THEN coalesce(p.precip, 0) END), 0) AS DECIMAL(15,2)) END AS precip_4h,
  CASE WHEN o.observed_at IS NOT NULL THEN CAST(coalesce(sum(coalesce(p.precip, 0)), 0) AS DECIMAL(15,2)) END AS precip_24h
FROM observations o LEFT JOIN observations p
  ON p.station_id = o.station_id AND p.observed_at <= o.observed_at
 AND p.observed_at >= o.observed_at - INTERVAL 23 HOUR
GROUP BY o.id, o.station_id, o.observed_at
"""

# Reference SQL for the change of each measure from the station's previous stored reading.
ADD_TRENDS_SQL = """
SELECT id, station_id,
  CAST(temp - lag(temp) OVER w AS DECIMAL(6,2)) AS temp_trend,
  CAST(humidity - lag(humidity) OVER w AS DECIMAL(6,2)) AS humidity_trend,
  CAST(precip - lag(precip) OVER w AS DECIMAL(6,2)) AS precip_trend
FROM observations WINDOW w AS (PARTITION BY station_id ORDER BY captured_at, id)
"""

# Reference SQL for the threshold level of every reading.
CLASSIFY_BY_THRESHOLD_SQL = f"""
WITH {TOTALS_CTE.format(source="observations")}
SELECT id, station_id, {level_of(RANK)} AS level, CAST({RANK} AS INTEGER) AS rank FROM acc
"""

# Reference SQL for the per-horizon levels and the training label.
TRAINING_LABELS_SQL = f"""
WITH {TOTALS_CTE.format(source="observations")}
SELECT id, {level_of(rank_1h('precip_1h'))} AS level_1h, {level_of(rank_4h('precip_4h'))} AS level_4h,
  {level_of(rank_24h('precip_24h'))} AS level_24h, {level_of(RANK)} AS label FROM acc
"""

# Reference SQL for the thermal discomfort index.
DISCOMFORT_INDEX_SQL = """
SELECT id, CAST(temp AS DOUBLE) - (0.55 - 0.0055 * CAST(humidity AS DOUBLE)) * (CAST(temp AS DOUBLE) - 14.5)
  AS discomfort FROM observations
"""

INTENSITY_CASE = """CASE WHEN precip > 0 AND precip <= 0.1 THEN 'Sem chuva'
  WHEN precip > 0.1 AND precip <= 2.5 THEN 'Fraca' WHEN precip > 2.5 AND precip <= 10 THEN 'Moderada'
  WHEN precip > 10 AND precip <= 50 THEN 'Forte' WHEN precip > 50 THEN 'Muito forte' END"""

# Reference SQL for the rain intensity class.
RAIN_INTENSITY_SQL = f"SELECT id, {INTENSITY_CASE} AS intensity FROM observations"

# Reference SQL for the plain-language weather condition.
WEATHER_CONDITION_SQL = """
SELECT id, CASE WHEN coalesce(precip, 0) > 10 THEN 'Chuva forte' WHEN coalesce(precip, 0) > 2 THEN 'Chuva fraca'
  WHEN coalesce(temp, 0) > 30 THEN 'Muito quente' WHEN coalesce(temp, 0) < 15 THEN 'Muito frio'
  WHEN coalesce(temp, 0) > 25 THEN 'Quente' WHEN coalesce(temp, 0) < 20 THEN 'Fresco'
  ELSE 'Tempo agradável' END AS condition FROM observations
"""

# Reference SQL for discomfort, trends and intensity in one pass.
WEATHER_FEATURES_SQL = f"""
SELECT id, station_id,
  CAST(temp AS DOUBLE) - (0.55 - 0.0055 * CAST(humidity AS DOUBLE)) * (CAST(temp AS DOUBLE) - 14.5) AS discomfort,
  CAST(temp - lag(temp) OVER w AS DECIMAL(6,2)) AS temp_trend,
  CAST(humidity - lag(humidity) OVER w AS DECIMAL(6,2)) AS humidity_trend,
  {INTENSITY_CASE} AS intensity
FROM observations WINDOW w AS (PARTITION BY station_id ORDER BY captured_at, id)
"""


def _z(expr: str) -> str:
    return f"coalesce(CASE WHEN isfinite(CAST({expr} AS DOUBLE)) THEN CAST({expr} AS DOUBLE) END, 0.0)"


def features_sql(source: str) -> str:
    """Reference SQL for the ten model features and the label over ``source``."""
    return f"""
WITH {TOTALS_CTE.format(source=source)},
f AS (
  SELECT *, CAST(temp AS DOUBLE) - (0.55 - 0.0055 * CAST(humidity AS DOUBLE)) * (CAST(temp AS DOUBLE) - 14.5) AS disc,
    temp - lag(temp) OVER (PARTITION BY station_id ORDER BY captured_at, id) AS t_tr,
    humidity - lag(humidity) OVER (PARTITION BY station_id ORDER BY captured_at, id) AS h_tr
  FROM acc
)
SELECT id, {_z('precip_1h')} AS precip_1h, {_z('precip_4h')} AS precip_4h, {_z('precip_24h')} AS precip_24h,
  {_z('humidity')} AS humidity, {_z('temp')} AS temp, {_z('feels_like')} AS feels_like,
  {_z('wind_max')} AS wind_max, {_z('disc')} AS discomfort, {_z('t_tr')} AS temp_trend,
  {_z('h_tr')} AS humidity_trend, {level_of(RANK)} AS label
FROM f
"""


# Reference SQL for the ten cleaned model features of every reading.
PREPARE_FEATURES_SQL = f"""
SELECT * EXCLUDE (label) FROM ({features_sql("observations")})
"""

# Reference SQL for filling alerting defaults.
FILL_DEFAULTS_SQL = f"""
SELECT id, station_id, coalesce(observed_at, {AS_OF}) AS observed_at,
  CAST(coalesce(precip, 0) AS DECIMAL(5,2)) AS precip, CAST(coalesce(humidity, 70) AS DECIMAL(5,2)) AS humidity,
  CAST(coalesce(temp, 23) AS DECIMAL(5,2)) AS temp, captured_at FROM observations
"""

# Reference SQL for the 7-day lookback window.
LOOKBACK_SQL = f"""
SELECT * FROM observations
WHERE captured_at >= {AS_OF} - INTERVAL 7 DAY AND captured_at <= {AS_OF}
"""

# Reference SQL for the latest stored reading of each station.
LATEST_OBSERVATION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY captured_at DESC, id DESC) AS rn
  FROM observations) WHERE rn = 1
"""


def _obs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "observations")


def accumulate_rainfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing rain totals over the last 1, 4 and 24 stored readings of each station."""
    acc = series.accumulate_rainfall(_obs(spark, base_dir))
    return acc.select("id", "station_id", "captured_at", "precip_1h", "precip_4h", "precip_24h")


def accumulate_rainfall_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing rain totals over clock windows of 1, 4 and 24 hours of observation time."""
    return series.accumulate_rainfall_hours(_obs(spark, base_dir))


def add_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of temperature, humidity and rain from each station's previous stored reading."""
    t = series.add_trends(_obs(spark, base_dir))
    return t.select("id", "station_id", "temp_trend", "humidity_trend", "precip_trend")


def classify_by_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Threshold level and rank of every stored reading."""
    acc = series.accumulate_rainfall(_obs(spark, base_dir))
    return features.classify_by_threshold(acc).select("id", "station_id", "level", "rank")


def training_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-horizon levels and the training label of every stored reading."""
    acc = series.accumulate_rainfall(_obs(spark, base_dir))
    return features.training_labels(acc).select("id", "level_1h", "level_4h", "level_24h", "label")


def discomfort_index(spark: SparkSession, base_dir: str) -> DataFrame:
    obs = _obs(spark, base_dir)
    return obs.select("id", weather.discomfort(F.col("temp"), F.col("humidity")).alias("discomfort"))


def rain_intensity(spark: SparkSession, base_dir: str) -> DataFrame:
    obs = _obs(spark, base_dir)
    return obs.select("id", weather.rain_intensity(F.col("precip")).alias("intensity"))


def weather_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    obs = _obs(spark, base_dir)
    return obs.select("id", weather.weather_condition(F.col("precip"), F.col("temp")).alias("condition"))


def weather_features(spark: SparkSession, base_dir: str) -> DataFrame:
    wf = features.weather_features(_obs(spark, base_dir))
    return wf.select("id", "station_id", "discomfort", "temp_trend", "humidity_trend", "intensity")


def prepare_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten cleaned model features of every stored reading."""
    mf = features.model_features(_obs(spark, base_dir))
    return mf.select("id", *features.FEATURES)


def fill_defaults(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    obs = _obs(spark, base_dir).select("id", "station_id", "observed_at", "precip", "humidity", "temp",
                                       "captured_at")
    return features.fill_defaults(obs, as_of)


def lookback(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Observations captured in ``[as_of - days, as_of]``."""
    return series.lookback(_obs(spark, base_dir), as_of, days=days)


def latest_observation(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.latest_observation(_obs(spark, base_dir))
