"""Report jobs: rainfall statistics, coverage, freshness, the statistics overview, chart series,
data quality and table-rule checks."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stormgauge.operators import dedupe, gaps, network, quality, reports, storms
from stormgauge.plans import DEFAULT_AS_OF
from stormgauge.plans.sql_parts import AS_OF, COUNTED_HOURS_CTE
from stormgauge.session import run_folder
from stormgauge.sources import sinks
from stormgauge.sources.tables import read_table

# Reference SQL for 30-day rainfall statistics per station.
PRECIPITATION_STATS_SQL = f"""
SELECT station_id, avg(CAST(precip AS DOUBLE)) AS mean_precip, max(precip) AS max_precip,
  count(*) AS readings, count(*) FILTER (WHERE precip > 0) AS rainy_readings
FROM observations WHERE captured_at >= {AS_OF} - INTERVAL 30 DAY AND captured_at <= {AS_OF}
GROUP BY station_id
"""

# Reference SQL for the coverage profile per station.
COVERAGE_PROFILE_SQL = """
SELECT station_id, count(*) AS rows, min(captured_at) AS first_captured, max(captured_at) AS last_captured,
  min(observed_at) AS first_observed, max(observed_at) AS last_observed
FROM observations GROUP BY station_id
"""

# Reference SQL for the data freshness grade per station.
STATION_HEALTH_SQL = f"""
WITH r AS (SELECT station_id, count(*) AS n FROM observations
           WHERE captured_at >= {AS_OF} - INTERVAL 24 HOUR AND captured_at <= {AS_OF} GROUP BY station_id),
     a AS (SELECT station_id, count(*) AS n FROM alerts GROUP BY station_id)
SELECT s.station_id, coalesce(r.n, 0) AS readings_24h, coalesce(a.n, 0) AS alert_rows,
  CASE WHEN coalesce(r.n, 0) = 0 THEN 'unhealthy' WHEN coalesce(a.n, 0) = 0 THEN 'warning' ELSE 'healthy' END AS status
FROM (SELECT DISTINCT station_id FROM stations) s LEFT JOIN r USING (station_id) LEFT JOIN a USING (station_id)
"""

# Reference SQL for the per-station statistics overview.
STATISTICS_OVERVIEW_SQL = f"""
WITH m AS (
  SELECT station_id, avg(CAST(precip AS DOUBLE)) AS mean_p, max(CAST(precip AS DOUBLE)) AS max_p, count(*) AS n30,
    count(*) FILTER (WHERE precip > 0) AS rainy
  FROM observations WHERE captured_at >= {AS_OF} - INTERVAL 30 DAY AND captured_at <= {AS_OF} GROUP BY station_id),
d AS (SELECT station_id, count(*) AS n24 FROM observations
      WHERE captured_at >= {AS_OF} - INTERVAL 24 HOUR AND captured_at <= {AS_OF} GROUP BY station_id),
top AS (SELECT station_id, level FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY occurred_at DESC, id DESC) AS rn
  FROM alerts WHERE occurred_at IS NOT NULL) WHERE rn <= 100),
lv AS (SELECT station_id, level, count(*) AS c FROM top GROUP BY station_id, level),
mix AS (SELECT station_id, sum(c) AS n, map_from_entries(list((level, c))) AS mp FROM lv GROUP BY station_id)
SELECT s.station_id, coalesce(mean_p, 0.0) AS mean_precip_30d, coalesce(max_p, 0.0) AS max_precip_30d,
  coalesce(n30, 0) AS readings_30d, coalesce(rainy, 0) AS rainy_readings_30d, coalesce(n24, 0) AS readings_24h,
  CAST(coalesce(mix.n, 0) AS BIGINT) AS recent_alerts, coalesce(mix.mp, MAP {{}}) AS level_counts
FROM (SELECT DISTINCT station_id FROM stations) s LEFT JOIN m USING (station_id) LEFT JOIN d USING (station_id)
  LEFT JOIN mix USING (station_id)
"""

# Reference SQL for the 24-hour chart series per station.
HISTORY_SERIES_SQL = f"""
SELECT station_id, '24h' AS period,
  list(strftime(captured_at, '%d/%m %H:%M') ORDER BY captured_at, id) AS labels,
  list(coalesce(temp, 0) ORDER BY captured_at, id) AS temperature,
  list(coalesce(humidity, 0) ORDER BY captured_at, id) AS humidity,
  list(coalesce(precip, 0) ORDER BY captured_at, id) AS precipitation,
  CAST(count(*) AS INTEGER) AS points
FROM observations WHERE captured_at >= {AS_OF} - INTERVAL 1 DAY AND captured_at <= {AS_OF}
GROUP BY station_id
"""

# Reference SQL for the data-quality counts per station and issue.
DATA_QUALITY_REPORT_SQL = f"""
WITH c AS (
  SELECT station_id,
    count(*) FILTER (WHERE precip < 0) AS negative_precip,
    count(*) FILTER (WHERE humidity < 0 OR humidity > 100) AS humidity_out_of_range,
    count(*) FILTER (WHERE temp < -20 OR temp > 60) AS temp_out_of_range,
    count(*) FILTER (WHERE captured_at > {AS_OF}) AS future_rows,
    count(*) FILTER (WHERE captured_at < {AS_OF} - INTERVAL 365 DAY) AS stale_rows
  FROM observations GROUP BY station_id)
SELECT station_id, issue, rows FROM (UNPIVOT c ON negative_precip, humidity_out_of_range, temp_out_of_range,
  future_rows, stale_rows INTO NAME issue VALUE rows) WHERE rows > 0
"""

# Reference SQL for the table-rule violations.
CHECK_CONSTRAINTS_SQL = """
SELECT source_table, id, violations FROM (
  SELECT 'observations' AS source_table, id, list_filter([
    CASE WHEN observed_at IS NULL THEN 'observed_at_missing' END,
    CASE WHEN humidity < 0 OR humidity > 100 THEN 'humidity_range' END,
    CASE WHEN precip < 0 THEN 'precip_negative' END], lambda x: x IS NOT NULL) AS violations
  FROM observations
  UNION ALL
  SELECT 'alerts', id, list_filter([
    CASE WHEN level IS NULL OR level NOT IN ('MUITO_BAIXO', 'BAIXO', 'MODERADO', 'ALTO', 'MUITO_ALTO')
         THEN 'level_unknown' END,
    CASE WHEN confidence < 0 OR confidence > 1 THEN 'confidence_range' END,
    CASE WHEN precip_1h < 0 OR precip_4h < 0 OR precip_24h < 0 THEN 'precip_negative' END], lambda x: x IS NOT NULL)
  FROM alerts) WHERE len(violations) > 0
"""

# Reference SQL for the de-duplicated observation history.
DEDUPE_OBSERVATIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, observed_at ORDER BY id) AS rn FROM observations
  WHERE observed_at IS NOT NULL) WHERE rn = 1
UNION ALL SELECT *, FROM observations WHERE observed_at IS NULL
"""


def _read(spark, base_dir, *names):
    return [read_table(spark, base_dir, n) for n in names]


def precipitation_stats(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    (obs,) = _read(spark, base_dir, "observations")
    return reports.precipitation_stats(obs, as_of)


def coverage_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    (obs,) = _read(spark, base_dir, "observations")
    return reports.coverage_profile(obs)


def station_health(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    stations, obs, alerts = _read(spark, base_dir, "stations", "observations", "alerts")
    return reports.station_health(stations, obs, alerts, as_of)


def statistics_overview(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    stations, obs, alerts = _read(spark, base_dir, "stations", "observations", "alerts")
    return reports.statistics_overview(stations, obs, alerts, as_of)


def history_series(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                   period: str = "24h") -> DataFrame:
    (obs,) = _read(spark, base_dir, "observations")
    return reports.history_series(obs, as_of, period)


def data_quality_report(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    (obs,) = _read(spark, base_dir, "observations")
    return quality.data_quality_report(obs, as_of)


def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    obs, alerts = _read(spark, base_dir, "observations", "alerts")
    return quality.check_constraints(obs, alerts)


def dedupe_observations(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the observation history with each station-hour once (first stored row wins) to a new
    folder and return it as written."""
    (obs,) = _read(spark, base_dir, "observations")
    out = out_dir or run_folder(spark, "dedupe_observations")
    table = os.path.join(out, "observations")
    sinks.write_table(dedupe.dedupe_observations(obs), table)
    return spark.read.parquet(table)


# Reference SQL for rain spells: gaps and islands over each station's stored readings.
STORM_EVENTS_SQL = """
WITH o AS (SELECT *, coalesce(precip > 0, false) AS wet FROM observations),
s AS (SELECT *, CASE WHEN wet AND NOT coalesce(lag(wet) OVER w, false) THEN 1 ELSE 0 END AS st
      FROM o WINDOW w AS (PARTITION BY station_id ORDER BY captured_at, id)),
g AS (SELECT *, sum(st) OVER (PARTITION BY station_id ORDER BY captured_at, id ROWS UNBOUNDED PRECEDING) AS spell
      FROM s)
SELECT station_id, min(captured_at) AS started_at, max(captured_at) AS ended_at, count(*) AS readings,
  CAST(sum(precip) AS DECIMAL(15,2)) AS total_precip, max(precip) AS peak_precip
FROM g WHERE wet GROUP BY station_id, spell
"""


def storm_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rain spells per station over the stored history: runs of consecutive wet readings with
    their start, end, length, total and peak rain - the storms an analyst reviews after an event."""
    (obs,) = _read(spark, base_dir, "observations")
    return reports.storm_events(obs)


# Reference SQL for the daily climate record.
DAILY_STATION_RECORD_SQL = f"""
WITH {COUNTED_HOURS_CTE},
d AS (
  SELECT station_id, CAST(observed_at AS DATE) AS day, count(*) AS hours,
    CAST(sum(precip) FILTER (WHERE precip >= 0) AS DECIMAL(15,2)) AS rain_total, max(precip) FILTER (WHERE precip >= 0) AS rain_max,
    min(temp) FILTER (WHERE temp BETWEEN -20 AND 60) AS temp_low, max(temp) FILTER (WHERE temp BETWEEN -20 AND 60) AS temp_high,
    min(humidity) FILTER (WHERE humidity BETWEEN 0 AND 100) AS humidity_low,
    arg_min(temp_min, id) FILTER (WHERE temp_min IS NOT NULL) AS f_low, arg_min(temp_max, id) FILTER (WHERE temp_max IS NOT NULL) AS f_high,
    arg_min(humidity_min, id) FILTER (WHERE humidity_min IS NOT NULL) AS f_humidity
  FROM h GROUP BY ALL
)
SELECT station_id, day, hours, rain_total, rain_max, temp_low, temp_high, humidity_low,
  CAST(f_low - temp_low AS DECIMAL(6,2)) AS low_error, CAST(f_high - temp_high AS DECIMAL(6,2)) AS high_error,
  CAST(f_humidity - humidity_low AS DECIMAL(6,2)) AS humidity_error
FROM d
"""


def daily_station_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily climate record of each station, with the error of that day's forecast."""
    return reports.daily_station_record(read_table(spark, base_dir, "observations"))


# Reference SQL for the network's wettest stations.
STATION_RAIN_RANKING_SQL = f"""
WITH o AS (SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY id) = 1),
t AS (
  SELECT station_id, sum(coalesce(precip, 0)) FILTER (WHERE captured_at >= {AS_OF} - INTERVAL 24 HOUR) AS rain_24h,
    sum(coalesce(precip, 0)) AS rain_7d, count(*) FILTER (WHERE captured_at >= {AS_OF} - INTERVAL 24 HOUR) AS readings_24h
  FROM o WHERE captured_at >= {AS_OF} - INTERVAL 7 DAY AND captured_at <= {AS_OF} GROUP BY station_id
)
SELECT station_id, code, name, region, CAST(rain_24h AS DECIMAL(15,2)) AS rain_24h,
  CASE WHEN rain_24h IS NOT NULL THEN CAST(rank() OVER (ORDER BY rain_24h DESC NULLS LAST) AS INTEGER) END AS rank_24h,
  CAST(rain_7d AS DECIMAL(15,2)) AS rain_7d,
  CASE WHEN rain_7d IS NOT NULL THEN CAST(rank() OVER (ORDER BY rain_7d DESC NULLS LAST) AS INTEGER) END AS rank_7d,
  coalesce(readings_24h, 0) AS readings_24h
FROM stations LEFT JOIN t USING (station_id)
"""


def station_rain_ranking(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stations by their rain of the last day and week - what a duty officer scans first in a storm."""
    stations, obs = read_table(spark, base_dir, "stations"), read_table(spark, base_dir, "observations")
    return network.station_rain_ranking(stations, obs, as_of)


# Reference SQL for the storm catalogue: everything that links lead to from each heavy station-hour.
REGIONAL_STORMS_SQL = f"""
WITH RECURSIVE {COUNTED_HOURS_CTE},
heavy AS (SELECT h.id, h.station_id, h.observed_at, h.precip, s.latitude AS lat, s.longitude AS lon
          FROM h JOIN stations s USING (station_id) WHERE h.precip > 10),
links AS (SELECT a.id AS a, b.id AS b FROM heavy a JOIN heavy b
          ON b.observed_at BETWEEN a.observed_at - INTERVAL 1 HOUR AND a.observed_at + INTERVAL 1 HOUR
          AND 2 * 6371 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
              + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 50),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
storm AS (SELECT a AS id, min(b) AS storm_id FROM reached GROUP BY a)
SELECT storm_id, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(DISTINCT station_id) AS stations,
  count(*) AS station_hours, CAST(sum(precip) AS DECIMAL(15,2)) AS rain_total, max(precip) AS rain_max
FROM heavy JOIN storm USING (id) GROUP BY storm_id
"""


def regional_storms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue of storms: heavy rain at neighbouring stations in neighbouring hours is one storm, with its
    extent, duration and rain."""
    return storms.regional_storms(*_read(spark, base_dir, "stations", "observations"))


# Reference SQL for the complete rain series: every gap against all stations that measured its hour.
FILL_RAIN_GAPS_SQL = """
WITH o AS (SELECT station_id, date_trunc('hour', observed_at) AS hour, id, precip FROM observations
           WHERE observed_at <= captured_at - INTERVAL 3 HOUR AND station_id IN (SELECT station_id FROM stations)),
m AS (SELECT station_id, hour, CAST(arg_min(precip, id) AS DOUBLE) AS rain FROM o WHERE precip >= 0 GROUP BY ALL),
g AS (SELECT station_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM o GROUP BY station_id),
p AS (SELECT station_id, radians(latitude) AS lat, radians(longitude) AS lon FROM stations),
d AS (SELECT a.station_id AS a, b.station_id AS b, 2 * 6371 * asin(least(1, sqrt(
        sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS km FROM p a, p b),
n AS (SELECT g.station_id, g.hour, m.rain, km FROM g ANTI JOIN m USING (station_id, hour) JOIN d ON a = g.station_id
        JOIN m ON m.station_id = b AND m.hour = g.hour
      QUALIFY row_number() OVER (PARTITION BY g.station_id, g.hour ORDER BY km, b) <= 4),
e AS (SELECT station_id, hour, min(km) AS nearest_km, coalesce(avg(rain) FILTER (WHERE km = 0),
        sum(rain / km ** 2) FILTER (WHERE km > 0) / sum(1 / km ** 2) FILTER (WHERE km > 0)) AS estimate FROM n GROUP BY ALL)
SELECT station_id, hour, coalesce(rain, estimate) AS precip,
  CASE WHEN rain IS NOT NULL THEN 'measured' WHEN estimate IS NOT NULL THEN 'estimated' ELSE 'missing' END AS source, nearest_km
FROM g LEFT JOIN m USING (station_id, hour) LEFT JOIN e USING (station_id, hour)
"""


def fill_rain_gaps(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each station's complete hourly rain to a new folder and return it as written: hours that it
    missed are estimated from its neighbours, so that a gap no longer passes for a dry hour."""
    table = os.path.join(out_dir or run_folder(spark, "fill_rain_gaps"), "hourly_rain")
    sinks.write_table(gaps.fill_rain_gaps(*_read(spark, base_dir, "stations", "observations")), table)
    return spark.read.parquet(table)
