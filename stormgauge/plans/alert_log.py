"""Alert-log jobs: display views, feeds, diagnostics, summaries, maintenance and exports."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.operators import alert_log, alerting, dedupe, describe
from stormgauge.plans import DEFAULT_AS_OF
from stormgauge.plans.sql_parts import AS_OF, RANK, TOTALS_CTE, level_of
from stormgauge.session import run_folder
from stormgauge.sources import sinks
from stormgauge.sources.tables import read_table

LEVEL_KNOWN = "level IN ('MUITO_BAIXO', 'BAIXO', 'MODERADO', 'ALTO', 'MUITO_ALTO')"

# Reference SQL for the display attributes of every logged level.
DESCRIBE_LEVELS_SQL = """
SELECT id, level,
  CASE level WHEN 'MUITO_BAIXO' THEN '#32CD32' WHEN 'BAIXO' THEN '#FFD700' WHEN 'MODERADO' THEN '#FFA500'
    WHEN 'ALTO' THEN '#FF4444' WHEN 'MUITO_ALTO' THEN '#8B0000' ELSE '#808080' END AS colour,
  CASE level WHEN 'MUITO_BAIXO' THEN 'Situação normal. Sem riscos identificados.'
    WHEN 'BAIXO' THEN 'Atenção. Monitoramento recomendado.'
    WHEN 'MODERADO' THEN 'Cuidado. Possível risco de alagamentos pontuais.'
    WHEN 'ALTO' THEN 'Alerta. Risco de alagamentos e deslizamentos.'
    WHEN 'MUITO_ALTO' THEN 'Perigo. Alto risco de eventos extremos!' ELSE 'Nível desconhecido' END AS description,
  CASE WHEN level = 'MUITO_BAIXO' THEN 'Normal' ELSE 'Alerta ativo' END AS status,
  coalesce(level IN ('ALTO', 'MUITO_ALTO'), false) AS severe
FROM alerts
"""

# Reference SQL for the ten latest timed alerts per station.
RECENT_ALERTS_SQL = """
SELECT station_id, position, id, occurred_at, level, precip_24h FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY station_id ORDER BY occurred_at DESC, id DESC) AS INTEGER) AS position
  FROM alerts WHERE occurred_at IS NOT NULL) WHERE position <= 10
"""

# Reference SQL for the dashboard feed.
ALERT_FEED_SQL = """
SELECT station_id, position, id, strftime(occurred_at, '%Y-%m-%dT%H:%M:%S') AS occurred_at,
  coalesce(level, 'MUITO_BAIXO') AS level,
  coalesce(precip_1h, 0) AS precip_1h, coalesce(precip_4h, 0) AS precip_4h, coalesce(precip_24h, 0) AS precip_24h,
  coalesce(humidity, 0) AS humidity, coalesce(temp, 0) AS temp, coalesce(method, 'THRESHOLD') AS method,
  coalesce(confidence, 1.00) AS confidence
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY station_id ORDER BY occurred_at DESC, id DESC) AS INTEGER) AS position
      FROM alerts WHERE occurred_at IS NOT NULL) WHERE position <= 5
"""


def _one_decimal_sql(c: str) -> str:
    return f"coalesce(CAST(round(CAST({c} AS DECIMAL(38,2)), 1) AS DECIMAL(38,1))::VARCHAR, '--')"


_LEVEL_TEXT_SQL = "coalesce(regexp_replace(level, '^([^_]*)_', '\\1 '), 'MUITO BAIXO')"
_TIME_TEXT_SQL = "coalesce(strftime(occurred_at, '%d/%m/%Y %H:%M'), '--')"

# Reference SQL for the display formatting of every alert.
ALERT_REPORT_SQL = f"""
SELECT id, {_TIME_TEXT_SQL} AS time_text, {_LEVEL_TEXT_SQL} AS level_text,
  {_one_decimal_sql('precip_1h')} AS precip_1h_text, {_one_decimal_sql('precip_4h')} AS precip_4h_text,
  {_one_decimal_sql('precip_24h')} AS precip_24h_text, {_one_decimal_sql('humidity')} AS humidity_text,
  coalesce(method, 'THRESHOLD') AS method_text,
  CASE WHEN confidence IS NULL OR confidence = 0 THEN '100'
       ELSE CAST(CAST(round(confidence * 100, 0) AS DECIMAL(12,0)) AS VARCHAR) END || '%' AS confidence_text
FROM alerts
"""

# Reference SQL for the CSV export rows.
EXPORT_ALERTS_CSV_SQL = f"""
SELECT id, {_TIME_TEXT_SQL} AS data_hora, {_LEVEL_TEXT_SQL} AS nivel,
  {_one_decimal_sql('precip_1h')} AS precipitacao_1h, {_one_decimal_sql('precip_4h')} AS precipitacao_4h,
  {_one_decimal_sql('precip_24h')} AS precipitacao_24h, {_one_decimal_sql('humidity')} AS umidade,
  coalesce(method, 'THRESHOLD') AS metodo
FROM alerts
"""

# Reference SQL for the humidity repair.
REPAIR_HUMIDITY_SQL = """
SELECT id, station_id, level, occurred_at, precip_1h, precip_4h, precip_24h,
  CASE WHEN humidity IS NULL OR humidity = 0 THEN CAST(75 AS DECIMAL(5,2)) ELSE humidity END AS humidity,
  temp, method, confidence, notes, (humidity IS NULL OR humidity = 0) AS repaired
FROM alerts
"""

# Reference SQL for the alert-log diagnostics.
ALERT_DIAGNOSTICS_SQL = """
WITH r AS (
  SELECT station_id, id, row_number() OVER (PARTITION BY station_id ORDER BY occurred_at DESC NULLS FIRST, id DESC) AS rn
  FROM alerts)
SELECT a.station_id, a.alert_rows, a.first_at, a.last_at, i.latest_ids FROM
  (SELECT station_id, count(*) AS alert_rows, min(occurred_at) AS first_at, max(occurred_at) AS last_at
   FROM alerts GROUP BY station_id) a
  JOIN (SELECT station_id, list(id ORDER BY rn) AS latest_ids FROM r WHERE rn <= 5 GROUP BY station_id) i
  USING (station_id)
"""

# Reference SQL for the level histogram of the whole log.
LEVEL_DISTRIBUTION_SQL = "SELECT level, count(*) AS alerts FROM alerts GROUP BY level"

# Reference SQL for the 30-day per-station, per-level summary.
ALERT_SUMMARY_SQL = f"""
SELECT station_id, level,
  CAST(CASE level WHEN 'MUITO_BAIXO' THEN 1 WHEN 'BAIXO' THEN 2 WHEN 'MODERADO' THEN 3 WHEN 'ALTO' THEN 4
       WHEN 'MUITO_ALTO' THEN 5 END AS INTEGER) AS rank,
  count(*) AS alerts, avg(CAST(humidity AS DOUBLE)) AS mean_humidity, avg(CAST(temp AS DOUBLE)) AS mean_temp,
  avg(CAST(precip_24h AS DOUBLE)) AS mean_precip_24h, max(occurred_at) AS last_at
FROM alerts WHERE occurred_at >= {AS_OF} - INTERVAL 30 DAY AND occurred_at <= {AS_OF}
GROUP BY station_id, level
"""

# Reference SQL for the alert-log purge: the anti-join it replaces.
PURGE_DUPLICATE_ALERTS_SQL = """
SELECT a.* FROM alerts a WHERE NOT EXISTS (
  SELECT 1 FROM alerts b WHERE b.station_id = a.station_id AND b.level = a.level AND b.id < a.id
    AND a.occurred_at - b.occurred_at < INTERVAL 1 HOUR)
"""

# Reference SQL for the log rows of the threshold decisions over the whole history.
APPEND_ALERT_LOG_SQL = f"""
WITH {TOTALS_CTE.format(source="observations")}
SELECT id AS source_id, station_id, {level_of(RANK)} AS level, captured_at AS occurred_at,
  precip_1h, precip_4h, precip_24h, CAST(coalesce(humidity, 70) AS DECIMAL(5,2)) AS humidity,
  CAST(coalesce(temp, 23) AS DECIMAL(5,2)) AS temp, 'THRESHOLD' AS method,
  CAST(1 AS DECIMAL(3,2)) AS confidence, CAST(NULL AS VARCHAR) AS notes
FROM acc
"""


def _alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "alerts")


def describe_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    d = describe.describe_levels(_alerts(spark, base_dir))
    return d.select("id", "level", "colour", "description", "status", "severe")


def recent_alerts(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return alert_log.recent_alerts(_alerts(spark, base_dir), k)


def alert_feed(spark: SparkSession, base_dir: str, limit: int = 5) -> DataFrame:
    return alert_log.alert_feed(_alerts(spark, base_dir), limit)


def alert_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return alert_log.alert_report(_alerts(spark, base_dir))


def alert_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    return alert_log.alert_diagnostics(_alerts(spark, base_dir))


def level_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return alert_log.level_distribution(_alerts(spark, base_dir))


def alert_summary(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return alert_log.alert_summary(_alerts(spark, base_dir), as_of)


def purge_duplicate_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the purged alert log to a new folder, report how many rows were deleted, and return
    the purged table as written."""
    alerts = _alerts(spark, base_dir)
    out = out_dir or run_folder(spark, "purge_duplicate_alerts")
    table = os.path.join(out, "alerts")
    sinks.write_table(dedupe.purge_duplicate_alerts(alerts), table)
    written = spark.read.parquet(table)
    before, after = alerts.count(), written.count()
    sinks.write_report(spark, out, {"rows_before": before, "rows_after": after, "deleted": before - after})
    return written


def repair_humidity(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the repaired alert log to a new folder, report the repaired row count, return it."""
    out = out_dir or run_folder(spark, "repair_humidity")
    table = os.path.join(out, "alerts")
    sinks.write_table(alert_log.repair_humidity(_alerts(spark, base_dir)), table)
    written = spark.read.parquet(table)
    sinks.write_report(spark, out, {"repaired": written.filter(F.col("repaired")).count()})
    return written


def export_alerts_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the alert log as a UTF-8 CSV file set with a header and the seven display columns,
    check that it reads back exactly, and return the display rows with their alert ids."""
    out = out_dir or run_folder(spark, "export_alerts_csv")
    path = os.path.join(out, "alerts_csv")
    rows = alert_log.export_rows(_alerts(spark, base_dir))
    sinks.write_csv(rows.select(*alert_log.CSV_COLUMNS), path, alert_log.CSV_HEADER)
    back = sinks.read_csv(spark, path, alert_log.CSV_COLUMNS)
    display = rows.select(*alert_log.CSV_COLUMNS)
    if back.exceptAll(display).limit(1).count() or display.exceptAll(back).limit(1).count():
        raise RuntimeError(f"CSV export at {path} does not read back exactly")
    return rows


def threshold_log_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Threshold decisions over the whole history shaped as alert-log rows (``source_id`` = the
    observation id)."""
    obs = read_table(spark, base_dir, "observations")
    decisions = alerting.threshold_decisions(obs).withColumnRenamed("threshold_level", "level")
    return alert_log.log_rows(decisions)


def append_alert_log(spark: SparkSession, base_dir: str, log_path: str | None = None) -> DataFrame:
    """Append the threshold decisions to the alert log at ``log_path`` (a new log in a run folder
    by default) with new ids after the current log's, and return the appended rows."""
    rows = threshold_log_rows(spark, base_dir)
    path = log_path or os.path.join(run_folder(spark, "append_alert_log"), "alerts")
    existing = _alerts(spark, base_dir)
    appended = sinks.append_with_ids(spark, rows, path, order=["occurred_at", "station_id", "source_id"],
                                     existing=existing)
    return appended.drop("id")
