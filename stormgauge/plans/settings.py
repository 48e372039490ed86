"""Settings job: merge requested changes into the key-value settings table."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stormgauge.operators import settings
from stormgauge.plans import DEFAULT_AS_OF
from stormgauge.plans.sql_parts import AS_OF
from stormgauge.session import run_folder
from stormgauge.sources import sinks
from stormgauge.sources.tables import read_table

# Reference SQL for the merged settings table.
UPSERT_SETTINGS_SQL = f"""
WITH w AS (SELECT key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM setting_changes) WHERE rn = 1)
SELECT coalesce(s.key, w.key) AS key,
  CASE WHEN w.key IS NOT NULL THEN w.value ELSE s.value END AS value,
  s.description,
  CASE WHEN s.key IS NOT NULL THEN s.created_at ELSE {AS_OF} END AS created_at,
  CASE WHEN w.key IS NOT NULL THEN {AS_OF} ELSE s.updated_at END AS updated_at
FROM settings s FULL OUTER JOIN w ON s.key = w.key
"""


def upsert_settings(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    """Write the merged settings table to a new folder and return it as written."""
    current = read_table(spark, base_dir, "settings")
    changes = read_table(spark, base_dir, "setting_changes")
    out = out_dir or run_folder(spark, "upsert_settings")
    table = os.path.join(out, "settings")
    sinks.write_table(settings.upsert_by_key(current, changes, as_of), table)
    return spark.read.parquet(table)
