"""Continuous end-to-end run: collection feeds alerting.

The collection query appends new observations to the store's appended table; the alerting query
reads that table's files as its own stream, so every stored station-hour is evaluated once, in
the order it was stored.  Each query keeps its own checkpoint, and both resume after a stop.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stormgauge.streaming.alerts import start_alerts
from stormgauge.streaming.ingest import start_ingest


def start_collect_and_alert(spark: SparkSession, raw_path: str, forecasts: DataFrame, base_obs: DataFrame,
                            work_dir: str, files_per_trigger: int | None = None,
                            trigger_once: bool = False,
                            existing_log: DataFrame | None = None) -> list[StreamingQuery]:
    """Start the queries; returns the collecting one, then those of :func:`start_alerts`.  With
    ``trigger_once`` each processes what is available and stops, one after the other."""
    obs_path = os.path.join(work_dir, "observations")
    collect = start_ingest(spark, raw_path, forecasts, base_obs, obs_path,
                           os.path.join(work_dir, "checkpoints", "collect"),
                           files_per_trigger=files_per_trigger, trigger_once=trigger_once)
    if trigger_once:
        collect.awaitTermination()
    return [collect, *start_alerts(spark, obs_path, work_dir, trigger_once=trigger_once, existing_log=existing_log)]
