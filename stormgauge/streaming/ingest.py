"""Continuous collection: reading rows arrive as files; each micro-batch is cleaned, dated, joined
to its forecasts, parsed, and its new station-hours appended to the observation store.

The store is the base observation table plus an appended table with a partition per micro-batch.  Which
station-hours are stored is looked up in a table of keys by day, so a micro-batch reads the days that it
has readings of, not the history; a ledger holds the last id.  A micro-batch that runs again after a
failure finds the same rows new and adds those that its partition lacks.  Progress lives in the
checkpoint, so a stopped query resumes where it left off.  There is no watermark: late rows are kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stormgauge import schemas
from stormgauge.operators import ingest
from stormgauge.session import stored_step
from stormgauge.sources import sinks
from stormgauge.sources.tables import read_stream


KEYS = "station_id long, observed_at timestamp_ntz, day date"


def _keys(rows: DataFrame) -> DataFrame:
    return rows.select("station_id", "observed_at", F.to_date("observed_at").alias("day"))


def _stored_hours(spark: SparkSession, keys_path: str, usable: DataFrame, epoch_id: int) -> DataFrame:
    """The station-hours stored before this micro-batch on the days that it has readings of."""
    days = [r[0] for r in usable.select(F.to_date("observed_at")).distinct().collect()]
    keys = spark.read.schema(f"{KEYS}, epoch long").option("basePath", keys_path).parquet(keys_path)
    return keys.filter(F.col("day").isin(days) & (F.col("epoch") < epoch_id)).select("station_id", "observed_at")


def ingest_batch(spark: SparkSession, batch: DataFrame, forecasts: DataFrame, target_path: str,
                 quarantine_path: str, epoch_id: int) -> None:
    """One micro-batch: quarantine its rejects, insert its new station-hours."""
    evaluated = stored_step(ingest.evaluate_rows(batch, forecasts), "ingest_batch")
    rejects = evaluated.filter(F.col("reason").isNotNull()).select("run_id", "row_no", "station_id", "reason")
    sinks.append_epoch(rejects.distinct(), quarantine_path, epoch_id, ["run_id", "row_no"])
    usable = evaluated.filter(F.col("reason").isNull()).drop("reason")
    keys_path, ledger_path = f"{target_path}_keys", f"{target_path}_ledger"
    new_rows = ingest.new_observations(usable, _stored_hours(spark, keys_path, usable, epoch_id))
    ledger = spark.read.parquet(ledger_path)
    last = sinks.max_id(ledger.filter(F.col("epoch") < epoch_id), "last_id")
    part = os.path.join(target_path, f"epoch={epoch_id}")
    if sinks.table_exists(spark, part):  # a first attempt may have used some ids
        last = max(last, sinks.max_id(spark.read.schema("id long").parquet(part)))
    order = ["run_id", "station_id", "observed_at"]
    new_rows = stored_step(new_rows, "ingest_batch").repartitionByRange(*order).sortWithinPartitions(*order)
    sinks.append_epoch(sinks.with_new_ids(new_rows, last), target_path, epoch_id, ["station_id", "observed_at"])
    added = spark.read.schema("id long, station_id long, observed_at timestamp_ntz").parquet(part)
    _keys(added).repartition("day").write.mode("append").partitionBy("day").parquet(os.path.join(keys_path, f"epoch={epoch_id}"))
    spark.createDataFrame([(epoch_id, max(last, sinks.max_id(added)))], "epoch long, last_id long").coalesce(1).write.mode(
        "append").parquet(ledger_path)


def start_ingest(spark: SparkSession, raw_path: str, forecasts: DataFrame, base_obs: DataFrame,
                 target_path: str, checkpoint: str, quarantine_path: str | None = None,
                 files_per_trigger: int | None = None, trigger_once: bool = False) -> StreamingQuery:
    """Start the continuous collection query over the reading files at ``raw_path``."""
    stream = read_stream(spark, raw_path, schemas.RAW_READINGS, files_per_trigger)
    q_path = quarantine_path or os.path.join(os.path.dirname(target_path), "quarantine")
    if not sinks.table_exists(spark, f"{target_path}_ledger"):  # the base table counts as micro-batch -1
        _keys(base_obs).repartition("day").write.mode("ignore").partitionBy("day").parquet(f"{target_path}_keys/epoch=-1")
        spark.createDataFrame([(-1, sinks.max_id(base_obs))], "epoch long, last_id long").write.parquet(f"{target_path}_ledger")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        ingest_batch(spark, batch, forecasts, target_path, q_path, epoch_id)

    w = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if trigger_once:
        w = w.trigger(availableNow=True)
    return w.start()
