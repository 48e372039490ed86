"""Sinks: Parquet tables, appends with new ids, CSV exports, text trails and small job reports.

Every write goes through Spark's file commit protocol: task output is staged and only committed
when the job succeeds, so a failed write leaves the destination as it was.  Writers never delete a
path; callers pass a new folder (see :func:`stormgauge.session.run_folder`) or append.
"""

from __future__ import annotations

import json
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("stormgauge")

# Marker for NULL in CSV files, so that an empty text and a missing value stay distinct.
CSV_NULL = "\u0000"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: steps that use it several times compute it once, and no
    executor has to keep it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def max_id(df: DataFrame, col: str = "id") -> int:
    """Largest id of a table (0 when empty): one aggregate, a single value to the driver."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def with_new_ids(rows: DataFrame, start_after: int, col: str = "id") -> DataFrame:
    """Give rows new ids, unique, greater than ``start_after`` and increasing in the order the rows
    are written (partition by partition): ``monotonically_increasing_id`` needs no sort and no
    extra pass over the input, at the price of gaps between partitions."""
    return rows.select((F.lit(start_after + 1) + F.monotonically_increasing_id()).alias(col), *rows.columns)


def append_with_ids(spark: SparkSession, rows: DataFrame, table_path: str, order: list[str] | None = None,
                    existing: DataFrame | None = None, col: str = "id") -> DataFrame:
    """Append ``rows`` to the Parquet table at ``table_path`` with new ids after the largest id of the
    table and of ``existing``, increasing in the given order over all rows.  Returns the appended rows
    as stored."""
    base = max_id(existing, col) if existing is not None else 0
    if table_exists(spark, table_path):
        base = max(base, max_id(spark.read.parquet(table_path), col))
    # The range partitioning reads the rows once for its bounds and once more to deal them out.
    rows = rows.persist()
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order) if order else rows
    with_new_ids(ordered, base, col).write.mode("append").parquet(table_path)
    rows.unpersist()
    return spark.read.parquet(table_path).filter(F.col(col) > base)


def append_epoch(rows: DataFrame, path: str, epoch: int, key: str | list[str]) -> None:
    """Append a micro-batch's rows to the Parquet table at ``path``, as its partition ``epoch``.  A
    micro-batch that runs again after a failure adds only rows whose ``key`` isn't there yet, and looks
    for them in its own partition alone."""
    part = os.path.join(path, f"epoch={epoch}")
    if table_exists(rows.sparkSession, part):
        stored = rows.sparkSession.read.schema(rows.schema).parquet(part)
        rows = rows.join(stored, key, "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(part)


def write_report(spark: SparkSession, path: str, report: dict) -> None:
    """Write a one-line JSON report of a job run next to its output, and log it."""
    import uuid

    log.info("%s: %s", path, json.dumps(report, default=str))
    spark.createDataFrame([{"report": json.dumps(report, default=str)}]).coalesce(1).write.mode(
        "errorifexists").text(os.path.join(path, "_report", uuid.uuid4().hex))


def write_csv(df: DataFrame, path: str, header: list[str]) -> None:
    """Write UTF-8 CSV with a header line.  Fields with commas, quotes or line breaks are quoted and
    quotes doubled (RFC 4180), so every value reads back exactly."""
    renamed = df.toDF(*header)
    (renamed.write.mode("errorifexists")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("encoding", "UTF-8").option("emptyValue", '""').option("nullValue", CSV_NULL)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("encoding", "UTF-8")
            .option("nullValue", CSV_NULL).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema(schema).csv(path))


def write_lines(df: DataFrame, path: str, kind_col: str = "kind", line_col: str = "line") -> None:
    """Write text lines, one folder per kind.  A task keeps a file open for each of a few kinds; else it
    would have to sort all its lines by kind first, in memory."""
    conf, key = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key)
    conf.set(key, 16)
    try:
        df.select(kind_col, line_col).write.mode("errorifexists").partitionBy(kind_col).text(path)
    finally:
        conf.set(key, before)
