"""Small helpers shared by the text operators: reading tables, free column names, stored steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormgauge.session import run_folder


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` below ``base_dir``, opened by Spark alone, so any store works."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back: it is computed once, and lost
    executors cost no recomputation."""
    path = run_folder(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let Spark hand Python workers at most ``rows`` rows at a time, for the rest of the session. Texts are
    long, and a batch is held several times over, by the executor and by the worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
