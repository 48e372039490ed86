"""Reading the station tables with their declared schemas.

Tables are Parquet, one folder (or file) per table under a base folder.  ``read_table`` checks that
every declared column is present with a type that can be read as declared, fails on a missing column,
and returns the columns in declared order.  Nothing is read eagerly: the check uses the file footer
schema, and filters and projections applied later still reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormgauge import schemas


# Most bytes of files in one micro-batch, unless a stream counts files.
BATCH_BYTES = 256 << 20


class SchemaError(ValueError):
    """A table lacks a declared column or holds it with an incompatible type."""


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``: ``<name>.parquet`` if present, else ``<name>``."""
    candidate = os.path.join(base_dir, f"{name}.parquet")
    if "://" in base_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(base_dir, name)


def conform(df: DataFrame, schema: T.StructType, table: str = "input") -> DataFrame:
    """Select the declared columns of ``schema`` from ``df``, in order, casting where widening is safe."""
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise SchemaError(f"{table}: missing columns {missing}")
    cols = []
    for f in schema.fields:
        got = have[f.name]
        if got == f.dataType:
            cols.append(F.col(f.name))
        elif _castable(got, f.dataType):
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            raise SchemaError(f"{table}.{f.name}: has {got.simpleString()}, "
                              f"declared {f.dataType.simpleString()}")
    return df.select(*cols)


def _castable(got: T.DataType, want: T.DataType) -> bool:
    if isinstance(want, T.DecimalType) and isinstance(got, T.DecimalType):
        return got.scale <= want.scale and got.precision - got.scale <= want.precision - want.scale
    if isinstance(want, T.LongType):
        return isinstance(got, (T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(want, T.TimestampNTZType):
        return isinstance(got, T.TimestampType)
    return False


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` and conform it to its declared schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    return conform(df, schemas.TABLES[name], name)


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def check_stream_source(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail if the files at ``path`` lack a column of ``schema``: a stream with a declared schema would
    read it as NULL.  A folder without files yet passes."""
    from pyspark.errors import AnalysisException
    try:
        found = spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            return
        raise
    conform(found, schema, path)


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema; files are taken in arrival order.  A micro-batch takes
    ``files_per_trigger`` files, or as many as hold ``BATCH_BYTES``: each one costs a round of state and
    tasks, so many small files are taken together."""
    check_stream_source(spark, path, schema)
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(path)
