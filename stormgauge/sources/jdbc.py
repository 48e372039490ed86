"""Relational sources: a query result as a DataFrame, read in parallel range slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_sql_table(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
                   num_partitions: int = 8, lower: int | None = None, upper: int | None = None,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Load the result of ``query`` over JDBC.

    With ``partition_column`` (numeric, date or timestamp) the read is split into
    ``num_partitions`` range slices read by parallel tasks; bounds not given are taken from one
    ``min``/``max`` query against the database.  Errors are raised, never turned into an empty
    result.
    """
    props = dict(properties or {})
    sub = f"({query}) stormgauge_q"
    reader = lambda: spark.read.format("jdbc").option("url", url).options(**props)
    if partition_column is None:
        return reader().option("dbtable", sub).load()
    if lower is None or upper is None:
        bounds = (reader().option("query", f"SELECT min({partition_column}) AS lo, max({partition_column}) AS hi "
                                         f"FROM {sub}").load().first())
        lower = bounds["lo"] if lower is None else lower
        upper = bounds["hi"] if upper is None else upper
    if lower is None:
        return reader().option("dbtable", sub).load()
    return (reader().option("dbtable", sub).option("partitionColumn", partition_column)
            .option("lowerBound", str(lower)).option("upperBound", str(upper))
            .option("numPartitions", str(num_partitions)).load())
