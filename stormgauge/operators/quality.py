"""Data-quality checks: table rules as row tags, and per-station counts of implausible values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormgauge.operators import series
from stormgauge.scale import LEVELS

STATION = "station_id"


def _tags(rules: list[tuple[str, Column]]) -> Column:
    """Names of the broken rules in listed order; a rule whose test is NULL passes."""
    return F.array_compact(F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in rules]))


def observation_rules() -> list[tuple[str, Column]]:
    return [
        ("observed_at_missing", F.col("observed_at").isNull()),
        ("humidity_range", (F.col("humidity") < 0) | (F.col("humidity") > 100)),
        ("precip_negative", F.col("precip") < 0),
    ]


def alert_rules() -> list[tuple[str, Column]]:
    known = F.coalesce(F.col("level").isin(*LEVELS), F.lit(False))
    return [
        ("level_unknown", ~known),
        ("confidence_range", (F.col("confidence") < 0) | (F.col("confidence") > 1)),
        ("precip_negative", (F.col("precip_1h") < 0) | (F.col("precip_4h") < 0) | (F.col("precip_24h") < 0)),
    ]


def tag_violations(df: DataFrame, rules: list[tuple[str, Column]], source: str) -> DataFrame:
    tagged = df.select(F.lit(source).alias("source_table"), "id", _tags(rules).alias("violations"))
    return tagged.filter(F.size("violations") > 0)


def check_constraints(obs: DataFrame, alerts: DataFrame) -> DataFrame:
    """Rows of the observation and alert tables that break the declared rules, with the names of
    the broken rules in order.  Rows breaking nothing are absent."""
    return tag_violations(obs, observation_rules(), "observations").unionByName(
        tag_violations(alerts, alert_rules(), "alerts"))


def data_quality_report(obs: DataFrame, as_of, stale_days: int = 365) -> DataFrame:
    """Per station and issue, the number of rows with implausible values or times; issues with no
    rows are left out.  Bounds are valid inclusive; NULLs are not counted; no row is removed."""
    start, end = series.window_bounds(as_of, days=stale_days)
    issues = [
        ("negative_precip", F.col("precip") < 0),
        ("humidity_out_of_range", (F.col("humidity") < 0) | (F.col("humidity") > 100)),
        ("temp_out_of_range", (F.col("temp") < -20) | (F.col("temp") > 60)),
        ("future_rows", F.col("captured_at") > end),
        ("stale_rows", F.col("captured_at") < start),
    ]
    counts = obs.groupBy(STATION).agg(*[F.count_if(test).alias(name) for name, test in issues])
    stacked = counts.select(STATION, F.explode(F.array(*[
        F.struct(F.lit(name).alias("issue"), F.col(name).cast("long").alias("rows")) for name, _ in issues
    ])).alias("_i"))
    return stacked.select(STATION, "_i.issue", "_i.rows").filter(F.col("rows") > 0)
