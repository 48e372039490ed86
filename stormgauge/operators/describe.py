"""Display attributes of risk levels, as native CASE expressions (the scale is a fixed five-row
dimension, so no join is needed)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormgauge.scale import (COLOURS, DESCRIPTIONS, LEVELS, SEVERE_LEVELS, STATUS_ACTIVE,
                              STATUS_NORMAL, UNKNOWN_COLOUR, UNKNOWN_DESCRIPTION)


def _lookup(level: Column, table: dict[str, str], default: str) -> Column:
    expr = F.lit(default)
    for name in reversed(LEVELS):
        expr = F.when(level == F.lit(name), F.lit(table[name])).otherwise(expr)
    return expr


def colour(level: Column) -> Column:
    return _lookup(level, COLOURS, UNKNOWN_COLOUR)


def description(level: Column) -> Column:
    return _lookup(level, DESCRIPTIONS, UNKNOWN_DESCRIPTION)


def status(level: Column) -> Column:
    return F.when(F.coalesce(level == F.lit(LEVELS[0]), F.lit(False)), F.lit(STATUS_NORMAL)).otherwise(
        F.lit(STATUS_ACTIVE))


def severe(level: Column) -> Column:
    return F.coalesce(level.isin(*SEVERE_LEVELS), F.lit(False))


def describe_levels(df: DataFrame, level_col: str = "level") -> DataFrame:
    """Add colour, description, status and severity for the exact level text.  Unknown texts
    (other case, blanks, other words, NULL) get the grey colour, the unknown description and an
    active status."""
    lv = F.col(level_col)
    return df.select("*", colour(lv).alias("colour"), description(lv).alias("description"),
                     status(lv).alias("status"), severe(lv).alias("severe"))
