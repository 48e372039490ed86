"""Keyed upserts: merging requested changes into a key-value table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_change(changes: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str]) -> DataFrame:
    """The winning change per key: the greatest ``order`` tuple (e.g. time, then change id).
    Exact repeats tie on everything and count once.  A partial ``max(struct)`` aggregate."""
    win = changes.groupBy(*keys).agg(F.max(F.struct(*order, *values)).alias("_w"))
    return win.select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def upsert_by_key(target: DataFrame, changes: DataFrame, as_of, keys: Sequence[str] = ("key",),
                  values: Sequence[str] = ("value",), order: Sequence[str] = ("changed_at", "change_id"),
                  created_col: str = "created_at", updated_col: str = "updated_at") -> DataFrame:
    """Merge the winning change per key into ``target``.

    Keys only in ``target`` are unchanged.  Matched keys take the winning values (a NULL value
    overwrites) and ``updated_at = as_of``, keeping their other columns.  New keys are inserted with
    the winning values, other columns NULL, and both times ``as_of``.  Keys match exactly.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    win = latest_change(changes, keys, order, values).withColumn("_matched", F.lit(True))
    t = target.alias("t")
    w = win.alias("w")
    cond = [F.col(f"t.{k}") == F.col(f"w.{k}") for k in keys]
    j = t.join(w, cond, "full_outer")
    in_target = F.col(f"t.{keys[0]}").isNotNull()
    changed = F.coalesce(F.col("w._matched"), F.lit(False))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"w.{c}")).alias(c))
        elif c in values:
            out.append(F.when(changed, F.col(f"w.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c == updated_col:
            out.append(F.when(changed, now).otherwise(F.col(f"t.{c}")).alias(c))
        elif c == created_col:
            out.append(F.when(in_target, F.col(f"t.{c}")).otherwise(now).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return j.select(*out)
