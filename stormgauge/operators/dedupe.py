"""Keeping tables free of repeats: the observation unique key, idempotent inserts, the alert-log
purge and the repeat-suppression rule for new alert decisions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormgauge.operators import series
from stormgauge.scale import REPEAT_GAP_SECONDS
from stormgauge.session import stored_step

STATION = "station_id"
OBS_KEY = ("station_id", "observed_at")
ID_BLOCK = 1 << 20
# Days of one station's decisions that a task holds at once.
BLOCK_DAYS = 28


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("id",)) -> DataFrame:
    """The first row per key in ``order``, all columns kept.

    A ``min(struct(order..., rest...))`` aggregate: Spark combines it map-side, so a key repeated many
    times (a busy station re-sending the same hour) leaves each map task once.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    first = df.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_f"))
    return first.select(*[F.col(k) for k in keys], *[F.col(f"_f.{c}").alias(c) for c in (*order, *rest)]) \
        .select(*df.columns)


def dedupe_observations(obs: DataFrame, keys: Sequence[str] = OBS_KEY) -> DataFrame:
    """Each station-hour once, the first stored row (smallest id) winning.  Rows with a NULL key
    part are kept as they are, each on its own."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    keyed = obs.filter(~null_key)
    return first_per_key(keyed, keys).unionByName(obs.filter(null_key))


def counted_hours(obs: DataFrame, hours_behind: int = 3) -> DataFrame:
    """The observations that hindsight counts: each station-hour once, by its smallest id, without rows
    observed less than ``hours_behind`` before their capture in UTC, which carry the next day's date."""
    latest = F.col("captured_at") - F.make_dt_interval(hours=F.lit(hours_behind))
    return first_per_key(obs.filter(F.col("observed_at") <= latest), OBS_KEY)


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str] = OBS_KEY,
                     order: Sequence[str] = ("id",)) -> DataFrame:
    """The batch rows to insert: those whose key is not in ``target`` and that come first for their
    key within the batch (in ``order``).  Later rows with other values are ignored.

    The anti-join shuffles both sides on the key; callers that know the batch's key range should
    filter ``target`` to it first so the scan reads only that range.
    """
    firsts = first_per_key(batch, keys, order)
    present = target.select(*keys)
    return firsts.join(present, list(keys), "left_anti").select(*batch.columns)


def purge_duplicate_alerts(alerts: DataFrame, gap_seconds: int = REPEAT_GAP_SECONDS,
                           id_block: int = ID_BLOCK) -> DataFrame:
    """Delete an alert if a lower-id alert of the same station and exact level text occurred less
    than ``gap_seconds`` before it (signed difference: a lower id logged later also deletes it).
    Deleted alerts still delete others; alerts without a time are never deleted and delete nothing.

    "Some lower id within the gap" is "the latest time among lower ids is within the gap", a prefix
    maximum over ids.  Ids are unique, so blocks of ``id_block`` consecutive ids bound each window
    group by construction; a block's carry is the maximum over the group's earlier blocks, taken
    from a per-block table that is tiny next to the log.
    """
    keys = [STATION, "level"]
    blk = F.floor(F.col("id") / F.lit(id_block)).cast("long")
    tagged = alerts.withColumn("_blk", blk)
    local_w = Window.partitionBy(*keys, "_blk").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_m", F.max("occurred_at").over(local_w))
    blocks = tagged.groupBy(*keys, "_blk").agg(F.max("occurred_at").alias("_bmax"))
    carry_w = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*keys, "_blk", F.max("_bmax").over(carry_w).alias("_carry"))
    cond = [local[k].eqNullSafe(carry[k]) for k in (*keys, "_blk")]
    joined = local.join(carry, cond).select(local["*"], carry["_carry"])
    latest_before = F.greatest(F.col("_m"), F.col("_carry"))
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    deleted = F.coalesce(F.col("occurred_at") < latest_before + gap, F.lit(False))
    return joined.filter(~deleted).select(*alerts.columns)


def suppress_repeats(decisions: DataFrame, gap_seconds: int = REPEAT_GAP_SECONDS,
                     time_col: str = "captured_at", block_days: int = BLOCK_DAYS) -> DataFrame:
    """Decide which decisions are saved: per station in ``(time, id)`` order a decision is kept if it
    is the first, if its level differs from the last kept one, or if ``gap_seconds`` have passed
    since the last kept one.

    A level change is always kept, and so is any decision ``gap_seconds`` or more after its
    predecessor (the last kept one is no later than the predecessor).  These start a chain: each kept
    decision leads to the first one of the same spell that comes ``gap_seconds`` later.  Chains are
    followed within blocks of ``block_days``; where they enter the next block is found for all blocks
    at once by joins that double their reach.  So a spell of any length is spread over its blocks.
    """
    gap = gap_seconds * 1_000_000
    # Decisions built by the series operators already carry their positions.
    positioned = decisions if series.POS in decisions.columns else series.with_positions(
        decisions, order=(time_col, "id"))
    decisions = decisions.drop(series.POS)
    at = F.unix_micros(F.col(time_col).cast("timestamp"))
    expanded, w = series.blocked(positioned.withColumn("_at", at), 1, following=1)
    apart = lambda level, t: t.isNull() | ~level.eqNullSafe(F.col("level")) | (F.abs(F.col("_at") - t) >= gap)
    marked = series.own_rows(expanded.withColumns({
        "_start": apart(F.lag("level").over(w), F.lag("_at").over(w)),
        "_last": apart(F.lead("level").over(w), F.lead("_at").over(w))}))
    # A decision that is a spell of its own is kept; only longer spells have chains to follow.
    alone = marked.filter(F.col("_start") & F.col("_last")).select(*decisions.columns)
    spells = marked.filter(~(F.col("_start") & F.col("_last"))).drop("_last")

    size = block_days * 24 * 3600 * 1_000_000
    block = F.floor(F.col("_at") / size)
    # Decisions of one spell are less than a gap apart, so a link spans less than two.
    early = F.pmod(F.col("_at"), F.lit(size)) < 2 * gap
    spells = spells.withColumn("_early", early).withColumn("_block", F.explode(
        F.when(early, F.array(block, block - 1)).otherwise(F.array(block)))).withColumn("_after", F.col("_block") != block)
    slim = spells.select(STATION, "_block", series.POS, "_at", "_start", "_early", "_after")
    entries = stored_step(slim.groupBy(STATION, "_block").applyInPandas(
        _block_exits(gap), f"{STATION} long, {series.POS} long, leads_to long, starts boolean"), "suppress_repeats")
    reached = _reached(entries).withColumn("_entry", F.lit(True))
    rows = spells.join(reached, [STATION, series.POS], "left").withColumn("_entry", F.col("_start") | F.col("_entry").isNotNull())
    kept = rows.groupBy(STATION, "_block").applyInPandas(_kept_in_block(gap, decisions.columns), decisions.schema)
    return alone.unionByName(kept)


def _links(rows, gap: int):
    """For one block's decisions in order, each one's next link; itself where a chain ends or leaves."""
    at, spell = rows["_at"].to_numpy(), np.cumsum(rows["_start"].to_numpy())
    here = np.arange(len(at))
    then = np.minimum(np.searchsorted(at, at + gap), len(at) - 1)
    linked = (at[then] >= at + gap) & (spell[then] == spell) & ~rows["_after"].to_numpy()
    return np.where(linked, then, here)


def _block_exits(gap: int):
    """Where the chains from a block's possible entries enter the next block."""
    def exits(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(series.POS, ignore_index=True)
        end = _links(rows, gap)
        while (further := end[end]).tobytes() != end.tobytes():
            end = further
        after, pos = rows["_after"].to_numpy(), rows[series.POS].to_numpy()
        leads_to = pd.array(pos[end], "Int64")
        leads_to[~after[end]] = pd.NA
        found = pd.DataFrame({STATION: rows[STATION], series.POS: pos, "leads_to": leads_to, "starts": rows["_start"]})
        return found[~after & (rows["_early"] | rows["_start"]).to_numpy() & found["leads_to"].notna().to_numpy()]

    return exits


def _reached(entries: DataFrame) -> DataFrame:
    """The entries that chains pass, by following one link, then two, four, and so on."""
    reached = entries.filter("starts").select(STATION, series.POS)
    links = entries.select(STATION, series.POS, "leads_to")
    while not links.isEmpty():
        onward = reached.join(links, [STATION, series.POS]).select(STATION, F.col("leads_to").alias(series.POS))
        reached = stored_step(reached.union(onward).distinct(), "suppress_repeats")
        further = links.select(STATION, F.col(series.POS).alias("leads_to"), F.col("leads_to").alias("further"))
        links = stored_step(links.join(further, [STATION, "leads_to"]).select(
            STATION, series.POS, F.col("further").alias("leads_to")), "suppress_repeats")
    return reached


def _kept_in_block(gap: int, columns: Sequence[str]):
    """A block's decisions on the chains from its entries."""
    def kept(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(series.POS, ignore_index=True)
        after = rows["_after"].to_numpy()
        then, on = _links(rows, gap), np.zeros(len(rows), bool)
        now = np.flatnonzero(rows["_entry"].to_numpy() & ~after)
        while len(now):
            on[now] = True
            now = then[now]
            now = np.unique(now[~on[now] & ~after[now]])
        return rows.loc[on, list(columns)]

    return kept
