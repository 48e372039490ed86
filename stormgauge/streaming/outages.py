"""Continuous watch for stations that fall silent, since one lost in a storm is a blind spot.

One stateful query follows every station's readings. After each micro-batch it reports the silences of more
than 24 hours that ended, and since when the station is quiet now. :func:`outages` puts both together for any
moment: an outage is there while it lasts, and closed once the station is back. The state of a station is its
newest time and its wet readings of the 24 hours before.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stormgauge import schemas
from stormgauge.sources.tables import read_stream

# Times are microseconds and rain hundredths. ``until`` is NULL for the silence that goes on; ``readings`` counts
# the station's readings up to it.
SILENCE = "station_id long, since long, until long, rain long, readings long"
STATION_STATE = "newest long, readings long, at array<long>, rain array<long>"
DAY = 24 * 3600 * 1_000_000


def watch_station(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The silences between one station's new readings, in id order, and the one after the last."""
    newest, readings, at, rain = state.get if state.exists else (None, 0, [], [])
    rows = pd.concat(list(frames)).sort_values("id", kind="stable")
    t = rows["at"].to_numpy(np.int64)
    late = t < np.maximum.accumulate(np.append(t[0] if newest is None else newest, t))[:-1]
    t, known = t[~late], len(at)
    if not len(t):
        return
    at = np.concatenate([np.array(at, np.int64), t])
    rain = np.concatenate([np.array(rain, np.int64), rows["rain"].to_numpy(np.int64)[~late]])
    total = np.append(0, np.cumsum(rain))
    since = np.append(t[0] if newest is None else newest, t)
    ended = np.append(np.flatnonzero(np.diff(since) > DAY), len(t))  # the last one is the silence that goes on
    yield pd.DataFrame({
        "station_id": key[0], "since": since[ended], "until": pd.array([*t[ended[:-1]], None], "Int64"),
        "rain": total[known + ended] - total[np.searchsorted(at, since[ended] - DAY)], "readings": readings + ended})
    keep = (at >= t[-1] - DAY) & (rain != 0)
    state.update((int(t[-1]), readings + len(t), at[keep].tolist(), rain[keep].tolist()))


def start_watch(spark: SparkSession, obs_path: str, out_dir: str, until: datetime | None = None,
                files_per_trigger: int | None = None, trigger_once: bool = False) -> StreamingQuery:
    """Start watching the observation files at ``obs_path``; readings captured after ``until`` play no part.
    Started again on the same ``out_dir``, the query goes on where it stopped."""
    # The state function travels with the query, so executors need no copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules["stormgauge"])
    obs = read_stream(spark, obs_path, schemas.OBSERVATIONS, files_per_trigger)
    if until is not None:
        obs = obs.filter(F.col("captured_at") <= F.lit(until).cast("timestamp_ntz"))
    rows = obs.select("id", "station_id", F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"),
                      F.coalesce((F.col("precip") * 100).cast("long"), F.lit(0)).alias("rain"))
    writer = (rows.groupBy("station_id").applyInPandasWithState(watch_station, SILENCE, STATION_STATE, "append", GroupStateTimeout.NoTimeout)
              .writeStream.format("parquet").option("path", os.path.join(out_dir, "silences"))
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")).outputMode("append"))
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def outages(spark: SparkSession, out_dir: str, as_of: datetime) -> DataFrame:
    """Every outage known so far, with the rain of the 24 hours up to its last reading.  ``resumed_at`` is
    NULL while the station is silent; it counts as an outage from 24 hours before ``as_of`` on."""
    found = spark.read.schema(SILENCE).parquet(os.path.join(out_dir, "silences"))
    time = lambda c: F.timestamp_micros(c).cast("timestamp_ntz")
    latest = found.filter("until is null").groupBy("station_id").agg(F.max(F.struct("readings", "since", "until", "rain")).alias("s"))
    lasting = latest.select("station_id", "s.since", "s.until", "s.rain").filter(
        time("since") < F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(hours=F.lit(24)))
    ended = found.filter("until is not null").select("station_id", "since", "until", "rain")
    return ended.unionByName(lasting).select(
        "station_id", time("since").alias("silent_since"), time("until").alias("resumed_at"), (F.col("rain") / 100).cast("decimal(15,2)").alias("rain_24h"))
