"""Streams equal their batch counterparts across several micro-batches and a restart."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from stormgauge.operators import ingest
from stormgauge.scale import HORIZONS, LEVELS, LIMITS
from stormgauge.sources.tables import read_table
from stormgauge.streaming import ingest as si
from tests.oracle import _norm, data_dir


def _land(df, folder, key, parts):
    """Write ``df`` as ``parts`` files in ``key`` order, one write per file, so file times follow
    arrival order."""
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(key) > lo)
        if hi is not None:
            cond = cond & (F.col(key) <= hi)
        df.filter(cond).coalesce(1).write.mode("append").parquet(folder)


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def test_stream_ingest_equals_batch_after_restart(spark, tmp_path):
    base = data_dir("sf0.001")
    raw = read_table(spark, base, "raw_readings")
    fc = read_table(spark, base, "forecasts")
    obs = read_table(spark, base, "observations")
    first, second = str(tmp_path / "in1"), str(tmp_path / "landing")
    cut = raw.approxQuantile("run_id", [0.5], 0.0)[0]
    _land(raw.filter(F.col("run_id") <= cut), second, "run_id", 3)
    target, ckpt = str(tmp_path / "obs"), str(tmp_path / "ckpt")
    q = si.start_ingest(spark, second, fc, obs, target, ckpt, files_per_trigger=1, trigger_once=True)
    q.awaitTermination()
    _land(raw.filter(F.col("run_id") > cut), second, "run_id", 3)
    q = si.start_ingest(spark, second, fc, obs, target, ckpt, files_per_trigger=1, trigger_once=True)
    q.awaitTermination()
    got = spark.read.parquet(target).drop("id")
    expected = ingest.new_observations(ingest.usable_rows(raw, fc), obs.select("station_id", "observed_at"))
    assert _sorted(got.select(*expected.columns).collect()) == _sorted(expected.collect())
    del first


def level_of(*sums):
    return next((name for name in reversed(LEVELS[1:]) if any(s >= limit for s, limit in zip(sums, LIMITS[name]))), LEVELS[0])


def _brute_alerts(rows):
    """Kept evaluations by walking each station's readings in id order."""
    out, state = [], {}
    for r in sorted(rows, key=lambda x: x["id"]):
        st = state.setdefault(r["station_id"], {"max": None, "recent": [], "kept": None})
        t = r["captured_at"]
        if st["max"] is not None and t < st["max"]:
            continue
        st["max"] = t
        rain = r["precip"] if r["precip"] is not None else Decimal(0)
        window = [(wt, wr) for wt, wr in st["recent"] if wt >= t - dt.timedelta(hours=24)][-23:]
        frame = [wr for _, wr in window] + [rain]
        sums = [sum(frame[-n:], Decimal(0)) for n in HORIZONS]
        level = level_of(*sums)
        k = st["kept"]
        if k is None or k[0] != level or t >= k[1] + dt.timedelta(hours=1):
            st["kept"] = (level, t)
            out.append((r["station_id"], t, r["id"], level, *sums,
                        r["humidity"] if r["humidity"] is not None else Decimal(70),
                        r["temp"] if r["temp"] is not None else Decimal(23)))
        st["recent"] = (window + [(t, rain)])[-24:]
    return out


class Idle:
    """Stands in for a station's state, to fire its timeout at will."""

    exists = hasTimedOut = False

    def update(self, value):
        self.get, self.exists = value, True

    def setTimeoutDuration(self, ms):
        pass
