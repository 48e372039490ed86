"""Joins and ranks over the whole network, and long spells of one level, against plain walks."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from stormgauge.operators import dedupe, network, series

T0 = dt.datetime(2025, 1, 1)


def arc(a, b):
    (la, lo), (lb, lp) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_nearest_equals_all_distances(spark):
    r = random.Random(1)
    place = lambda: (math.degrees(math.asin(r.uniform(-1, 1))), r.uniform(-180, 180))
    towns = {i: (-23 + r.uniform(-1, 1), -45 + r.uniform(-1, 1)) for i in range(100, 200)}
    others = towns | {i: place() for i in range(20)} | {20: (90.0, 0.0), 21: (10.0, 180.0)}
    others |= {i + 1000: p for i, p in list(others.items())[::7]}  # equally near: the smallest id counts
    points = {i: place() for i in range(5000, 5040)} | {5040: (89.9, 120.0), 5041: (10.0, -179.9), 5042: towns[100]}
    table = lambda d: spark.createDataFrame([(i, *p) for i, p in d.items()], "station_id long, latitude double, longitude double")
    got = {x.station_id: (x.near_id, x.distance_km) for x in network.nearest(table(points), table(others)).collect()}
    assert set(got) == set(points)
    for i, p in points.items():
        best = min(round(arc(p, q), 6) for q in others.values())
        assert got[i][0] == min(j for j, q in others.items() if round(arc(p, q), 6) == best) and abs(got[i][1] - best) < 1e-5
    assert network.nearest(table(points), table(others).limit(0)).count() == 0


def test_ranks_share_ties_and_skip_missing(spark):
    r = random.Random(2)
    values = [r.choice([None, *range(40)]) for _ in range(500)]
    got = network.ranks(spark.createDataFrame(list(enumerate(values)), "id long, v int"), "v", "place").collect()
    assert {(x.id, x.place) for x in got} == {
        (i, None if v is None else 1 + sum(w > v for w in values if w is not None)) for i, v in enumerate(values)}


@pytest.mark.parametrize("step", [1, 7, 45])
def test_a_long_spell_is_thinned_across_blocks(spark, step):
    r = random.Random(step)
    rows, minute, level = [], 0, "A"
    for i in range(6000):
        minute += r.choice([0, step, step, step + 1]) if r.random() > 0.001 else 90
        level = r.choice("AB") if r.random() < 0.001 else level
        rows.append((i, i % 2 and 7 or 8, T0 + dt.timedelta(minutes=minute), level))
    kept, last = [], {}
    for i, station, at, level in rows:
        if station not in last or last[station][0] != level or at >= last[station][1] + dt.timedelta(hours=1):
            last[station] = (level, at)
            kept.append(i)
    table = spark.createDataFrame(rows, "id long, station_id long, captured_at timestamp_ntz, level string")
    assert sorted(x.id for x in dedupe.suppress_repeats(table, block_days=1).collect()) == kept


def test_the_latest_event_before_a_probe_can_be_old(spark):
    r = random.Random(3)
    events = [(r.randrange(3), T0 + dt.timedelta(hours=r.randrange(3000)), i) for i in range(60)] + [(0, None, 99)]
    probes = [(i, r.randrange(4), T0 + dt.timedelta(hours=r.randrange(4000))) for i in range(300)]
    found = series.latest_before(
        spark.createDataFrame(probes, "id long, station_id long, t timestamp_ntz"), F.col("t"),
        spark.createDataFrame(events, "station_id long, at timestamp_ntz, n long"), F.col("at"), F.struct("n"), block_days=2).collect()
    expected = {i: max(((at, n) for s, at, n in events if s == station and at and at < t), default=(0, None))[1] for i, station, t in probes}
    assert {x.id: x.latest and x.latest.n for x in found} == expected
