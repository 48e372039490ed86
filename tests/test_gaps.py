"""Estimates of missed rain against a search over all stations."""

import datetime as dt
import decimal
import random

from stormgauge.operators import gaps
from tests.test_network import arc

T0 = dt.datetime(2025, 1, 1)
OBS = "id long, station_id long, observed_at timestamp_ntz, captured_at timestamp_ntz, precip decimal(5,2)"


def expected(places, rain, station, hour):
    near = sorted((arc(places[station], places[s]), s, r) for (s, h), r in rain.items() if h == hour and s != station)[:4]
    same = [r for km, _, r in near if km == 0]
    if not near or same:
        return (sum(same) / len(same), 0.0) if near else (None, None)
    return sum(r / km**2 for km, _, r in near) / sum(1 / km**2 for km, _, _ in near), near[0][0]


def test_estimates_equal_a_search_over_all_stations(spark):
    r = random.Random(5)
    places = {i: (-23 + r.uniform(-1, 1), r.choice([-179.8, 179.8]) + r.uniform(-0.1, 0.1)) for i in range(30)}  # across the date line
    places |= {30: (60.0, 10.0), 31: (60.0, 10.0), 32: places[3], 33: (-89.0, 0.0)}
    rain, rows = {}, []
    for s in places:
        for h in range(12):
            # Hour 5 has two measurements, hour 7 none.
            if h in (0, 11) or r.random() < {5: 0, 7: 0}.get(h, 0.6) or (h == 5 and s in (2, 33)):
                value = r.randrange(0, 300) / 10
                at = T0 + dt.timedelta(hours=h, minutes=r.choice([0, 10]))
                rows += [(len(rows), s, at, at + dt.timedelta(hours=3), -1), (len(rows) + 1, s, at, at + dt.timedelta(hours=4), value),
                         (len(rows) + 2, s, at, at + dt.timedelta(hours=5), 99)]
                rain[s, h] = value
    rows += [(9000, 1, T0 + dt.timedelta(hours=40), T0 + dt.timedelta(hours=42), 1), (9001, 777, T0, T0 + dt.timedelta(hours=9), 1)]
    obs = spark.createDataFrame([(*x[:4], decimal.Decimal(str(x[4]))) for x in rows], OBS)
    stations = spark.createDataFrame([(s, *p) for s, p in places.items()], "station_id long, latitude double, longitude double")
    got = {(x.station_id, (x.hour - T0).total_seconds() / 3600): x for x in gaps.fill_rain_gaps(stations, obs).collect()}
    assert set(got) == {(s, h) for s in places for h in range(12)}
    for (s, h), x in got.items():
        if (s, h) in rain:
            assert (x.source, x.precip, x.nearest_km) == ("measured", rain[s, h], None)
            continue
        value, km = expected(places, rain, s, h)
        assert x.source == ("missing" if value is None else "estimated")
        assert value is None and x.precip is x.nearest_km is None or abs(x.precip - value) < 1e-6 and abs(x.nearest_km - km) < 1e-6


def test_a_gap_asks_few_stations_of_a_dense_network(spark, monkeypatch):
    asked, estimates = [], gaps._estimates
    monkeypatch.setattr(gaps, "_estimates", lambda pairs: asked.append(pairs.count()) or estimates(pairs))
    r = random.Random(6)
    places = {i: (-23 + r.uniform(0, 0.05), -43 + r.uniform(0, 0.05)) if i % 2 else (-23.0, -43.0) for i in range(300)}
    rain = {(s, h): r.randrange(0, 300) / 10 for s in places for h in range(3) if h != 1 or s % 10}
    rows = [(i, s, T0 + dt.timedelta(hours=h), T0 + dt.timedelta(hours=h + 4), decimal.Decimal(str(v))) for i, ((s, h), v) in enumerate(rain.items())]
    stations = spark.createDataFrame([(s, *p) for s, p in places.items()], "station_id long, latitude double, longitude double")
    got = gaps.fill_rain_gaps(stations, spark.createDataFrame(rows, OBS)).filter("source != 'measured'").collect()
    assert sorted(x.station_id for x in got) == list(range(0, 300, 10))
    assert all(abs(x.precip - expected(places, rain, x.station_id, 1)[0]) < 1e-6 for x in got)
    assert sum(asked) <= len(got) * gaps.ASKED_FIRST


def test_no_observations(spark):
    stations = spark.createDataFrame([(1, 0.0, 0.0)], "station_id long, latitude double, longitude double")
    assert gaps.fill_rain_gaps(stations, spark.createDataFrame([], OBS)).count() == 0
