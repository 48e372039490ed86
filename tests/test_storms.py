"""Storms against a plain walk over all links."""

import datetime as dt
import random

import pytest

from stormgauge.operators import storms
from tests.test_network import arc

T0 = dt.datetime(2025, 1, 1)


def walk(hours):
    """The smallest id that links lead to, for each station-hour."""
    storm = {}
    for start in sorted(hours):
        todo = [] if start in storm else [start]
        while todo:
            i = todo.pop()
            if i not in storm:
                storm[i] = start
                todo += [j for j in hours if j not in storm and abs(hours[i][1] - hours[j][1]) <= dt.timedelta(hours=1)
                         and arc(hours[i][2:], hours[j][2:]) <= 50]
    return storm


@pytest.mark.parametrize("stations,spread,hours", [(60, 4.0, 12), (150, 1.2, 3), (0, 1.0, 1)])
def test_storms_equal_a_walk_over_all_links(spark, stations, spread, hours):
    r = random.Random(stations)
    places = [(r.uniform(-spread, spread), 179.5 + r.uniform(-spread, spread)) for _ in range(stations)]  # across the date line
    # Two crowds whose first stations are out of reach of each other, while their nearest ones aren't.
    places += [(40 + 0.001 * i, 0.0) for i in range(0, 90, 10)] + [(40.53 - 0.001 * i, 0.0) for i in range(0, 90, 10)]
    rows = {}
    for s, (lat, lon) in enumerate(places):
        for h in r.sample(range(hours), min(hours, 2)):
            rows[len(rows) + 1] = (s, T0 + dt.timedelta(hours=h, minutes=r.choice([0, 0, 0, 20])), lat, (lon + 180) % 360 - 180)
    table = spark.createDataFrame([(i, *x) for i, x in rows.items()],
                                  "id long, station_id long, observed_at timestamp_ntz, latitude double, longitude double")
    assert {x.id: x.storm_id for x in storms.storm_members(table).collect()} == walk(rows)


def test_tiles_meet_without_a_broadcast(spark, tmp_path, capsys):
    place = "named_struct('id', id, 'observed_at', timestamp_ntz'2025-01-01 00:00:00', 'latitude', id / 10D, 'longitude', 0D)"
    spark.range(100).selectExpr(f"{place} AS first", "1L AS members").write.parquet(str(tmp_path / "tiles"))
    pairs = storms._near_tiles(spark.read.parquet(str(tmp_path / "tiles")), 50.0, 40.0)
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert pairs.count() == 99 + 98 + 97 + 96  # stations 0.1 degrees apart: four are within 50 km
