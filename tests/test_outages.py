"""Outages of stations over several micro-batches and a restart."""

import datetime as dt
import random

from stormgauge import schemas
from stormgauge.streaming import outages

T0 = dt.datetime(2025, 1, 1)
HOUR = dt.timedelta(hours=1)


def walk(rows, as_of):
    """The outages among ``id, station, hour, rain``, reading by reading."""
    kept, found = {}, set()
    for _, station, at, rain in sorted(rows):
        own = kept.setdefault(station, [])
        if not own or at >= own[-1][0]:
            own.append((at, rain))
    for station, own in kept.items():
        for (since, _), (until, _) in zip(own, [*own[1:], (None, 0)]):
            if (as_of if until is None else until) - since > 24:
                before = sum(r or 0 for at, r in own if since - 24 <= at <= since)
                found.add((station, T0 + since * HOUR, None if until is None else T0 + until * HOUR, before))
    return found


def test_outages_are_open_while_they_last_and_survive_a_restart(spark, tmp_path):
    r = random.Random(5)
    hours = {s: 0 for s in range(6)}
    rows = []
    for i in range(400):
        s = r.choice(list(hours))
        hours[s] += r.choice([0, 1, 1, 2, 24, 25, 60]) if r.random() < 0.4 else 1
        rows.append((i, s, max(0, hours[s] - (r.random() < 0.1) * 5), r.choice([None, 0, 3, -1])))
    path, out = str(tmp_path / "observations"), str(tmp_path / "run")
    fields = ["id", "station_id", "captured_at", "precip"]
    got = []
    for end in (150, 151, 400):  # each part arrives as one file, and the query starts again
        start = got[-1] if got else 0
        part = spark.createDataFrame([(i, s, T0 + at * HOUR, x) for i, s, at, x in rows[start:end]], "id long, station_id long, captured_at timestamp_ntz, precip int")
        part.selectExpr(*[f"cast({c if c in fields else 'null'} as {t.dataType.simpleString()}) as {c}" for c, t in zip(schemas.OBSERVATIONS.names, schemas.OBSERVATIONS)]
                        ).coalesce(1).write.mode("append").parquet(path)
        outages.start_watch(spark, path, out, trigger_once=True).awaitTermination()
        as_of = max(at for _, _, at, _ in rows[:end]) + 10
        found = outages.outages(spark, out, T0 + as_of * HOUR).collect()
        assert len(found) == len(set(found)) and {tuple(x) for x in found} == walk(rows[:end], as_of)
        got.append(end)
