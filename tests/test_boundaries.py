"""Hand-derived boundary cases of the limits, bins, parsers and de-duplication rules, on small
tables built here."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from stormgauge import schemas
from stormgauge.functions import weather
from stormgauge.operators import alerting, dedupe, features, ingest, quality, series

T0 = dt.datetime(2025, 12, 10, 0, 0)


def obs_rows(spark, rows):
    """rows: (id, station, minutes after T0, precip, humidity, temp)."""
    data = [(i, s, T0 + dt.timedelta(minutes=m), None if p is None else D(str(p)),
             None if h is None else D(str(h)), None if t is None else D(str(t)), T0 + dt.timedelta(minutes=m))
            for i, s, m, p, h, t in rows]
    df = spark.createDataFrame(data, "id long, station_id long, observed_at timestamp_ntz, precip decimal(5,2), "
                                     "humidity decimal(5,2), temp decimal(5,2), captured_at timestamp_ntz")
    for c in ["feels_like", "temp_min", "temp_max", "humidity_min", "wind_max", "uv_max"]:
        df = df.withColumn(c, F.lit(None).cast("decimal(5,2)"))
    return df.select(*schemas.OBSERVATIONS.fieldNames())


def totals(spark, p1, p4, p24):
    return spark.createDataFrame([(D(str(p1)), D(str(p4)), D(str(p24)))],
                                 "precip_1h decimal(15,2), precip_4h decimal(15,2), precip_24h decimal(15,2)")


@pytest.mark.parametrize("sums,level", [
    ((34.99, 49.99, 74.99), "MUITO_BAIXO"), ((-1, -1, -1), "MUITO_BAIXO"), ((35, 35, 35), "BAIXO"),
    ((0, 65, 65), "MODERADO"), ((0, 0, 150), "ALTO"), ((100, 100, 100), "MUITO_ALTO"),
])
def test_threshold_levels(spark, sums, level):
    assert features.classify_by_threshold(totals(spark, *sums)).first()["level"] == level


def test_training_labels_per_horizon(spark):
    r = features.training_labels(totals(spark, 36, 66, 151)).first()
    assert (r["level_1h"], r["level_4h"], r["level_24h"], r["label"]) == ("BAIXO", "MODERADO", "ALTO", "ALTO")


def test_more_rain_never_lowers_the_level(spark):
    grid = [(a, b, c) for a in (0, 35, 50, 70, 100) for b in (0, 50, 65, 90, 130) for c in (0, 75, 100, 150, 220)]
    df = spark.createDataFrame([tuple(D(x) for x in g) for g in grid],
                               "precip_1h decimal(15,2), precip_4h decimal(15,2), precip_24h decimal(15,2)")
    got = {(int(r[0]), int(r[1]), int(r[2])): r["rank"] for r in features.classify_by_threshold(df).collect()}
    for (a, b, c), rank in got.items():
        for more in [(a + 1, b, c), (a, b + 1, c), (a, b, c + 1)]:
            if more in got:
                assert got[more] >= rank


def test_trailing_totals_and_trends(spark):
    df = obs_rows(spark, [(1, 1, 0, 10, 50, 20), (2, 1, 60, None, 50, 22), (3, 1, 120, 20, 50, None),
                          (4, 1, 180, 30, 50, 21), (5, 1, 240, 5, 50, 21)])
    acc = {r["id"]: r for r in series.accumulate_rainfall(df).collect()}
    assert [acc[i]["precip_4h"] for i in range(1, 6)] == [D(x) for x in ("10", "10", "30", "60", "55")]
    assert [acc[i]["precip_24h"] for i in range(1, 6)] == [D(x) for x in ("10", "10", "30", "60", "65")]
    tr = {r["id"]: r["temp_trend"] for r in series.add_trends(df).collect()}
    assert [tr[i] for i in range(1, 5)] == [None, D("2"), None, None]


@pytest.mark.parametrize("block_rows", [2, 3, 7, 25, 1 << 16])
def test_blocked_windows_do_not_depend_on_block_size(spark, sf0001, block_rows):
    from stormgauge.sources.tables import read_table
    obs = read_table(spark, sf0001, "observations")
    ref = {r["id"]: tuple(r) for r in series.accumulate_rainfall(obs).collect()}
    got = {r["id"]: tuple(r) for r in series.accumulate_rainfall(obs, block_rows=max(block_rows, 24)).collect()}
    assert got == ref
    t_ref = {r["id"]: tuple(r) for r in series.add_trends(obs).collect()}
    t_got = {r["id"]: tuple(r) for r in series.add_trends(obs, block_rows=block_rows).collect()}
    assert t_got == t_ref


@pytest.mark.parametrize("block_rows", [2, 3, 1 << 16])
def test_rain_spells_may_span_blocks(spark, block_rows):
    from stormgauge.operators import reports
    rain = [1, 2, 3, 4, 5, 6, 7, 0, 8, None, 9, 10]
    rows = [(i + 1, 1, 60 * i, p, 50, 20) for i, p in enumerate(rain)] + [(99, 2, 0, 4, 50, 20)]
    found = {(r["station_id"], r["started_at"]): (r["ended_at"], r["readings"], r["total_precip"], r["peak_precip"])
             for r in reports.storm_events(obs_rows(spark, rows), block_rows).collect()}
    hour = lambda h: T0 + dt.timedelta(hours=h)
    assert found == {(1, hour(0)): (hour(6), 7, D(28), D(7)), (1, hour(8)): (hour(8), 1, D(8), D(8)),
                     (1, hour(10)): (hour(11), 2, D(19), D(10)), (2, hour(0)): (hour(0), 1, D(4), D(4))}


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from stormgauge.sources.tables import read_table
    obs = read_table(spark, sf0001, "observations")
    a = sorted(tuple(r) for r in series.accumulate_rainfall(obs).collect())
    b = sorted(tuple(r) for r in series.accumulate_rainfall(obs.repartition(13).sortWithinPartitions("temp")).collect())
    assert a == b


def test_discomfort_and_intensity(spark):
    df = spark.createDataFrame([(D("30"), D("80"), D("0")), (D("14.5"), D("10"), D("0.1")),
                                (None, D("10"), D("2.5")), (D("1"), D("1"), D("10")), (D("1"), D("1"), D("50")),
                                (D("1"), D("1"), D("50.01")), (D("1"), D("1"), D("-1"))],
                               "temp decimal(5,2), humidity decimal(5,2), precip decimal(5,2)")
    rows = df.select(weather.discomfort(F.col("temp"), F.col("humidity")).alias("d"),
                     weather.rain_intensity(F.col("precip")).alias("i")).collect()
    assert rows[0]["d"] == pytest.approx(28.295) and rows[1]["d"] == pytest.approx(14.5) and rows[2]["d"] is None
    assert [r["i"] for r in rows] == [None, "Sem chuva", "Fraca", "Moderada", "Forte", "Muito forte", None]


def test_weather_condition(spark):
    df = spark.createDataFrame([(D("10"), D("35")), (D("2"), D("30")), (D("0"), D("15")), (D("0"), D("20")),
                                (None, None), (D("11"), None)], "precip decimal(5,2), temp decimal(5,2)")
    got = [r[0] for r in df.select(weather.weather_condition(F.col("precip"), F.col("temp"))).collect()]
    assert got == ["Chuva fraca", "Quente", "Fresco", "Tempo agradável", "Muito frio", "Chuva forte"]


def test_hour_labels_and_observation_time(spark):
    cap = dt.datetime(2025, 12, 10, 12, 30)
    raw = spark.createDataFrame([(1, 1, cap, i, [lab, "0", "80", "20", "21"]) for i, lab in
                                 enumerate(["12", "01", "23", "24", "1.0", "7h", "--", " 05", "+3", "-0"])],
                                schemas.RAW_READINGS)
    got = {r["row_no"]: r["observed_at"] for r in ingest.dated_rows(raw).collect()}
    assert got == {0: dt.datetime(2025, 12, 10, 9), 1: dt.datetime(2025, 12, 9, 22), 2: dt.datetime(2025, 12, 10, 20),
                   7: dt.datetime(2025, 12, 10, 2), 8: dt.datetime(2025, 12, 10, 0), 9: dt.datetime(2025, 12, 9, 21)}


def test_insert_first_row_wins(spark):
    target = obs_rows(spark, [(1, 1, 0, 1, 50, 20)])
    batch = obs_rows(spark, [(5, 1, 60, 1, 50, 20), (6, 1, 60, 9, 50, 20), (7, 1, 0, 3, 50, 20)])
    got = dedupe.insert_if_absent(target, batch).collect()
    assert [(r["id"], r["precip"]) for r in got] == [(5, D("1.00"))]
    again = dedupe.insert_if_absent(target.unionByName(batch.filter("id = 5")), batch)
    assert again.count() == 0


def _alerts(spark, rows):
    """rows: (id, level, minutes after T0)."""
    data = [(i, 1, lv, None if m is None else T0 + dt.timedelta(minutes=m)) for i, lv, m in rows]
    df = spark.createDataFrame(data, "id long, station_id long, level string, occurred_at timestamp_ntz")
    for c, t in [("precip_1h", "decimal(15,2)"), ("precip_4h", "decimal(15,2)"), ("precip_24h", "decimal(15,2)"),
                 ("humidity", "decimal(5,2)"), ("temp", "decimal(5,2)"), ("method", "string"),
                 ("confidence", "decimal(3,2)"), ("notes", "string")]:
        df = df.withColumn(c, F.lit(None).cast(t))
    return df


@pytest.mark.parametrize("rows,purge_keeps,suppress_keeps", [
    ([(1, "A", 0), (2, "A", 40), (3, "A", 80)], [1], [1, 3]),
    ([(1, "A", 0), (2, "B", 10), (3, "A", 20)], [1, 2], [1, 2, 3]),
    ([(1, "A", 0), (2, "A", 60)], [1, 2], [1, 2]),
    ([(1, "A", 600), (2, "A", 0)], [1], None),
    ([(1, "A", None), (2, "A", 0), (3, "A", None)], [1, 2, 3], None),
])
def test_purge_and_suppression_rules(spark, rows, purge_keeps, suppress_keeps):
    alerts = _alerts(spark, rows)
    kept = sorted(r["id"] for r in dedupe.purge_duplicate_alerts(alerts, id_block=2).collect())
    assert kept == purge_keeps
    again = dedupe.purge_duplicate_alerts(dedupe.purge_duplicate_alerts(alerts)).count()
    assert again == len(purge_keeps)
    if suppress_keeps is not None:
        d = alerts.select("id", "station_id", F.col("occurred_at").alias("captured_at"), "level")
        assert sorted(r["id"] for r in dedupe.suppress_repeats(d).collect()) == suppress_keeps


def test_station_without_data_gets_defaults(spark):
    stations = spark.createDataFrame([(1,), (2,)], "station_id long")
    obs = obs_rows(spark, [(1, 1, 0, 40, None, None)])
    rows = {r["station_id"]: r for r in alerting.current_alert(stations, obs, T0 + dt.timedelta(hours=1)).collect()}
    assert rows[2]["level"] == "MUITO_BAIXO" and rows[2]["no_data"] and rows[2]["observed_at"] is None
    assert (rows[2]["humidity"], rows[2]["temp"], rows[2]["precip_24h"]) == (D("70.00"), D("23.00"), D("0.00"))
    assert rows[1]["level"] == "BAIXO" and not rows[1]["no_data"] and rows[1]["humidity"] == D("70.00")


def test_quality_bounds(spark):
    df = obs_rows(spark, [(1, 1, 0, 0, 0, -20), (2, 1, 1, 0, 100, 60), (3, 1, 2, 0, 100.01, 60.01),
                          (4, 1, 3, None, None, None)])
    got = {(r["issue"], r["rows"]) for r in quality.data_quality_report(df, T0 + dt.timedelta(hours=1)).collect()}
    assert got == {("humidity_out_of_range", 1), ("temp_out_of_range", 1)}


@pytest.mark.parametrize("block_hours", [24, 25, 48, 24 * 7])
def test_clock_windows_do_not_depend_on_block_length(spark, sf0001, block_hours):
    from stormgauge.sources.tables import read_table
    obs = read_table(spark, sf0001, "observations")
    ref = {r["id"]: tuple(r) for r in series.accumulate_rainfall_hours(obs).collect()}
    got = {r["id"]: tuple(r) for r in series.accumulate_rainfall_hours(obs, block_hours=block_hours).collect()}
    assert got == ref
    with pytest.raises(ValueError):
        series.accumulate_rainfall_hours(obs, block_hours=23)


def test_conditions_as_of_many_probes(spark, sf001):
    """The as-of lookup at many probe times equals a direct search of each probe's window."""
    import duckdb
    from stormgauge.sources.tables import read_table
    from tests.oracle import _norm
    obs = read_table(spark, sf001, "observations")
    stations = [r[0] for r in obs.select("station_id").distinct().collect()]
    probe_times = [dt.datetime(2025, 12, d, h, 30) for d in (1, 15, 31) for h in (0, 2, 3, 13, 23)]
    probes = spark.createDataFrame([(s, t) for s in stations for t in probe_times],
                                   "station_id long, probe_at timestamp_ntz")
    got = sorted(tuple(_norm(x) for x in r) for r in alerting.conditions_as_of(obs, probes).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW observations AS SELECT * FROM '{sf001}/observations.parquet'")
    con.execute("CREATE TABLE probes (station_id BIGINT, probe_at TIMESTAMP)")
    con.executemany("INSERT INTO probes VALUES (?, ?)", [(s, t) for s in stations for t in probe_times])
    exp = con.execute("""
        SELECT station_id, probe_at, captured_at - INTERVAL 3 HOUR, coalesce(precip, 0), coalesce(humidity, 0),
          coalesce(temp, 0), coalesce(feels_like, 0), coalesce(temp_min, 0), coalesce(temp_max, 0),
          coalesce(humidity_min, 0), coalesce(wind_max, 0), coalesce(uv_max, 0)
        FROM (SELECT p.probe_at, o.*, row_number() OVER (PARTITION BY p.station_id, p.probe_at
                ORDER BY o.captured_at DESC, o.id DESC) AS rn
              FROM probes p JOIN observations o ON o.station_id = p.station_id
               AND o.captured_at >= p.probe_at - INTERVAL 24 HOUR AND o.captured_at <= p.probe_at) WHERE rn = 1
    """).fetchall()
    assert got == sorted(tuple(_norm(x) for x in r) for r in exp)


def test_stations_do_not_affect_each_other(spark, sf0001):
    from stormgauge.sources.tables import read_table
    obs = read_table(spark, sf0001, "observations")
    one = obs.select("station_id").first()[0]
    alone = {r["id"]: tuple(r) for r in series.accumulate_rainfall(obs.filter(F.col("station_id") == one)).collect()}
    together = {r["id"]: tuple(r) for r in series.accumulate_rainfall(obs).filter(F.col("station_id") == one).collect()}
    assert alone == together


def test_training_label_equals_threshold_level(spark, sf001):
    from stormgauge.sources.tables import read_table
    acc = series.accumulate_rainfall(read_table(spark, sf001, "observations"))
    both = features.training_labels(features.classify_by_threshold(acc))
    assert both.filter(F.col("label") != F.col("level")).count() == 0


def test_positions_shuffle_each_reading_once(spark):
    """Joining the offsets of earlier buckets keeps the readings where their numbering put them."""
    rows = spark.range(10).select("id", F.floor(F.col("id") / 100).alias("station_id"), F.when(
        F.col("id") > 3, F.timestamp_seconds(F.col("id") * 1800)).cast("timestamp_ntz").alias("captured_at"))
    numbered = series.with_positions(rows)
    assert [r["_pos"] for r in numbered.orderBy("id").collect()] == list(range(1, 11))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = series.with_positions(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # One shuffle of the readings, two of their counts, and one that brings the offsets to the readings.
    assert plan.count("Exchange hashpartitioning") == 4
