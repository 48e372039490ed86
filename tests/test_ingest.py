"""Collection jobs against a row-by-row Python statement of the same rules."""

import duckdb
import pytest
from tests import brute_ingest as bi
from tests.oracle import _norm, data_dir


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    base = data_dir(request.param)
    con = duckdb.connect()
    raw = [dict(zip(["run_id", "station_id", "captured_at", "row_no", "cells"], r)) for r in con.execute(
        f"SELECT run_id, station_id, captured_at, row_no, cells FROM '{base}/raw_readings.parquet'").fetchall()]
    fcs = [dict(zip(["run_id", "station_id", "captured_at", *bi.FC], r)) for r in con.execute(
        f"SELECT run_id, station_id, captured_at, {', '.join(bi.FC)} FROM '{base}/forecasts.parquet'").fetchall()]
    keys = con.execute(f"SELECT station_id, observed_at FROM '{base}/observations.parquet'").fetchall()
    pages = con.execute(f"SELECT run_id, station_id, captured_at, html FROM '{base}/station_pages.parquet'").fetchall()
    usable, inserted, rejects = bi.ingest(raw, fcs, keys)
    return dict(base=base, raw=raw, fcs=fcs, keys=keys, usable=usable, inserted=inserted, rejects=rejects,
                pages=pages)


def test_each_measure_is_parsed_once(spark, sf0001):
    """Checks and results share the parsed values: one match for each of the nine measure texts."""
    from stormgauge.operators import ingest
    from stormgauge.sources.tables import read_tables
    raw, forecasts = read_tables(spark, sf0001, "raw_readings", "forecasts")
    for rows in (ingest.evaluate_rows(raw, forecasts), ingest.rejected_readings(raw, forecasts)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_extract(") == 9


def test_stored_evaluations_are_compiled(spark, sf0001):
    """A generator would interpret the folding and parsing of every row."""
    from stormgauge.operators import ingest
    from stormgauge.sources.tables import read_tables
    rows = ingest.evaluate_rows(*read_tables(spark, sf0001, "raw_readings", "forecasts"))
    assert "Generate" not in rows._jdf.queryExecution().optimizedPlan().toString()
