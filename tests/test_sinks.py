"""Sinks write values that read back exactly."""

import datetime as dt
from stormgauge.sources import sinks


def test_appended_ids_follow_the_order_and_never_collide(spark, tmp_path):
    from stormgauge.sources import sinks

    path, base = str(tmp_path / "t"), spark.range(1, 100)
    rows = spark.range(500).selectExpr("(id * 37) % 500 AS at").repartition(8, "at")
    assert sinks.append_with_ids(spark, rows.limit(0), path, order=["at"], existing=base).count() == 0
    got = sinks.append_with_ids(spark, rows, path, order=["at"], existing=base).orderBy("id").collect()
    assert [r["at"] for r in got] == list(range(500)) and got[0]["id"] > 99


def test_a_stream_source_without_a_column_fails(spark, tmp_path):
    import pytest

    from stormgauge import schemas
    from stormgauge.sources.tables import SchemaError, check_stream_source

    check_stream_source(spark, str(tmp_path / "nothing"), schemas.OBSERVATIONS)
    spark.range(3).write.parquet(str(tmp_path / "some"))
    with pytest.raises(SchemaError):
        check_stream_source(spark, str(tmp_path / "some"), schemas.OBSERVATIONS)
