"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()
_TS = T.TimestampNTZType()
_M = T.DecimalType(5, 2)
_SUM = T.DecimalType(15, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MEASURES = ["precip", "humidity", "temp", "feels_like", "temp_min", "temp_max",
            "humidity_min", "wind_max", "uv_max"]
FORECAST_FIELDS = ["temp_min", "temp_max", "wind_max", "uv_max", "humidity_min"]

STATIONS = _struct(
    ("station_id", _LONG), ("code", _STR), ("name", _STR), ("region", _STR),
    ("latitude", T.DoubleType()), ("longitude", T.DoubleType()), ("altitude_m", T.DoubleType()),
    ("installed_on", T.DateType()), ("active", T.BooleanType()), ("page_url", _STR),
)

OBSERVATIONS = _struct(
    ("id", _LONG), ("station_id", _LONG), ("observed_at", _TS),
    *[(m, _M) for m in MEASURES], ("captured_at", _TS),
)

RAW_READINGS = _struct(
    ("run_id", _LONG), ("station_id", _LONG), ("captured_at", _TS), ("row_no", _INT),
    ("cells", T.ArrayType(_STR)),
)

FORECASTS = _struct(
    ("run_id", _LONG), ("station_id", _LONG), ("captured_at", _TS),
    *[(f, _STR) for f in FORECAST_FIELDS],
)

STATION_PAGES = _struct(
    ("run_id", _LONG), ("station_id", _LONG), ("captured_at", _TS), ("url", _STR), ("html", _STR),
)

ALERTS = _struct(
    ("id", _LONG), ("station_id", _LONG), ("level", _STR), ("occurred_at", _TS),
    ("precip_1h", _SUM), ("precip_4h", _SUM), ("precip_24h", _SUM),
    ("humidity", _M), ("temp", _M), ("method", _STR), ("confidence", T.DecimalType(3, 2)),
    ("notes", _STR),
)

SETTINGS = _struct(
    ("key", _STR), ("value", _STR), ("description", _STR), ("created_at", _TS), ("updated_at", _TS),
)

SETTING_CHANGES = _struct(
    ("change_id", _LONG), ("key", _STR), ("value", _STR), ("changed_at", _TS), ("source", _STR),
)

TABLES: dict[str, T.StructType] = {
    "stations": STATIONS,
    "observations": OBSERVATIONS,
    "raw_readings": RAW_READINGS,
    "forecasts": FORECASTS,
    "station_pages": STATION_PAGES,
    "alerts": ALERTS,
    "settings": SETTINGS,
    "setting_changes": SETTING_CHANGES,
}

# Rows produced by the ingest jobs, one per new station-hour.
INGESTED = _struct(
    ("station_id", _LONG), ("observed_at", _TS), *[(m, _M) for m in MEASURES],
    ("run_id", _LONG), ("captured_at", _TS),
)
