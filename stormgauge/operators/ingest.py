"""Collection: from raw reading rows (or stored pages) to new observation rows.

The steps, each a native projection or filter except the forecast join and the final insert:

1. :func:`clean_reading_rows` - fold each cell to ASCII and trim it; keep rows with at least five
   cells whose first five are non-empty.
2. :func:`resolve_observation_time` - the UTC hour label on the capture's UTC date, minus 3 hours.
3. :func:`attach_forecast` - the run's forecast (exact repeats count once) joined on
   ``(station_id, run_id)``; runs missing either side yield nothing.
4. :func:`coerce_measures` - nine texts to ``decimal(5,2)``; any failure drops the row.
5. :func:`new_observations` - the first usable row per ``(station_id, observed_at)`` in
   ``(run_id, row_no)`` order, minus keys already stored.

:func:`rejected_readings` gives every raw row that fails, with the first reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormgauge.functions import times
from stormgauge.functions.numbers import parse_measure
from stormgauge.functions.text import fold_cell
from stormgauge.operators.dedupe import OBS_KEY, first_per_key, insert_if_absent
from stormgauge.schemas import FORECAST_FIELDS, MEASURES

READING_MEASURES = ["precip", "humidity", "temp", "feels_like"]
UTC_OFFSET_HOURS = -3
HOUR_LABEL = r"^[+-]?[0-9]+$"


def computed_once(df: DataFrame, columns: dict[str, Column], filtered: bool = True) -> DataFrame:
    """``df`` with added ``columns`` that later filters and projections share.  The optimizer would write
    an expression into each filter that uses it, but it leaves a generator's output alone.  Generators
    aren't compiled, so rows that no later step filters get plain columns."""
    if not filtered:
        return df.withColumns(columns)
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def folded_cells(cells: Column) -> Column:
    return F.transform(cells, fold_cell)


def with_lead_cells(df: DataFrame, filtered: bool = True) -> DataFrame:
    """``df`` with the first five cells folded one by one (``_c0`` to ``_c4``); see :func:`computed_once`."""
    return computed_once(df, {f"_c{i}": fold_cell(F.get(F.col("cells"), i)) for i in range(5)}, filtered)


def _shape_ok() -> Column:
    ok = F.col("cells").isNotNull() & (F.size("cells") >= 5)
    for i in range(5):
        ok = ok & (F.col(f"_c{i}") != F.lit(""))
    return ok


def _lead_drop(df: DataFrame) -> DataFrame:
    return df.drop(*[f"_c{i}" for i in range(5)])


def clean_reading_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with folded cells, kept when they have five non-empty leading cells; NULL cell
    arrays are dropped.  Repeated raw rows stay repeated.  Folding keeps the number of cells."""
    folded = computed_once(raw, {"_folded": folded_cells(F.col("cells"))})
    whole = (F.size("_folded") >= 5) & ~F.exists(F.slice("_folded", 1, 5), lambda c: c == "")
    return folded.filter(whole).withColumn("cells", F.col("_folded")).drop("_folded")


def hour_label(label: Column) -> Column:
    """The hour 0-23 of a label made of an optional sign and ASCII digits, else NULL."""
    h = F.when(label.rlike(HOUR_LABEL), F.regexp_replace(label, r"^\+", "").try_cast("int"))
    return F.when((h >= 0) & (h <= 23), h)


def observation_time(captured_at: Column, hour: Column, offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    """Midnight of the capture's (UTC) date plus the hour label, shifted to local station time."""
    return (times.trunc_day(captured_at) + F.make_dt_interval(hours=hour)
            + F.make_dt_interval(hours=F.lit(offset_hours)))


def resolve_observation_time(cleaned: DataFrame, offset_hours: int = UTC_OFFSET_HOURS,
                             label: str | None = None) -> DataFrame:
    """Add ``observed_at`` from the hour label in cell 0 (or the column ``label``); rows whose label
    is not an hour are dropped."""
    h = hour_label(F.col(label) if label else F.get(F.col("cells"), 0))
    return (cleaned.withColumn("_h", h).filter(F.col("_h").isNotNull())
            .withColumn("observed_at", observation_time(F.col("captured_at"), F.col("_h"), offset_hours))
            .drop("_h"))


def dated_rows(raw: DataFrame, offset_hours: int = UTC_OFFSET_HOURS) -> DataFrame:
    """Raw rows passing the cleaning rules with their ``observed_at``; the hour label is folded on
    its own, so the rest of the row is never folded."""
    shaped = with_lead_cells(raw).filter(_shape_ok())
    return _lead_drop(resolve_observation_time(shaped, offset_hours, label="_c0"))


def distinct_forecasts(forecasts: DataFrame) -> DataFrame:
    """One forecast per run: exact repeats collapse (map-side, as a partial aggregate)."""
    return first_per_key(forecasts, ["station_id", "run_id"], order=("captured_at",))


def attach_forecast(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Inner match on ``(station_id, run_id)``: every reading row gets its run's five forecast
    texts unchanged."""
    f = distinct_forecasts(forecasts).select("station_id", "run_id", *FORECAST_FIELDS)
    return readings.join(f, ["station_id", "run_id"], "inner")


def parsed_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per run with its five forecast values parsed (``_fc_<name>``) and ``_fc_ok``.  Parsed
    once per run on the small forecast side, not once per reading row."""
    f = distinct_forecasts(forecasts)
    vals = {n: parse_measure(F.col(n)) for n in FORECAST_FIELDS}
    ok = F.lit(True)
    for v in vals.values():
        ok = ok & v.isNotNull()
    return f.select("station_id", "run_id", *FORECAST_FIELDS, *[v.alias(f"_fc_{n}") for n, v in vals.items()],
                    ok.alias("_fc_ok"))


def measure_values(reading_texts: list[Column], forecast_prefix: str = "_fc_") -> dict[str, Column]:
    """The nine parsed measures: the four folded reading cells 1-4 (already trimmed) and the five
    forecast values parsed by :func:`parsed_forecasts`."""
    vals = {m: parse_measure(t, trimmed=True) for m, t in zip(READING_MEASURES, reading_texts)}
    for name in FORECAST_FIELDS:
        vals[name] = F.col(f"{forecast_prefix}{name}")
    return vals


def _all_parsed(vals: dict[str, Column]) -> Column:
    ok = F.lit(True)
    for v in vals.values():
        ok = ok & v.isNotNull()
    return ok


def coerce_measures(joined: DataFrame, texts: list[str] | None = None, lenient: bool = False) -> DataFrame:
    """Parse the nine measure texts; a row with any unparsable or overflowing value is dropped, or
    with ``lenient`` kept with NULL for that value.  ``texts`` names the columns holding the folded
    reading cells 1-4 (default: from ``cells``)."""
    reading = [F.col(t) for t in texts] if texts else [F.get(F.col("cells"), i) for i in range(1, 5)]
    if "_fc_ok" not in joined.columns:
        joined = joined.select("*", *[parse_measure(F.col(n)).alias(f"_fc_{n}") for n in FORECAST_FIELDS])
    vals = measure_values(reading)
    parsed = computed_once(joined.drop(*READING_MEASURES, *FORECAST_FIELDS), {m: vals[m] for m in MEASURES}).select(
        "run_id", "row_no", "station_id", "captured_at", "observed_at", *MEASURES)
    return parsed if lenient else parsed.filter(_all_parsed({m: F.col(m) for m in MEASURES}))


def usable_rows(raw: DataFrame, forecasts: DataFrame, offset_hours: int = UTC_OFFSET_HOURS) -> DataFrame:
    """Raw rows that become observations: cleaned, dated, forecast attached and parsed.  Only the
    five leading cells are folded here; the rest of the row plays no part, and a run whose
    forecast does not parse is dropped before the join."""
    shaped = with_lead_cells(raw).filter(_shape_ok())
    dated = resolve_observation_time(shaped, offset_hours, label="_c0")
    f = parsed_forecasts(forecasts).filter(F.col("_fc_ok"))
    return coerce_measures(dated.join(f, ["station_id", "run_id"], "inner"),
                           texts=[f"_c{i}" for i in range(1, 5)])


def new_observations(usable: DataFrame, stored: DataFrame) -> DataFrame:
    """The first usable row per station-hour (order ``run_id, row_no``) whose key is not stored."""
    cols = ["station_id", "observed_at", *MEASURES, "run_id", "row_no", "captured_at"]
    inserted = insert_if_absent(stored.select(*OBS_KEY), usable.select(*cols), OBS_KEY,
                                order=("run_id", "row_no"))
    return inserted.select("station_id", "observed_at", *MEASURES, "run_id", "captured_at")


def rejected_readings(raw: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Every raw row that cannot become an observation, with the first failing check:
    ``null_cells``, ``short_row``, ``empty_cell``, ``bad_hour``, ``no_forecast``, ``bad_number``."""
    f = parsed_forecasts(forecasts).withColumn("_has_fc", F.lit(True))
    return reject_reasons(raw.join(f, ["station_id", "run_id"], "left"))


def evaluate_rows(raw: DataFrame, forecasts: DataFrame, offset_hours: int = UTC_OFFSET_HOURS) -> DataFrame:
    """Every raw row with its first failing check (``reason``, NULL when usable), its
    ``observed_at`` and its nine parsed measures: the rejects and the usable rows of one batch come
    from a single evaluation.  A job stores it first and then splits it; to filter it unstored would fold
    the cells again."""
    f = parsed_forecasts(forecasts).withColumn("_has_fc", F.lit(True))
    return _evaluate(raw.join(f, ["station_id", "run_id"], "left"), offset_hours)


def evaluate_page_rows(parsed_pages: DataFrame, offset_hours: int = UTC_OFFSET_HOURS) -> DataFrame:
    """:func:`evaluate_rows` for the reading rows of parsed pages with a forecast, each row carrying
    its page's forecast (no join)."""
    rows = page_readings(parsed_pages)
    rows = rows.select("*", *[parse_measure(F.col(n)).alias(f"_fc_{n}") for n in FORECAST_FIELDS],
                       F.lit(True).alias("_has_fc"))
    return _evaluate(rows, offset_hours)


def _evaluate(rows: DataFrame, offset_hours: int) -> DataFrame:
    return _checked(rows, filtered=False).select(
        "run_id", "row_no", "station_id", "captured_at",
        observation_time(F.col("captured_at"), F.col("_hour"), offset_hours).alias("observed_at"),
        *[F.col(f"_v_{m}").alias(m) for m in MEASURES], "reason")


def _checked(rows: DataFrame, filtered: bool = True) -> DataFrame:
    """Rows get their lead cells, hour (``_hour``), measures (``_v_<name>``) and ``reason``.  Values
    are parsed once, although both the checks and the results need them."""
    vals = measure_values([F.col(f"_c{i}") for i in range(1, 5)])
    parsed = computed_once(with_lead_cells(rows, filtered), {
        "_hour": hour_label(F.col("_c0")), **{f"_v_{m}": vals[m] for m in MEASURES}}, filtered)
    return parsed.withColumn("reason", _reason())


def _reason() -> Column:
    shape = F.col("cells").isNotNull() & (F.size("cells") >= 5)
    empty = F.lit(False)
    for i in range(5):
        empty = empty | (F.col(f"_c{i}") == F.lit(""))
    return (F.when(F.col("cells").isNull(), "null_cells")
            .when(~shape, "short_row")
            .when(empty, "empty_cell")
            .when(F.col("_hour").isNull(), "bad_hour")
            .when(F.col("_has_fc").isNull(), "no_forecast")
            .when(~_all_parsed({m: F.col(f"_v_{m}") for m in MEASURES}), "bad_number"))


def reject_reasons(rows: DataFrame) -> DataFrame:
    """First failing check of rows carrying ``cells``, the five forecast texts and ``_has_fc``."""
    return (_checked(rows).select("run_id", "row_no", "station_id", "reason")
            .filter(F.col("reason").isNotNull()))


def page_readings(parsed_pages: DataFrame) -> DataFrame:
    """Reading rows of parsed pages with the page's own forecast alongside (no join needed);
    pages without a forecast yield nothing."""
    with_fc = parsed_pages.filter(F.col("forecast").isNotNull())
    rows = with_fc.select("run_id", "station_id", "captured_at", "forecast",
                          F.posexplode("rows").alias("row_no", "cells"))
    return rows.select("run_id", F.col("row_no").cast("int").alias("row_no"), "station_id", "captured_at",
                       "cells", *[F.col(f"forecast.{c}").alias(c) for c in FORECAST_FIELDS])


def page_rejects(parsed_pages: DataFrame) -> DataFrame:
    """Pages that cannot be ingested: no data table rows, or no forecast."""
    reason = (F.when(F.size("rows") == 0, "no_data_table")
              .when(F.col("forecast").isNull(), "no_forecast"))
    return parsed_pages.select("run_id", "station_id", "captured_at", reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())


def usable_page_rows(parsed_pages: DataFrame, offset_hours: int = UTC_OFFSET_HOURS) -> DataFrame:
    """Page reading rows cleaned, dated and parsed with the page's forecast."""
    shaped = with_lead_cells(page_readings(parsed_pages)).filter(_shape_ok())
    dated = resolve_observation_time(shaped, offset_hours, label="_c0")
    return coerce_measures(dated, texts=[f"_c{i}" for i in range(1, 5)])


def rejected_page_rows(parsed_pages: DataFrame) -> DataFrame:
    """Reading rows of pages with a forecast that fail a check, with the first failing one."""
    rows = page_readings(parsed_pages)
    rows = rows.select("*", *[parse_measure(F.col(n)).alias(f"_fc_{n}") for n in FORECAST_FIELDS])
    return reject_reasons(rows.withColumn("_has_fc", F.lit(True)))


def in_span_of(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The stored ``keys`` between the first and last ``observed_at`` of ``rows``: no others can match,
    and the two bounds let the scan of a long history skip most of its files."""
    first, last = rows.agg(F.min("observed_at"), F.max("observed_at")).first()
    return keys.filter(F.col("observed_at").between(F.lit(first), F.lit(last)))


REASONS = ["null_cells", "short_row", "empty_cell", "bad_hour", "no_forecast", "bad_number"]


def run_quality(evaluated: DataFrame, stored: DataFrame) -> DataFrame:
    """Per collection run and station, from rows as :func:`evaluate_rows` gives them: when it was captured,
    the rows read, those rejected by each reason, the station-hours that it was first to bring, beside
    those already ``stored``, and its other usable rows.  The last eight columns add up to the rows read.

    Of the rows of one station-hour just one adds it, so it's enough to know the first run that has it;
    rows needn't be marked.
    """
    usable = evaluated.filter(F.col("reason").isNull())
    first = usable.groupBy(*OBS_KEY).agg(F.min("run_id").alias("run_id"))
    new = (first.join(in_span_of(first, stored).select(*OBS_KEY), list(OBS_KEY), "left_anti")
           .groupBy("run_id", "station_id").agg(F.count("*").alias("hours_inserted")))
    runs = evaluated.groupBy("run_id", "station_id").agg(
        F.min("captured_at").alias("captured_at"), F.count("*").alias("rows_read"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS], F.count_if(F.col("reason").isNull()).alias("_usable"))
    added = F.coalesce("hours_inserted", F.lit(0))
    return runs.join(new, ["run_id", "station_id"], "left").select(
        "run_id", "station_id", "captured_at", "rows_read", *REASONS, added.alias("hours_inserted"), (F.col("_usable") - added).alias("rows_known"))
