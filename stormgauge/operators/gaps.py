"""Hourly rain series without gaps: hours that a station missed are estimated from its neighbours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormgauge.functions import times
from stormgauge.operators.dedupe import first_per_key
from stormgauge.operators.network import EARTH_KM, distance_km, globe_cells
from stormgauge.session import stored_step

STATION = "station_id"
#: How many neighbours an estimate rests on.
NEIGHBOURS = 4
#: How many of the stations closest to its own a gap asks first.  Some of them may have missed the hour too.
ASKED_FIRST = 4 * NEIGHBOURS


def hourly_rain(places: DataFrame, obs: DataFrame, hours_behind: int = 3) -> DataFrame:
    """``station_id, hour, rain`` for every hour from a station's first to its last.

    ``rain`` is that of the hour's row of smallest id with a valid one, else NULL.  Rows observed less than
    ``hours_behind`` before their capture in UTC carry a wrong date and don't count, nor do unknown stations.
    """
    right = F.col("observed_at") <= F.col("captured_at") - F.make_dt_interval(hours=F.lit(hours_behind))
    valid = F.when(F.col("precip") >= 0, F.struct("id", F.col("precip").cast("double").alias("rain")))
    read = stored_step(obs.filter(right).groupBy(STATION, times.trunc_hour(F.col("observed_at")).alias("hour")).agg(
        F.min(valid)["rain"].alias("rain")), "hourly_rain")
    spans = read.groupBy(STATION).agg(F.min("hour").alias("first"), F.max("hour").alias("last")).join(
        places.select(STATION), STATION)
    every = F.explode(F.sequence("first", "last", F.make_dt_interval(hours=F.lit(1)))).alias("hour")
    return spans.select(STATION, every).join(read, [STATION, "hour"], "left").select(STATION, "hour", "rain")


def _around(points: DataFrame, held: DataFrame, edge: float, on: Sequence[str] = ()) -> DataFrame:
    """``points`` paired with what is ``held`` in the cubes around them (``near_id, _lat, _lon``), and the distance."""
    axes = ["x", "y", "z"]
    seeking = points.select("*", *[c.alias(a) for a, c in zip(axes, globe_cells(edge))])
    for axis in axes:
        steps = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)]))
        seeking = seeking.withColumn("_step", steps).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    there = held.select("*", *[c.alias(a) for a, c in zip(axes, globe_cells(edge, "_lat", "_lon"))])
    km = distance_km(*map(F.col, ("latitude", "longitude", "_lat", "_lon")))
    return seeking.join(there, [*on, *axes]).withColumn("km", km).drop(*axes, "latitude", "longitude", "_lat", "_lon")


def _reach(edge: float) -> Column:
    """Whether the farthest find is sure: the cubes measure the straight line through the globe."""
    return 2 * F.sin(F.col("_far") / (2 * EARTH_KM)) <= edge


def closest_stations(places: DataFrame, few: int = ASKED_FIRST, first_km: float = 4.0) -> DataFrame:
    """``station_id, near``: the ``few`` other stations nearest to each, as an array of ``km, near_id``.

    Whatever lies within a cube's side of a station is in its own cube or one of the 26 around it.  Stations
    that find too few go on to cubes four times as large, so the pairs don't grow with the network's density.
    Of many stations at one place, those of smallest id stand for all.
    """
    first = Window.partitionBy("latitude", "longitude").orderBy(STATION)
    others = stored_step(places.withColumn("_place", F.row_number().over(first)).filter(F.col("_place") <= few + 1).select(
        F.col(STATION).alias("near_id"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")), "places")
    left, found, edge = places, None, first_km / EARTH_KM
    order = Window.partitionBy(STATION).orderBy("km", "near_id")
    while True:
        whole = edge >= 2
        pairs = _around(left, others, edge).filter(F.col(STATION) != F.col("near_id"))
        best = pairs.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= few).groupBy(STATION).agg(
            F.collect_list(F.struct("km", "near_id")).alias("near"), F.max("km").alias("_far"))
        if not whole:
            best = best.filter((F.size("near") == few) & _reach(edge))
        best = stored_step(best.drop("_far"), "closest_stations")
        found = best if found is None else found.unionByName(best)
        left = left.join(best, STATION, "left_anti")
        if whole or left.isEmpty():
            return found
        edge = min(4 * edge, 2.0)


def _estimates(pairs: DataFrame) -> DataFrame:
    """What the nearest few of the stations paired with each gap say."""
    order = Window.partitionBy(STATION, "hour").orderBy("km", "near_id")
    few = pairs.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= NEIGHBOURS)
    weight = F.try_divide(F.lit(1.0), F.col("km") * F.col("km"))  # NULL at the same place
    return few.groupBy(STATION, "hour").agg(
        F.coalesce(F.avg(F.when(F.col("km") == 0, F.col("rain"))), F.sum(F.col("rain") * weight) / F.sum(weight)).alias("estimate"),
        F.min("km").alias("nearest_km"), F.max("km").alias("_far"), (F.count("*") >= F.max("needed")).alias("_enough"))


def from_neighbours(gaps: DataFrame, measured: DataFrame, places: DataFrame, first_km: float = 4.0) -> DataFrame:
    """``station_id, hour, estimate, nearest_km`` for each of ``gaps`` in whose hour any station measured.

    Each gap first asks the stations closest to its own, which are the same in every hour.  Where too few of
    them measured, gaps and measurements of the hour are dealt into cubes, as in :func:`closest_stations`.  So
    a gap meets the stations around it, not the whole network, and an hour with few measurements asks for no
    more than it has.
    """
    there = measured.groupBy("hour").agg(F.least(F.count("*"), F.lit(NEIGHBOURS)).alias("needed"))
    placed = places.filter("latitude is not null and longitude is not null")
    gaps = gaps.join(there, "hour")
    held = measured.select("hour", F.col(STATION).alias("near_id"), "rain")
    asked = gaps.join(closest_stations(placed), STATION).select(STATION, "hour", "needed", F.inline("near"))
    found = stored_step(_estimates(asked.join(held, ["near_id", "hour"])).filter("_enough").drop("_far", "_enough"), "rain_estimates")
    left = stored_step(gaps.join(found, [STATION, "hour"], "left_anti").join(placed, STATION), "rain_gaps")
    if left.isEmpty():
        return found
    heard = placed.select(F.col(STATION).alias("near_id"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    held = stored_step(held.join(left.select("hour").distinct(), "hour", "left_semi").join(heard, "near_id"), "rain_measured")
    edge = first_km / EARTH_KM
    while True:
        whole = edge >= 2
        best = _estimates(_around(left, held, edge, ["hour"]))
        if not whole:
            best = best.filter(F.col("_enough") & _reach(edge))
        best = stored_step(best.drop("_far", "_enough"), "rain_estimates")
        found = found.unionByName(best)
        left = left.join(best, [STATION, "hour"], "left_anti")
        if whole or left.isEmpty():
            return found
        edge = min(4 * edge, 2.0)


def fill_rain_gaps(stations: DataFrame, obs: DataFrame) -> DataFrame:
    """``station_id, hour, precip, source, nearest_km``: each station's rain in every hour of its history.

    ``source`` is ``measured``; ``estimated``, the mean of the :data:`NEIGHBOURS` nearest stations that
    measured that hour, weighted by the inverse square of their distance (those at the same place alone, if
    any); or ``missing``, if none did.  Estimates don't feed other estimates.
    """
    places = first_per_key(stations.select(STATION, "latitude", "longitude"), [STATION], ["latitude"])
    series = stored_step(hourly_rain(places, obs), "rain_series")
    near = from_neighbours(series.filter("rain is null").select(STATION, "hour"), series.filter("rain is not null"), places)
    source = F.when(F.col("rain").isNotNull(), "measured").when(F.col("estimate").isNotNull(), "estimated").otherwise("missing")
    return series.join(near, [STATION, "hour"], "left").select(
        STATION, "hour", F.coalesce("rain", "estimate").alias("precip"), source.alias("source"), "nearest_km")
