"""The station network at one moment: who stands in for a silent station, and where it rains most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormgauge.functions.levels import level_of_rank, threshold_rank
from stormgauge.operators import series
from stormgauge.operators.alerting import window_decisions
from stormgauge.operators.dedupe import OBS_KEY, first_per_key
from stormgauge.operators.ingest import in_span_of
from stormgauge.session import stored_step

STATION = "station_id"
EARTH_KM = 6371.0


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def globe_cells(edge: float, latitude: str = "latitude", longitude: str = "longitude") -> list[Column]:
    """The cube with sides of ``edge`` earth radii that a point on the globe lies in."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(x / edge).cast("int") for x in place]


def nearest(points: DataFrame, others: DataFrame, first_km: float = 50.0) -> DataFrame:
    """For each of ``points`` the nearest of ``others`` (both ``station_id, latitude, longitude``, ids
    unique), as ``station_id, near_id, distance_km``; of several equally near, the smallest id.

    Both are dealt into cubes.  Whatever lies within a cube's side of a point is in its own cube or one of
    the 26 around it, so a find that near is the nearest.  Points without one go on to cubes four times as
    large, until these hold the whole globe.  So most points meet a few neighbours, and none all.
    """
    axes = ["x", "y", "z"]
    left = points.select(STATION, "latitude", "longitude")
    others = others.select(F.col(STATION).alias("near_id"), "latitude", "longitude")
    found, edge = None, first_km / EARTH_KM
    while True:
        around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
        seeking = left.select("*", *[c.alias(a) for a, c in zip(axes, globe_cells(edge))])
        for a in axes:
            seeking = seeking.withColumn("_step", F.explode(around)).withColumn(a, F.col(a) + F.col("_step")).drop("_step")
        held = others.select("near_id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
                             *[c.alias(a) for a, c in zip(axes, globe_cells(edge))])
        pairs = seeking.join(held, axes).select(STATION, F.struct(
            distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")).alias("distance_km"), "near_id").alias("near"))
        best = pairs.groupBy(STATION).agg(F.min("near").alias("near")).select(STATION, "near.near_id", "near.distance_km")
        # The straight line through the globe is what the cubes measure.
        whole = edge >= 2
        sure = best if whole else best.filter(2 * F.sin(F.col("distance_km") / (2 * EARTH_KM)) <= edge)
        sure = stored_step(sure, "nearest")
        found = sure if found is None else found.unionByName(sure)
        left = left.join(sure, STATION, "left_anti")
        if whole or left.isEmpty():
            return found
        edge = min(4 * edge, 2.0)


def silent_station_cover(stations: DataFrame, obs: DataFrame, as_of) -> DataFrame:
    """Each station without readings in the 24 hours up to ``as_of``, with the nearest one that has some,
    its distance, and the rain and risk level there.  All are NULL if no station reports."""
    current = window_decisions(obs, as_of).select(
        F.col(STATION).alias("near_id"), "precip_24h", level_of_rank(threshold_rank("precip_1h", "precip_4h", "precip_24h")).alias("level"))
    reporting = stored_step(stations.join(current, stations[STATION] == current["near_id"]).select(
        STATION, "latitude", "longitude", "precip_24h", "level"), "silent_station_cover")
    silent = stations.join(reporting, STATION, "left_anti").select(STATION, "latitude", "longitude")
    there = reporting.select(F.col(STATION).alias("cover_station_id"), "precip_24h", "level")
    near = nearest(silent, reporting).withColumnRenamed("near_id", "cover_station_id").join(there, "cover_station_id")
    return silent.select(STATION).join(near, STATION, "left").select(
        STATION, "cover_station_id", "distance_km", "precip_24h", "level")


def ranks(df: DataFrame, value: str, name: str) -> DataFrame:
    """``df`` with ``name``: 1 plus the number of rows with a larger ``value``; NULL where that is NULL.

    Distinct values are dealt out by range, so each task counts its own and adds the rows of the ranges
    before, of which there are as many as partitions.  No task sees all rows.
    """
    part, before = "_range", Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored_step(df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("_n"))
                         .repartitionByRange(F.desc(value)).withColumn(part, F.spark_partition_id()), "ranks")
    offsets = counts.groupBy(part).agg(F.sum("_n").alias("_n")).select(part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    larger = Window.partitionBy(part).orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.join(offsets, part).select(
        value, (1 + F.col("_before") + F.coalesce(F.sum("_n").over(larger), F.lit(0))).cast("int").alias(name))
    return df.join(ranked, value, "left")


def station_rain_ranking(stations: DataFrame, obs: DataFrame, as_of) -> DataFrame:
    """Every station with its rain of the last 24 hours and 7 days up to ``as_of`` and its place in both
    orders, wettest first.  A station-hour stored again adds no rain.  Silent stations have no rain, not
    none fallen, and no place."""
    week = series.lookback(obs, as_of, days=7)
    # An earlier copy of a station-hour of this week can have been stored at any time before.
    counted = series.lookback(first_per_key(in_span_of(week, obs), OBS_KEY), as_of, days=7)
    start, _ = series.window_bounds(as_of, hours=24)
    recent, rain = F.col("captured_at") >= start, series.rain0()
    totals = counted.groupBy(STATION).agg(
        F.sum(F.when(recent, rain)).cast(series.SUM_TYPE).alias("rain_24h"), F.sum(rain).cast(series.SUM_TYPE).alias("rain_7d"),
        F.count_if(recent).alias("readings_24h"))
    table = stations.select(STATION, "code", "name", "region").join(totals, STATION, "left").fillna(0, ["readings_24h"])
    table = ranks(ranks(stored_step(table, "station_rain_ranking"), "rain_24h", "rank_24h"), "rain_7d", "rank_7d")
    return table.select(STATION, "code", "name", "region", "rain_24h", "rank_24h", "rain_7d", "rank_7d", "readings_24h").orderBy(
        F.asc_nulls_last("rank_24h"), F.asc_nulls_last("rank_7d"), STATION)
