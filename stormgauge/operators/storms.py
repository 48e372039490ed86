"""Storms of the whole network: heavy rain that spreads from station to station and from hour to hour."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormgauge.functions import times
from stormgauge.operators.components import components
from stormgauge.operators.dedupe import OBS_KEY, counted_hours, first_per_key
from stormgauge.operators.network import EARTH_KM, distance_km, globe_cells
from stormgauge.session import stored_step

STATION = "station_id"
#: Rain of one hour, in mm, above which it's heavy.
HEAVY_MM = 10
#: Stations this near to each other see the same storm.
REACH_KM = 50.0
#: Tiles per reach: stations in one tile are always near each other.
TILES = 4


def heavy_hours(stations: DataFrame, obs: DataFrame, heavy_mm: float = HEAVY_MM) -> DataFrame:
    """``id, station_id, observed_at, precip, latitude, longitude`` of each counted station-hour with more
    than ``heavy_mm`` of rain.  Only hours of which some row is heavy are looked at a second time, to see
    whether that row is the one that counts."""
    narrow = obs.select("id", *OBS_KEY, "precip", "captured_at")
    heavy = F.col("precip") > heavy_mm
    counted = counted_hours(narrow.join(narrow.filter(heavy).select(*OBS_KEY), list(OBS_KEY), "left_semi")).filter(heavy)
    places = first_per_key(stations.select(STATION, "latitude", "longitude"), [STATION], ["latitude"])
    return counted.join(places, STATION).select("id", *OBS_KEY, "precip", "latitude", "longitude")


def _apart(a: str, b: str) -> Column:
    """Distance between the places in the struct columns ``a`` and ``b``."""
    return distance_km(*[F.col(f"{side}.{x}") for side in (a, b) for x in ("latitude", "longitude")])


def _near_tiles(tiles: DataFrame, reach_km: float, slack_km: float) -> DataFrame:
    """Pairs of tiles at most an hour apart that may hold stations within reach: ``a``, ``b`` (their first
    members) and ``sure``, whether those are within reach themselves."""
    axes = ["x", "y", "z"]
    # Straight through the globe is shorter than along it, so these cubes hold all that is near enough.
    edge = (reach_km + slack_km) / EARTH_KM
    cubes = tiles.select("first", "members", *[c.alias(a) for a, c in zip(axes, globe_cells(edge, "first.latitude", "first.longitude"))],
                         times.trunc_hour(F.col("first.observed_at")).alias("hour"))
    seeking = cubes.select(F.col("first").alias("a"), F.col("members").alias("_a"), *axes, "hour")
    for axis in axes:
        steps = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)]))
        seeking = seeking.withColumn("_step", steps).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    # Of two tiles the earlier one seeks, so it need not look back.
    later = F.explode(F.array("hour", F.col("hour") + F.make_dt_interval(hours=F.lit(1))))
    seeking = seeking.select("a", "_a", *axes, later.alias("hour"))
    order = lambda side: F.struct(f"{side}.observed_at", f"{side}.id")
    # Seeking rows are 54 times the tiles, which their stored size doesn't show: without the hint they can all
    # be collected for a broadcast.
    pairs = seeking.join(cubes.withColumnsRenamed({"first": "b", "members": "_b"}).hint("merge"), [*axes, "hour"]).filter(
        (order("a") < order("b")) & (F.col("b.observed_at") <= F.col("a.observed_at") + F.make_dt_interval(hours=F.lit(1))))
    pairs = pairs.withColumn("_km", _apart("a", "b")).withColumn("sure", F.col("_km") <= reach_km)
    lone = (F.col("_a") == 1) & (F.col("_b") == 1)
    return pairs.filter(F.col("sure") | (~lone & (F.col("_km") <= reach_km + slack_km))).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"), "sure")


def storm_members(hours: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """``hours`` (as :func:`heavy_hours` gives them, ids unique) with ``storm_id``, the smallest id among all
    that links lead to.  Two station-hours link if they are at most an hour and ``reach_km`` apart.

    A dense network has far too many links to list.  So each hour's stations are dealt into small tiles,
    whose members all link, and tiles are linked through their first members.  Only where these are too far
    apart, others might not be, and nothing else connects the two tiles, are their members compared.
    """
    side = reach_km / TILES
    slack = 2.01 * math.sqrt(3) * side  # from the first members of two tiles to any others
    tile = [c.alias(a) for a, c in zip("xyz", globe_cells(side / EARTH_KM, "latitude", "longitude"))]
    placed = hours.select("*", *tile)
    keys = ["x", "y", "z", "observed_at"]
    first = F.min(F.struct("id", "observed_at", "latitude", "longitude")).alias("first")
    tiles = stored_step(placed.groupBy(*keys).agg(first, F.count("*").alias("members")), "storm_tiles")
    members = stored_step(placed.join(tiles.select(*keys, F.col("first.id").alias("tile")).hint("merge"), keys).drop("x", "y", "z"), "storm_members")

    near = stored_step(_near_tiles(tiles, reach_km, slack), "storm_links")
    joined = components(near.filter("sure").select("a", "b"))
    group = tiles.select(F.col("first.id").alias("tile")).join(joined, F.col("tile") == F.col("node"), "left").select(
        "tile", F.coalesce("component", "tile").alias("group"))
    group = stored_step(group, "storm_groups")

    of = lambda end: group.select(F.col("tile").alias(end), F.col("group").alias(f"group_{end}")).hint("merge")
    open_pairs = near.filter("not sure").join(of("a"), "a").join(of("b"), "b").filter("group_a != group_b")
    place = lambda end: members.select(F.col("tile").alias(end), F.struct("latitude", "longitude").alias(f"at_{end}")).hint("merge")
    met = open_pairs.join(place("a"), "a").join(place("b"), "b").filter(_apart("at_a", "at_b") <= reach_km)
    merged = components(met.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")).distinct())
    storm = group.join(merged, F.col("group") == F.col("node"), "left").select(
        "tile", F.coalesce("component", "group").alias("storm_id"))
    return members.join(storm.hint("merge"), "tile").select(*hours.columns, "storm_id")


def regional_storms(stations: DataFrame, obs: DataFrame) -> DataFrame:
    """One row per storm: its first and last hour, how many stations and station-hours it hit, and their
    rain.  Every heavy station-hour is in exactly one storm."""
    return storm_members(heavy_hours(stations, obs)).groupBy("storm_id").agg(
        F.min("observed_at").alias("started_at"), F.max("observed_at").alias("ended_at"),
        F.count_distinct(STATION).alias("stations"), F.count("*").alias("station_hours"),
        F.sum("precip").cast("decimal(15,2)").alias("rain_total"), F.max("precip").alias("rain_max"))
