"""Exact k nearest neighbours on the sphere without comparing all pairs.

Points at equal coordinates are first collapsed into *sites*: the ids of a
site are each other's neighbours at distance 0, so a site holding a third of
all points costs one aggregate, not a quadratic join.

Sites are then indexed in a hierarchy of latitude/longitude grids (cell side
45 degrees halved at every level). Each site searches at its own level: the
finest one whose cell still holds more than k sites, so a site in a dense
city searches small cells and a remote site large ones, and the number of
candidates stays near k times a small factor whatever the density. A site
compares only with the sites in the 3 x 3 block of cells around it; its
answer is final once its k-th distance is smaller than the shortest distance
to any point outside the block. Unsettled sites search again two levels
coarser (a block four times as wide), and at the top level with growing
blocks until the block covers the sphere.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.geo import EARTH_RADIUS_KM, haversine_km
from recordflow.session import cut_lineage

_DEG = math.pi / 180.0
TOP_CELL_DEG = 45.0
LEVELS = 21
# Blocks near a pole take whole grid rows when a row has at most this many cells.
WHOLE_ROW_MAX_CELLS = 256


def _sites(points: DataFrame, k: int) -> DataFrame:
    """One row per distinct (lat, lng): the number of ids and the k+1
    smallest ids, found with a per-task top-(k+1) before the shuffle."""
    w = Window.partitionBy("lat", "lng").orderBy("id")
    small = points.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k + 1)
    ids = small.groupBy("lat", "lng").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    counts = points.groupBy("lat", "lng").agg(F.count(F.lit(1)).alias("n_ids"))
    return ids.join(counts, ["lat", "lng"])


def _size(level) -> F.Column:
    return F.lit(TOP_CELL_DEG) / F.pow(F.lit(2.0), level)


def _rows(level) -> F.Column:
    return (F.pow(F.lit(2.0), level) * 4).cast("int")


def _cols(level) -> F.Column:
    return (F.pow(F.lit(2.0), level) * 8).cast("int")


def _cell(level, lat="lat", lng="lng"):
    """Row and column of the cell holding (lat, lng) at ``level``."""
    c = _size(level)
    i = F.least(F.floor((F.col(lat) + 90.0) / c), _rows(level).cast("long") - 1).cast("int")
    j = F.pmod(F.floor((F.col(lng) + 180.0) / c), _cols(level).cast("long")).cast("int")
    return i, j


def _whole_rows(level, r) -> F.Column:
    """Whether the block touches a pole row and may take whole rows."""
    i, rows = F.col("i"), _rows(level)
    return ((i - r <= 0) | (i + r + 1 >= rows)) & (_cols(level) <= WHOLE_ROW_MAX_CELLS)


def _outside_bound_km(level, r) -> F.Column:
    """Shortest distance from a site to any point outside its block of
    (2r+1) x (2r+1) cells at ``level``, in km (infinite where the block
    covers that way; a block taking whole rows has no longitude bound)."""
    lat, i, j = F.col("lat"), F.col("i"), F.col("j")
    c, rows, cols = _size(level), _rows(level), _cols(level)
    inf = F.lit(float("inf"))
    lat_lo = F.lit(-90.0) + (i - r) * c
    lat_hi = F.lit(-90.0) + (i + r + 1) * c
    south = F.when(i - r <= 0, inf).otherwise((lat - lat_lo) * _DEG)
    north = F.when(i + r + 1 >= rows, inf).otherwise((lat_hi - lat) * _DEG)
    lng_lo = F.lit(-180.0) + (j - r) * c
    lng_hi = F.lit(-180.0) + (j + r + 1) * c
    delta = F.least(F.col("lng") - lng_lo, lng_hi - F.col("lng")) * _DEG
    phi = F.abs(lat) * _DEG
    across = (
        F.when((F.lit(2) * r + 1 >= cols) | _whole_rows(level, r), inf)
        .when(delta >= math.pi / 2, F.lit(math.pi / 2) - phi)
        .otherwise(F.asin(F.sin(delta) * F.cos(phi)))
    )
    return F.least(south, north, across) * F.lit(EARTH_RADIUS_KM)


def nearest_neighbours(points: DataFrame, k: int = 3, max_rounds: int = 40) -> DataFrame:
    """For every ``(id, lat, lng)`` (degrees) the ``k`` nearest other ids by
    great-circle distance, ties to the smaller id; fewer when fewer exist.

    Returns ``(id, rank, neighbor_id, distance_km)``.
    """
    sites = cut_lineage(_sites(points, k).withColumn("sid", F.monotonically_increasing_id()))
    levels = F.sequence(F.lit(0), F.lit(LEVELS - 1))
    by_level = sites.select("sid", "lat", "lng", "ids", F.explode(levels).alias("level"))
    ci, cj = _cell(F.col("level"))
    # Every site at every level: (level, cell) -> site. Linear in the sites.
    index = cut_lineage(by_level.select("sid", "lat", "lng", "ids", "level", ci.alias("i"), cj.alias("j")))
    occupancy = index.groupBy("level", "i", "j").agg(F.count(F.lit(1)).alias("n"))
    start = (
        index.join(occupancy, ["level", "i", "j"])
        .filter(F.col("n") > k)
        .groupBy("sid")
        .agg(F.max("level").alias("level"))
    )
    cells = index.select(
        "level",
        F.col("i").alias("ci"),
        F.col("j").alias("cj"),
        F.col("sid").alias("t_sid"),
        F.col("lat").alias("t_lat"),
        F.col("lng").alias("t_lng"),
        F.slice("ids", 1, k).alias("t_ids"),
    )
    # Only sites with at most k ids need neighbours from other sites.
    pending = (
        sites.filter(F.col("n_ids") <= k)
        .join(start, "sid", "left")
        .select("sid", "lat", "lng", F.coalesce("level", F.lit(0)).alias("level"), F.lit(1).alias("r"))
    )
    settled = []
    for _ in range(max_rounds):
        pending = cut_lineage(pending)
        if pending.limit(1).count() == 0:
            break
        pi, pj = _cell(F.col("level"))
        at = pending.withColumn("i", pi).withColumn("j", pj)
        r, level, rows, cols = F.col("r"), F.col("level"), _rows(F.col("level")), _cols(F.col("level"))
        whole = _whole_rows(level, r) | (F.lit(2) * r + 1 >= cols)
        dj = F.when(whole, F.sequence(F.lit(0), cols - 1)).otherwise(F.sequence(-r, r))
        blocks = (
            at.withColumn("di", F.explode(F.sequence(-F.least(r, rows), F.least(r, rows))))
            .withColumn("ci", F.col("i") + F.col("di"))
            .filter((F.col("ci") >= 0) & (F.col("ci") < rows))
            .withColumn("whole", whole)
            .withColumn("dj", F.explode(dj))
            .withColumn("cj", F.when(F.col("whole"), F.col("dj")).otherwise(F.pmod(F.col("j") + F.col("dj"), cols)))
            .select("sid", "lat", "lng", "level", "r", "i", "j", "ci", "cj")
            .distinct()
        )
        cand = (
            blocks.join(cells, ["level", "ci", "cj"])
            .filter(F.col("t_sid") != F.col("sid"))
            .withColumn("d", haversine_km("lat", "lng", "t_lat", "t_lng"))
            .select("sid", "d", F.explode("t_ids").alias("nid"))
        )
        w = Window.partitionBy("sid").orderBy("d", "nid")
        top = cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
        per_site = top.groupBy("sid").agg(
            F.array_sort(F.collect_list(F.struct("d", "nid"))).alias("near"),
            F.max("d").alias("dk"),
            F.count(F.lit(1)).alias("m"),
        )
        covers_all = (F.lit(2) * r + 1 >= rows) & (F.lit(2) * r + 1 >= cols)
        ok = covers_all | ((F.coalesce(F.col("m"), F.lit(0)) >= k) & (F.col("dk") < _outside_bound_km(level, r)))
        judged = cut_lineage(at.join(per_site, "sid", "left").withColumn("ok", ok))
        empty = F.array().cast("array<struct<d:double,nid:bigint>>")
        settled.append(judged.filter("ok").select("sid", F.coalesce("near", empty).alias("near")))
        # Unsettled: two levels coarser, or a wider block at the top level.
        pending = judged.filter(~F.col("ok")).select(
            "sid",
            "lat",
            "lng",
            F.greatest(F.col("level") - 2, F.lit(0)).alias("level"),
            F.when(F.col("level") >= 2, F.lit(1)).when(F.col("level") == 1, F.lit(2)).otherwise(F.col("r") * 4).alias("r"),
        )
    else:
        raise RuntimeError("nearest neighbour search did not settle")
    empty = F.array().cast("array<struct<d:double,nid:bigint>>")
    found = points.sparkSession.createDataFrame([], "sid bigint, near array<struct<d:double,nid:bigint>>")
    for part in settled:
        found = found.unionByName(part)
    per_point = points.join(sites.select("lat", "lng", "sid", "ids"), ["lat", "lng"]).join(found, "sid", "left")
    colocated = F.transform(F.filter("ids", lambda x: x != F.col("id")), lambda x: F.struct(F.lit(0.0).alias("d"), x.alias("nid")))
    merged = F.slice(F.array_sort(F.concat(colocated, F.coalesce("near", empty))), 1, k)
    return per_point.select("id", F.posexplode(merged).alias("p", "n")).select(
        "id",
        (F.col("p") + 1).cast("int").alias("rank"),
        F.col("n.nid").alias("neighbor_id"),
        F.col("n.d").alias("distance_km"),
    )
