"""Geographic jobs over current customers with valid coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.jobs.profiles import geo_points, latest_users
from recordflow.jobs.sqlparts import LATEST_USERS, geo_valid
from recordflow.operators.kmeans import kmeans


def geo_segments(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Eight k-means segments of customer coordinates (plain degrees)."""
    pts = geo_points(latest_users(spark, root, "address")).select("id", F.col("lat").alias("x"), F.col("lng").alias("y"))
    assigned, _ = kmeans(pts, k)
    return assigned.groupBy("segment").agg(
        F.avg("x").alias("lat"), F.avg("y").alias("lng"), F.count(F.lit(1)).alias("n_users")
    )


def nearest_customers(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The three nearest other customers of every customer with coordinates,
    by great-circle distance (ties to the smaller id)."""
    from recordflow.operators.neighbours import nearest_neighbours

    return nearest_neighbours(geo_points(latest_users(spark, root, "address")), k)


# Brute force over all pairs, for checking small tables only.
NEAREST_CUSTOMERS_SQL = f"""
WITH {LATEST_USERS},
p AS (
  SELECT id, CAST(trim(address.geo.lat) AS DOUBLE) AS lat, CAST(trim(address.geo.lng) AS DOUBLE) AS lng
  FROM latest WHERE {geo_valid('address.geo')}),
d AS (
  SELECT a.id, b.id AS neighbor_id,
         2 * 6371.0088 * asin(sqrt(least(1.0,
           pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lng) - radians(a.lng)) / 2), 2)))) AS distance_km
  FROM p a JOIN p b ON a.id <> b.id)
SELECT id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance_km, neighbor_id) AS rank FROM d)
WHERE rank <= 3
"""
