"""Projects by where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371


def nearby_projects(projects: DataFrame, radius_km: float) -> DataFrame:
    """Pairs of projects of different boards at most ``radius_km`` apart that have no parent in common.

    Points lie on a sphere in a grid of cubes as wide as the radius, so whatever is in reach lies in the
    same or a neighbouring cube, at the poles and across the 180th meridian too; only these are compared.
    Projects without valid coordinates have no pairs.
    """
    lat, lon = F.radians("location_latitude"), F.radians("location_longitude")
    side = radius_km * 1.000001 + 1e-6  # a little more, for rounding
    cube = [F.floor(c * EARTH_KM / side) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    placed = projects.where("abs(location_latitude) <= 90 and abs(location_longitude) <= 180").select(
        "project_id", "board_number", "parent_id", lat.alias("lat"), lon.alias("lon"), *[c.alias(x) for c, x in zip(cube, "xyz", strict=True)])
    around = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    a = placed.select(*[F.col(c).alias(f"{c}_a") for c in ("project_id", "board_number", "parent_id", "lat", "lon")], "x", "y", "z")
    for axis in "xyz":
        a = a.withColumn("d", F.explode(around)).withColumn(axis, F.col(axis) + F.col("d")).drop("d")
    half = F.pow(F.sin((F.col("lat") - F.col("lat_a")) / 2), 2) + F.cos("lat") * F.cos("lat_a") * F.pow(F.sin((F.col("lon") - F.col("lon_a")) / 2), 2)
    pairs = a.join(placed, ["x", "y", "z"]).where(
        (F.col("project_id_a") < F.col("project_id")) & (F.col("board_number_a") != F.col("board_number"))
        & F.coalesce(F.col("parent_id_a") != F.col("parent_id"), F.lit(True)))
    return pairs.select(F.col("project_id_a").alias("project_a"), F.col("project_id").alias("project_b"), F.col("board_number_a").alias("board_a"),
                        F.col("board_number").alias("board_b"), (2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))).alias("distance_km")
                        ).where(F.col("distance_km") <= radius_km)
