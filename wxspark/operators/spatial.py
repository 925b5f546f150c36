"""Spatial operators: exact k-nearest places and neighbourhood outliers.

Neither operator compares all places with all others.  Places are bucketed in
latitude/longitude grid cells and only nearby cells are joined (an equi-join on
the cell id), with exact great-circle distances computed for the candidates.

``nearest_places`` searches a multi-resolution grid: each round probes the 3x3
block of cells around every still-unresolved place, and a place is resolved
when its k-th candidate is closer than the nearest point outside the probed
block, which makes the answer exact.  Unresolved places move to cells twice as
wide, so sparse places are found in a few rounds while dense clusters stay on
fine cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxspark.functions.geo import EARTH_RADIUS_KM, haversine_km
from wxspark.functions.units import kelvin_to_celsius
from wxspark.operators.summary import complete_rows
from wxspark.session import checkpoint_frame

#: Number of grid columns at the finest level (a power of two, so every level
#: divides 360 degrees evenly); level t has 2**(FINEST_LEVEL - t) columns.
FINEST_LEVEL = 11


def _cells(df: DataFrame, cell: float, prefix: str = "") -> DataFrame:
    ncols = int(round(360.0 / cell))
    return df.withColumns({
        f"{prefix}ci": F.floor((F.col(f"{prefix}latitude") + F.lit(90.0)) / F.lit(cell)).cast("int"),
        f"{prefix}cj": F.pmod(F.floor((F.col(f"{prefix}longitude") + F.lit(180.0)) / F.lit(cell)), F.lit(ncols)).cast("int"),
    })


def _guaranteed_km(cell: float) -> Column:
    """Distance from a place to the nearest point outside its 3x3 block of cells."""
    lat, ci, cj = F.col("latitude"), F.col("ci"), F.col("cj")
    lo = (ci - 1) * F.lit(cell) - F.lit(90.0)
    hi = (ci + 2) * F.lit(cell) - F.lit(90.0)
    inf = F.lit(float("inf"))
    d_s = F.when(lo <= -90.0, inf).otherwise(F.radians(lat - lo))
    d_n = F.when(hi >= 90.0, inf).otherwise(F.radians(hi - lat))
    if 3 * cell >= 360.0:
        d_lon = inf
    else:
        lon0 = F.col("longitude") + F.lit(180.0)
        west = lon0 - (cj - 1) * F.lit(cell)
        east = (cj + 2) * F.lit(cell) - lon0
        dl = F.radians(F.least(F.least(west, east), F.lit(90.0)))
        d_lon = F.asin(F.cos(F.radians(lat)) * F.sin(dl))
    return F.lit(EARTH_RADIUS_KM) * F.least(d_s, d_n, d_lon)


def nearest_places(history: DataFrame, k: int = 5) -> DataFrame:
    """For each distinct place, its ``k`` nearest other places by great-circle distance.

    Ties order by ``nb_latitude`` then ``nb_longitude``; fewer than ``k`` rows
    when there are fewer other places.
    """
    places = checkpoint_frame(history.select("latitude", "longitude").distinct())
    unresolved = places
    found = []
    for level in range(FINEST_LEVEL + 1):
        cell = 360.0 / 2 ** (FINEST_LEVEL - level)
        ncols = int(round(360.0 / cell))
        whole_globe = cell >= 120.0
        grid = _cells(places.select(F.col("latitude").alias("nb_latitude"), F.col("longitude").alias("nb_longitude")), cell, "nb_")
        probes = (
            _cells(unresolved, cell)
            .withColumn("_d", F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])))
            .withColumns({
                "nb_ci": F.col("ci") + F.col("_d.a"),
                "nb_cj": F.pmod(F.col("cj") + F.col("_d.b"), F.lit(ncols)).cast("int"),
            })
            .drop("_d")
            .dropDuplicates(["latitude", "longitude", "nb_ci", "nb_cj"])
        )
        cand = probes.join(grid, ["nb_ci", "nb_cj"]).filter(
            (F.col("nb_latitude") != F.col("latitude")) | (F.col("nb_longitude") != F.col("longitude"))
        )
        cand = cand.withColumn(
            "distance_km", haversine_km(F.col("latitude"), F.col("longitude"), F.col("nb_latitude"), F.col("nb_longitude"))
        )
        w = Window.partitionBy("latitude", "longitude").orderBy("distance_km", "nb_latitude", "nb_longitude")
        top = cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
        stats = top.groupBy("latitude", "longitude").agg(
            F.count(F.lit(1)).alias("_n"), F.max("distance_km").alias("_kth")
        )
        judged = _cells(unresolved, cell).join(stats, ["latitude", "longitude"], "left").select(
            "latitude",
            "longitude",
            (
                F.lit(whole_globe)
                | ((F.coalesce("_n", F.lit(0)) >= k) & (F.col("_kth") < _guaranteed_km(cell)))
            ).alias("_done"),
        )
        judged = checkpoint_frame(judged)
        done = judged.filter("_done").select("latitude", "longitude")
        found.append(
            checkpoint_frame(
                top.join(done, ["latitude", "longitude"], "left_semi").select(
                    "latitude", "longitude", F.col("rank").cast("int").alias("rank"),
                    "nb_latitude", "nb_longitude", "distance_km",
                )
            )
        )
        unresolved = judged.filter(~F.col("_done")).select("latitude", "longitude")
        if whole_globe or unresolved.isEmpty():
            break
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _max_lon_offset_deg(radius_km: float) -> Column:
    """Largest longitude difference of points within ``radius_km`` of a latitude."""
    delta = radius_km / EARTH_RADIUS_KM
    cosphi = F.cos(F.radians(F.col("latitude")))
    return F.when(cosphi <= F.lit(math.sin(delta)), F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.lit(math.sin(delta)) / cosphi))
    )


def neighbour_pairs(places: DataFrame, radius_km: float) -> DataFrame:
    """Ordered pairs of distinct places within ``radius_km`` (grid-bucketed join).

    Rows of grid cells are at least the radius tall, so a place's neighbours
    lie in the adjacent rows; columns are probed as far as the radius reaches
    at the place's latitude.
    """
    lat_deg = math.degrees(radius_km / EARTH_RADIUS_KM)
    n = 1
    while 360.0 / (2 * n) >= lat_deg:
        n *= 2
    cell = 360.0 / n
    ncols = n
    grid = _cells(places.select(F.col("latitude").alias("nb_latitude"), F.col("longitude").alias("nb_longitude")), cell, "nb_")
    reach = F.least(F.ceil(_max_lon_offset_deg(radius_km) / F.lit(cell)).cast("int") + 1, F.lit(ncols // 2))
    probes = (
        _cells(places, cell)
        .withColumn("_di", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
        .withColumn("_dj", F.explode(F.sequence(-reach, reach)))
        .select(
            "latitude", "longitude",
            (F.col("ci") + F.col("_di")).alias("nb_ci"),
            F.pmod(F.col("cj") + F.col("_dj"), F.lit(ncols)).cast("int").alias("nb_cj"),
        )
        .dropDuplicates()
    )
    pairs = probes.join(grid, ["nb_ci", "nb_cj"]).filter(
        (F.col("nb_latitude") != F.col("latitude")) | (F.col("nb_longitude") != F.col("longitude"))
    )
    dist = haversine_km(F.col("latitude"), F.col("longitude"), F.col("nb_latitude"), F.col("nb_longitude"))
    return pairs.filter(dist <= F.lit(radius_km)).select("latitude", "longitude", "nb_latitude", "nb_longitude")


def spatial_outliers(
    history: DataFrame, radius_km: float = 250.0, min_neighbors: int = 2, max_diff_celsius: float = 8.0
) -> DataFrame:
    """Complete rows far warmer or colder than nearby places' rows in the same UTC hour.

    Neighbour rows are first summed per ``(place, hour)``, so a busy place adds
    one row per hour; pairs of neighbouring places come from the grid join.
    """
    rows = complete_rows(history).select(
        "latitude", "longitude", "dt", F.floor(F.col("dt") / 3600).alias("_hour"),
        kelvin_to_celsius("temp").alias("temp_celsius"),
    )
    per_hour = rows.groupBy("latitude", "longitude", "_hour").agg(
        F.sum("temp_celsius").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    places = per_hour.select("latitude", "longitude").distinct()
    pairs = neighbour_pairs(places, radius_km)
    nb_hours = per_hour.select(
        F.col("latitude").alias("nb_latitude"), F.col("longitude").alias("nb_longitude"), "_hour", "_sum", "_n"
    )
    sums = (
        pairs.join(nb_hours, ["nb_latitude", "nb_longitude"])
        .groupBy("latitude", "longitude", "_hour")
        .agg(F.sum("_sum").alias("_nb_sum"), F.sum("_n").alias("n_neighbors"))
    )
    out = rows.join(sums, ["latitude", "longitude", "_hour"]).filter(F.col("n_neighbors") >= min_neighbors)
    mean = F.col("_nb_sum") / F.col("n_neighbors")
    return (
        out.withColumn("neighbor_mean_celsius", mean)
        .withColumn("diff_celsius", F.col("temp_celsius") - F.col("neighbor_mean_celsius"))
        .filter(F.abs("diff_celsius") > max_diff_celsius)
        .select("latitude", "longitude", "dt", "temp_celsius", "neighbor_mean_celsius", "diff_celsius",
                F.col("n_neighbors").cast("bigint").alias("n_neighbors"))
    )
