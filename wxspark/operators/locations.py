"""Checks and grouping of the location list before polling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.functions.text import collapse_spaces, shortest_decimal
from wxspark.session import checkpoint_frame

#: Default host of the current-weather service and units requested.
DEFAULT_HOST = "api.wx-feed.example"
DEFAULT_UNITS = "metric"


def usable_coordinates(lat: str = "lat", lon: str = "lon"):
    """True when both coordinates are present, not NaN and within range."""
    la, lo = F.col(lat), F.col(lon)
    ok = (
        la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo)
        & (F.abs(la) <= 90) & (F.abs(lo) <= 180)
    )
    return F.coalesce(ok, F.lit(False))


def validate_locations(locations: DataFrame) -> DataFrame:
    """Flag bad coordinates and repeated places, and tidy names.

    ``status`` is ``bad_coordinates``, ``duplicate`` (another usable row with the
    same exact coordinates has a smaller ``site_id``; ``duplicate_of`` names the
    smallest) or ``ok``.  Nothing is dropped: callers split on ``status``.
    """
    usable = usable_coordinates()
    firsts = (
        locations.filter(usable)
        .groupBy("lat", "lon")
        .agg(F.min("site_id").alias("_first"))
    )
    j = locations.join(firsts, ["lat", "lon"], "left")
    is_dup = usable & F.coalesce(F.col("_first") < F.col("site_id"), F.lit(False))
    return j.select(
        "site_id",
        collapse_spaces("city").alias("city_clean"),
        "lat",
        "lon",
        F.when(~usable, "bad_coordinates").when(is_dup, "duplicate").otherwise("ok").alias("status"),
        F.when(is_dup, F.col("_first")).alias("duplicate_of"),
    )


def request_urls(locations: DataFrame, host: str = DEFAULT_HOST, units: str = DEFAULT_UNITS) -> DataFrame:
    """Request address for each location with usable coordinates, without any key.

    Coordinates print as the shortest plain decimal that reads back as the
    stored double; the API key is added only inside the fetching task.
    """
    prefix = f"https://{host}/data/2.5/weather?lat="
    return locations.filter(usable_coordinates()).select(
        "site_id",
        F.concat(
            F.lit(prefix), shortest_decimal("lat"), F.lit("&lon="), shortest_decimal("lon"),
            F.lit(f"&units={units}"),
        ).alias("url"),
    )


def site_groups(locations: DataFrame, parsed: DataFrame) -> DataFrame:
    """Group location entries that denote the same place, transitively.

    Two entries are linked when both have usable, exactly equal coordinates, or
    when parsed responses of both carry the same ``location_id``.  Each link
    set (a coordinate pair or a location id) is a hub; connected components of
    the site-hub graph come from min-label propagation, one aggregate per half
    step, checkpointed each round, until no label changes.  Hub membership is
    reduced to distinct ``(hub, site)`` pairs first, so a busy site adds no rows.
    """
    sites = locations.select("site_id").distinct()
    coord_hubs = locations.filter(usable_coordinates()).select(
        "site_id", F.concat_ws("|", F.lit("c"), *((F.col(c) + F.lit(0.0)).cast("string") for c in ("lat", "lon"))).alias("hub")
    )
    id_hubs = (
        parsed.filter(F.col("location_id").isNotNull())
        .select("site_id", F.concat_ws("|", F.lit("i"), F.col("location_id").cast("string")).alias("hub"))
        .join(sites, "site_id", "left_semi")
    )
    edges = checkpoint_frame(coord_hubs.unionByName(id_hubs).distinct())
    labels = checkpoint_frame(sites.withColumn("label", F.col("site_id")))
    while True:
        hub_label = edges.join(labels, "site_id").groupBy("hub").agg(F.min("label").alias("hl"))
        proposed = (
            edges.join(hub_label, "hub").groupBy("site_id").agg(F.min("hl").alias("nl"))
        )
        updated = labels.join(proposed, "site_id", "left").select(
            "site_id",
            F.least("label", F.coalesce("nl", "label")).alias("label"),
            (F.coalesce(F.col("nl") < F.col("label"), F.lit(False))).alias("_changed"),
        )
        updated = checkpoint_frame(updated)
        changed = updated.filter("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return locations.select("site_id").join(labels, "site_id").join(sizes, "label").select(
        "site_id", F.col("label").alias("group_id"), "group_size"
    )
