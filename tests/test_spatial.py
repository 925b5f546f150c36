"""Spatial reports against brute-force pairwise versions on small tables."""

import math

import pytest

from tests.conftest import assert_same_rows, data_dir
from wxspark.plans import catalog
from wxspark.sources.tables import read_table

R = 6371.0088


def hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, x)))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_nearest_places_match_all_pairs(spark, sf):
    folder = data_dir(sf)
    places = {(r[0], r[1]) for r in read_table(spark, folder, "weather_data").select("latitude", "longitude").collect()}
    want = []
    for p in places:
        others = sorted((hav(*p, *q), q[0], q[1]) for q in places if q != p)
        for i, (d, la, lo) in enumerate(others[:5]):
            want.append({"latitude": p[0], "longitude": p[1], "rank": i + 1, "nb_latitude": la, "nb_longitude": lo, "distance_km": d})
    got = [r.asDict() for r in catalog.nearest_places(spark, folder).collect()]
    assert_same_rows(got, want, ["latitude", "longitude", "rank"])


def test_nearest_places_are_exact_for_spread_points(spark):
    """Made-up places spread over the globe, poles and the date line included."""
    import random

    from wxspark.operators.spatial import nearest_places

    rnd = random.Random(7)
    pts = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(150)] + [(89.9, 10.0), (89.95, -170.0), (0.0, 179.99), (0.0, -179.99)]
    df = spark.createDataFrame([(a, b, 0) for a, b in pts], "latitude double, longitude double, dt bigint")
    want = []
    for p in pts:
        others = sorted((hav(*p, *q), q[0], q[1]) for q in pts if q != p)
        for i, (d, la, lo) in enumerate(others[:3]):
            want.append({"latitude": p[0], "longitude": p[1], "rank": i + 1, "nb_latitude": la, "nb_longitude": lo, "distance_km": d})
    got = [r.asDict() for r in nearest_places(df, 3).collect()]
    assert_same_rows(got, want, ["latitude", "longitude", "rank"])


def test_spatial_outliers_match_brute_force(spark):
    folder = data_dir("sf0.01")
    from wxspark.operators.summary import complete_rows

    rows = [r.asDict() for r in complete_rows(read_table(spark, folder, "weather_data")).collect()]
    want = []
    for r in rows:
        nb = [s["temp"] - 273.15 for s in rows
              if (s["latitude"], s["longitude"]) != (r["latitude"], r["longitude"])
              and s["dt"] // 3600 == r["dt"] // 3600
              and hav(r["latitude"], r["longitude"], s["latitude"], s["longitude"]) <= 250.0]
        if len(nb) >= 2:
            m = sum(nb) / len(nb)
            t = r["temp"] - 273.15
            if abs(t - m) > 8:
                want.append({"latitude": r["latitude"], "longitude": r["longitude"], "dt": r["dt"], "temp_celsius": t,
                             "neighbor_mean_celsius": m, "diff_celsius": t - m, "n_neighbors": len(nb)})
    got = [r.asDict() for r in catalog.spatial_outliers(spark, folder).collect()]
    assert_same_rows(got, want, ["latitude", "longitude", "dt"])
