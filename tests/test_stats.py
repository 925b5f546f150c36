"""Statistics reports against exact brute-force versions of their rules."""

import math
from collections import defaultdict

from tests.conftest import data_dir
from wxspark.operators.summary import complete_rows
from wxspark.plans import catalog
from wxspark.sources.tables import read_table


def _complete(spark, folder):
    return [r.asDict() for r in complete_rows(read_table(spark, folder, "weather_data")).collect()]


def test_sigma_clipping_matches_iterative_rule(spark):
    folder = data_dir("odd")
    groups = defaultdict(list)
    for r in _complete(spark, folder):
        groups[(r["city_name"], r["dt"] // 86400)].append(r["temp"])
    want = {}
    for key, vals in groups.items():
        kept, rounds = list(vals), 0
        while True:
            m = sum(kept) / len(kept)
            s = math.sqrt(sum((x - m) ** 2 for x in kept) / len(kept))
            nxt = [x for x in kept if abs(x - m) <= 3 * s]
            if len(nxt) == len(kept):
                break
            kept, rounds = nxt, rounds + 1
        want[key] = (sum(kept) / len(kept) - 273.15, len(kept), len(vals) - len(kept), rounds)
    got = {}
    import datetime as dt

    for r in catalog.sigma_clipped_daily_means(spark, folder).collect():
        day = (r["day"] - dt.date(1970, 1, 1)).days
        got[(r["city_name"], day)] = (r["clipped_avg_temp_celsius"], r["n_kept"], r["n_dropped"], r["n_rounds"])
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert math.isclose(g[0], w[0], rel_tol=1e-9, abs_tol=1e-9) and g[1:] == w[1:], (k, g, w)


def test_approx_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    import datetime as dt

    groups = defaultdict(list)
    for r in _complete(spark, folder):
        d = dt.date(1970, 1, 1) + dt.timedelta(days=r["dt"] // 86400)
        groups[(r["city_name"], d.replace(day=1))].append(r["temp"] - 273.15)
    for r in catalog.approx_temperature_quantiles(spark, folder).collect():
        vals = sorted(groups[(r["city_name"], r["month"])])
        n = len(vals)
        assert r["n_obs"] == n
        for q, col in [(0.1, "p10_celsius"), (0.5, "p50_celsius"), (0.9, "p90_celsius")]:
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_distinct_places_within_five_percent(spark):
    folder = data_dir("sf0.01")
    parsed = catalog.parse_responses(spark, folder).collect()
    exact = defaultdict(set)
    for r in parsed:
        exact[r["dt"] // 86400].add((r["latitude"], r["longitude"]))
    import datetime as dt

    got = {(r["day"] - dt.date(1970, 1, 1)).days: r["approx_places"] for r in catalog.approx_distinct_places_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, places in exact.items():
        assert abs(got[d] - len(places)) <= 0.05 * len(places)
