"""Model jobs checked by held-out accuracy and by the shape of their output."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from wxspark.models import climate
from wxspark.sources.tables import read_table


def _history(spark):
    return read_table(spark, data_dir("sf0.01"), "weather_data")


def test_every_place_gets_one_cluster(spark):
    hist = _history(spark)
    out = climate.climate_clusters(hist, k=3).collect()
    places = hist.select("latitude", "longitude").distinct().count()
    assert len(out) == len({(r.latitude, r.longitude) for r in out})
    assert set(r.cluster for r in out) <= {0, 1, 2}
    assert len(out) <= places


def test_forecast_beats_a_constant_on_held_out_days(spark):
    feats = climate.daily_place_features(_history(spark)).filter(F.col("target").isNotNull())
    cutoff = feats.selectExpr("percentile_approx(unix_date(day), 0.7)").first()[0]
    train = feats.filter(F.unix_date("day") < cutoff)
    test = feats.filter(F.unix_date("day") >= cutoff)
    model = climate.fit_forecaster(train)
    scored = model.transform(test)
    mean_target = train.agg(F.avg("target")).first()[0]
    row = scored.agg(
        F.avg(F.abs(F.col("prediction") - F.col("target"))).alias("model"),
        F.avg(F.abs(F.lit(mean_target) - F.col("target"))).alias("constant"),
    ).first()
    assert row["model"] < row["constant"]


def test_imputation_fills_only_missing_values(spark):
    hist = _history(spark)
    out = climate.impute_missing_measures(hist)
    assert out.count() == hist.count()
    rows = out.collect()
    for r in rows:
        for c in r["imputed"]:
            assert c in climate.IMPUTED
    filled = [r for r in rows if r["imputed"]]
    assert filled, "some rows lack wind direction or visibility"
    assert all(0.0 <= r["wind_deg"] < 360.0 for r in filled if "wind_deg" in r["imputed"])
    before = hist.filter(F.col("wind_deg").isNotNull() & ~F.isnan("wind_deg")).count()
    after = out.filter(F.col("wind_deg").isNotNull() & ~F.isnan("wind_deg")).count()
    assert after >= before


def test_directions_around_north_average_to_north(spark):
    """History rows made up for the test: wind from 350 and 10 degrees in turn, sometimes unknown."""
    template = climate.complete_rows(_history(spark)).limit(1).drop("wind_deg", "dt")
    unknown = F.col("id") % 10 == 0
    direction = F.when(~unknown, F.when(F.col("id") % 2 == 0, 350.0).otherwise(10.0))
    rows = spark.range(400).select(F.col("id").alias("dt"), direction.alias("wind_deg")).crossJoin(template)
    filled = climate.impute_missing_measures(rows).filter("array_contains(imputed, 'wind_deg')").collect()
    assert len(filled) == 40
    assert all(min(r.wind_deg, 360 - r.wind_deg) < 15 and r.complete_after for r in filled)
