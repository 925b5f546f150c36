"""Physical plans: filters reach the Parquet scan, columns are pruned, shuffles are few."""

from tests.conftest import data_dir
from wxspark.plans import catalog


def _plan(df) -> str:
    """The formatted plan text, as ``DataFrame.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_summary_pushes_filters_and_prunes_columns(spark):
    plan = _plan(catalog.daily_summary(spark, data_dir("sf0.01")))
    assert "IsNotNull(temp)" in plan and "IsNotNull(city_name)" in plan
    assert "wind_gust" not in plan and "rain_1h" not in plan
    assert "HashAggregate" in plan
    assert plan.count("Exchange (") == 1


def test_history_window_bounds_reach_the_scan(spark):
    plan = _plan(catalog.read_history_window(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(dt,1706745600)" in plan and "LessThan(dt,1709251200)" in plan


def test_latest_conditions_reads_seven_columns(spark):
    plan = _plan(catalog.latest_conditions(spark, data_dir("sf0.01")))
    for c in ["visibility", "pressure", "country", "sunrise"]:
        assert f"{c}:" not in plan


def test_decoding_never_shuffles_bodies_after_parsing(spark):
    plan = _plan(catalog.parse_responses(spark, data_dir("sf0.1")))
    # The only exchange that may carry bodies is the optional spread of a small scan.
    assert plan.count("hashpartitioning(fetch_id") == 1


def test_decoding_compiles(spark):
    """Generated code that is too large would run many times slower, without an error."""
    before = spark.conf.get("spark.sql.codegen.fallback")
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        assert catalog.parse_responses(spark, data_dir("sf0.001")).count() > 0
        assert len(catalog.parse_responses(spark, data_dir("sf0.001")).collect()) > 0
    finally:
        spark.conf.set("spark.sql.codegen.fallback", before)


def test_reports_on_responses_decode_them_once(spark):
    for report in (catalog.name_changes, catalog.upsert_change_log, catalog.unresponsive_sites):
        plan = _plan(report(spark, data_dir("sf0.001")))
        scans = [line for line in plan.splitlines() if line.startswith("Location:") and "raw_responses" in line]
        assert len(scans) == 1, report.__name__
