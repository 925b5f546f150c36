"""CSV exports come back in order and exactly as they were written."""

import datetime as dt
import math

from tests.conftest import assert_same_rows, data_dir
from wxspark.plans import catalog
from wxspark.schemas import SUMMARY_SCHEMA
from wxspark.session import scratch_path
from wxspark.sinks import summary_csv


def test_odd_names_and_numbers_come_back(spark):
    """Made-up names with everything that CSV treats specially."""
    names = ["", " Bonn ", "bonn", 'say "hi"', "a,b", "back\\slash", "tail\\", "two\nlines", "É", "漢", "null", '"', "\t", "#x"]
    numbers = [0.1 + 0.2, float("inf"), float("-inf"), float("nan"), 1e-300, 1e22, -0.0, 5.0, 1 / 3]
    rows = [(name, dt.date(2024, 1, 1 + i % 3), *numbers) for name in names for i in range(3)]
    path = scratch_path(spark, "export")
    for n_files in (5, 2):
        df = spark.createDataFrame(rows, SUMMARY_SCHEMA).repartition(n_files)
        summary_csv.write_ordered(df, ["city_name", "day"], path)
    got = sorted(summary_csv.read_back(spark, path, SUMMARY_SCHEMA).collect())
    assert [r.position for r in got] == list(range(1, len(rows) + 1))
    assert [tuple(r)[1:3] for r in got] == sorted((r[:2] for r in rows), key=lambda r: (r[0].encode(), r[1]))
    assert all(a == b or math.isnan(a) and math.isnan(b) for r in got for a, b in zip(tuple(r)[3:], numbers))


def test_export_holds_the_summary(spark):
    folder = data_dir("sf0.001")
    want = [r.asDict() for r in catalog.daily_summary(spark, folder).collect()]
    got = [r.asDict() for r in catalog.export_summary_csv(spark, folder).drop("position").collect()]
    assert_same_rows(got, want, ["city_name", "day"])
