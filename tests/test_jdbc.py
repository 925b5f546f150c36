"""Database sinks on an embedded database inside the test JVM (no server)."""

import tempfile
from datetime import date, timedelta

import pytest

from tests.conftest import assert_same_rows, data_dir
from wxspark.plans import catalog

DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def test_upsert_in_database_equals_file_merge(spark):
    folder = data_dir("sf0.01")
    got = [r.asDict() for r in catalog.upsert_history_database(spark, folder).collect()]
    want = [r.asDict() for r in catalog.ingest_responses(spark, folder).collect()]
    assert_same_rows(got, want, ["latitude", "longitude", "dt"])
