"""Read the package's tables with declared schemas (no inference, no sampling)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.schemas import HISTORY_COLUMNS, TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table of ``folder`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_history_window(history: DataFrame, from_dt: int, to_dt: int) -> DataFrame:
    """Rows of a history with ``from_dt <= dt < to_dt``, all 20 columns.

    On Parquet the bounds become pushed filters (row-group skipping), and on a
    day-partitioned layout they also prune partitions.
    """
    return history.filter((F.col("dt") >= F.lit(from_dt)) & (F.col("dt") < F.lit(to_dt))).select(
        *HISTORY_COLUMNS
    )
