"""Parquet sinks.

The history is stored partitioned by UTC ``day`` (the date of ``dt``).  ``dt`` is
part of the key, so a key never changes day and an upsert reads and rewrites only the
days its batch touches.

Tables that belong together change in one :func:`commit`.  The new rows of all of them are
first written in full to a folder beside the history, closed by a list of what goes where.
A job that stops before that list is written has changed nothing.  One that stops later leaves
the folder behind, and the next job on the history finishes it before it does anything
else.  So every job finds either all old or all new tables, and no stored row is lost.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wxspark.functions.time import utc_day
from wxspark.operators.merge import SEQ_COLUMNS, as_managed, merge_history
from wxspark.schemas import HISTORY_COLUMNS


#: Added to a table's path: where days wait to be swapped in.
_PENDING = "_pending"
#: Closes a staged commit: which of its folders replaces what.
_TARGETS = "targets"


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _filesystem(spark: SparkSession, path: str):
    return _hadoop_path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    return _filesystem(spark, path).exists(_hadoop_path(spark, path))


def _stored_schema(spark: SparkSession) -> StructType:
    """Schema of a managed history, which an empty table cannot tell."""
    return as_managed(_empty_history(spark)).withColumn("day", utc_day("dt")).schema


def history_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written at ``path``."""
    return _exists(spark, path)


def write_partitioned_history(history: DataFrame, path: str) -> None:
    """Write a history as a new table partitioned by UTC day (replacing ``path``)."""
    _overwrite(as_managed(history), path, by_day=True, whole=True)


def read_partitioned_history(spark: SparkSession, path: str, with_seq: bool = False) -> DataFrame:
    """Read a day-partitioned history (20 columns and ``day``, plus bookkeeping)."""
    df = spark.read.schema(_stored_schema(spark)).parquet(path)
    cols = [*HISTORY_COLUMNS, "day"] + (SEQ_COLUMNS if with_seq else [])
    return df.select(*cols)


@dataclass(frozen=True)
class Change:
    """New content of one table in a :func:`commit`.

    ``rows`` replace the ``whole`` table or, in one partitioned by UTC day, the days they hold.
    """

    path: str
    rows: DataFrame
    by_day: bool = False
    whole: bool = True


def commit(spark: SparkSession, path: str, changes: list[Change]) -> None:
    """Change several tables together, or none of them; ``path`` is the history's.

    The rows of each change may be read from the tables that it replaces.
    """
    staged = f"{path}{_PENDING}/{uuid.uuid4().hex}"
    listed = []
    for i, change in enumerate(changes):
        change.rows.write.parquet(f"{staged}/{i}")
        listed.append((f"{staged}/{i}", change.path, change.rows.schema.json(), change.by_day, change.whole))
    targets = spark.createDataFrame(listed, "source string, target string, columns string, by_day boolean, whole boolean")
    targets.coalesce(1).write.json(f"{staged}/{_TARGETS}")
    _swap_in(spark, staged)
    _filesystem(spark, staged).delete(_hadoop_path(spark, staged), True)


def finish_pending(spark: SparkSession, path: str) -> None:
    """Complete commits that an earlier job staged in full but did not finish."""
    folder = f"{path}{_PENDING}"
    if not _exists(spark, folder):
        return
    for entry in _filesystem(spark, folder).listStatus(_hadoop_path(spark, folder)):
        staged = entry.getPath().toString()
        if _exists(spark, f"{staged}/{_TARGETS}/_SUCCESS") and not _exists(spark, f"{staged}/_DONE"):
            _swap_in(spark, staged)
            _filesystem(spark, staged).create(_hadoop_path(spark, f"{staged}/_DONE")).close()


def _swap_in(spark: SparkSession, staged: str) -> None:
    """Move staged rows into their tables; doing so again gives the same tables."""
    for target in spark.read.json(f"{staged}/{_TARGETS}").collect():
        rows = spark.read.schema(StructType.fromJson(json.loads(target["columns"]))).parquet(target["source"])
        _overwrite(rows, target["target"], target["by_day"], target["whole"])


def _overwrite(rows: DataFrame, path: str, by_day: bool, whole: bool) -> None:
    """Write ``rows`` over a table.  The ``rebalance`` hint lets AQE size the files of each day."""
    if not by_day:
        rows.write.mode("overwrite").parquet(path)
        return
    mode = "static" if whole else "dynamic"
    writer = rows.withColumn("day", utc_day("dt")).hint("rebalance", "day").write.mode("overwrite")
    writer.option("partitionOverwriteMode", mode).partitionBy("day").parquet(path)


def upsert_changes(spark: SparkSession, path: str, incoming: DataFrame) -> list[Change]:
    """What merging ``incoming`` rows (from ``incoming_rows``) changes in the history at ``path``.

    Only the UTC days holding incoming keys are read and rewritten; an absent table is created.
    """
    if not _exists(spark, path):
        return [Change(path, merge_history(_empty_history(spark), incoming, keep_seq=True), by_day=True)]
    days = [r["day"] for r in incoming.select(utc_day("dt").alias("day")).distinct().collect()]
    if not days:
        return []
    stored = read_partitioned_history(spark, path, with_seq=True).filter(F.col("day").isin(days)).drop("day")
    return [Change(path, merge_history(stored, incoming, keep_seq=True), by_day=True, whole=False)]


def upsert_history(spark: SparkSession, path: str, incoming: DataFrame, others: list[Change] | None = None) -> None:
    """Insert-or-update ``incoming`` rows into the history at ``path``, together with ``others``."""
    finish_pending(spark, path)
    changes = upsert_changes(spark, path, incoming) + (others or [])
    if changes:
        commit(spark, path, changes)


def rebuild_days(spark: SparkSession, path: str, incoming: DataFrame, days: list) -> None:
    """Rebuild the chosen UTC days from ``incoming`` rows alone, discarding stored rows.

    Days with fresh rows are replaced by a dynamic partition overwrite; chosen
    days without any fresh row are emptied.  Other days are untouched.
    """
    finish_pending(spark, path)
    chosen = spark.createDataFrame([(d,) for d in days], "day date")
    fresh = merge_history(
        _empty_history(spark),
        incoming.withColumn("day", utc_day("dt")).join(chosen, "day", "left_semi").drop("day"),
        keep_seq=True,
    )
    with_rows = {r["day"] for r in fresh.select(utc_day("dt").alias("day")).distinct().collect()}
    if with_rows:
        commit(spark, path, [Change(path, fresh, by_day=True, whole=False)])
    empty_days(spark, path, [d for d in days if d not in with_rows])


def _empty_history(spark: SparkSession) -> DataFrame:
    from wxspark.schemas import HISTORY_SCHEMA

    return spark.createDataFrame([], HISTORY_SCHEMA)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` as a whole with ``df``, leaving no stale rows."""
    df.write.mode("overwrite").parquet(path)


def empty_days(spark: SparkSession, path: str, days: list) -> None:
    """Remove every row of the given UTC days from the day-partitioned table at ``path``.

    Uses a static-partition ``INSERT OVERWRITE`` of an empty selection through a
    session-scoped catalog entry over the folder (dropping the entry keeps the
    files), so Spark itself replaces each day's partition.
    """
    if not days:
        return
    name = f"wx_history_{uuid.uuid4().hex[:12]}"
    schema = spark.read.parquet(path).schema
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name != "day")
    spark.sql(f"CREATE TABLE {name} ({cols}, day DATE) USING parquet PARTITIONED BY (day) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        nulls = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema if f.name != "day"
        )
        for day in days:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (day = DATE'{day}') SELECT {nulls} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
