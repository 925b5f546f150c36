"""Keyed merge of incoming responses into the observation history.

Applying responses one by one in request order, as an insert-or-update keyed by
``(latitude, longitude, dt)``, has a simple closed form that Spark computes with
one aggregation per key instead of a row-by-row loop:

* ``city_name`` - the stored name when the key was stored, else the name of the
  first incoming row (it is written on insert only);
* the sixteen other stored fields - the last incoming row, NULLs included;
* keys without incoming rows keep their stored row.

Every row carries a merge order ``struct(rank, requested_at, fetch_id)``: stored
rows rank 0, incoming rows rank 1.  ``min_by``/``max_by`` over that order give
the first name and the last measures, and both aggregate partially before the
single shuffle on the key.  Histories written by this package keep the order of
the row's first and last applied response (``name_seq``/``value_seq``), so
replaying a batch, or applying batches in any landing order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxspark.functions.units import to_kelvin, to_metres_per_second
from wxspark.schemas import HISTORY_COLUMNS, HISTORY_KEY, TEMPERATURE_COLUMNS, UPDATED_COLUMNS

#: Bookkeeping columns a managed history keeps next to the 20 stored columns.
SEQ_COLUMNS = ["name_seq", "value_seq"]

def merge_order(rank: int, requested_at: Column | None = None, fetch_id: Column | None = None) -> Column:
    """The merge order of a row: stored rows (rank 0) sort before incoming ones."""
    return F.struct(
        F.lit(rank).cast("int").alias("rank"),
        (requested_at if requested_at is not None else F.lit(None)).cast("timestamp_ntz").alias("requested_at"),
        (fetch_id if fetch_id is not None else F.lit(None)).cast("bigint").alias("fetch_id"),
    )


def to_stored_units(parsed: DataFrame, poll_runs: DataFrame) -> DataFrame:
    """Bring parsed rows to stored units (Kelvin, m/s) using each run's ``units``.

    The join to ``poll_runs`` is a plain equi-join on ``poll_id``: Catalyst and
    AQE broadcast the run table while it is small and fall back to a
    sort-merge join when it is not.
    """
    runs = poll_runs.select("poll_id", "units")
    joined = parsed.join(runs, "poll_id", "left")
    converted = {c: to_kelvin(c, "units") for c in TEMPERATURE_COLUMNS}
    converted["wind_speed"] = to_metres_per_second("wind_speed", "units")
    converted["wind_gust"] = to_metres_per_second("wind_gust", "units")
    return joined.withColumns(converted).drop("units")


def incoming_rows(parsed: DataFrame, poll_runs: DataFrame, *others: str) -> DataFrame:
    """Parsed responses as history rows in stored units, with their merge order.

    Columns: the 20 history columns, ``requested_at``, ``fetch_id``, ``seq`` and ``others``.
    """
    conv = to_stored_units(parsed, poll_runs)
    return conv.select(
        *HISTORY_COLUMNS,
        "requested_at",
        "fetch_id",
        merge_order(1, F.col("requested_at"), F.col("fetch_id")).alias("seq"),
        *others,
    )


def resolve_key_conflicts(incoming: DataFrame) -> DataFrame:
    """Collapse incoming rows to one per key, as applying them in order would.

    ``city_name`` comes from the first row, the other sixteen fields from the
    last; ``n_rows``, ``first_fetch_id`` and ``last_fetch_id`` describe the key's rows.
    """
    seq = F.col("seq")
    return incoming.groupBy(*HISTORY_KEY).agg(
        F.min_by("city_name", seq).alias("city_name"),
        F.max_by(F.struct(*UPDATED_COLUMNS), seq).alias("_last"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by("fetch_id", seq).alias("first_fetch_id"),
        F.max_by("fetch_id", seq).alias("last_fetch_id"),
    ).select(*_history_projection(), "n_rows", "first_fetch_id", "last_fetch_id")


def _history_projection() -> list[Column]:
    return [
        F.col("latitude"),
        F.col("longitude"),
        F.col("city_name"),
        F.col("dt"),
        *[F.col("_last").getField(c).alias(c) for c in UPDATED_COLUMNS],
    ]


def with_recorded_order(history: DataFrame, writes: DataFrame) -> DataFrame:
    """A managed history from a plain one and a list of the responses that last wrote its rows.

    ``writes`` holds ``requested_at`` and ``fetch_id`` for some keys.  Rows it does not name get the
    order of plain stored rows, so that any response may update them.  Entries for other keys
    are ignored.
    """
    order = merge_order(1, F.col("requested_at"), F.col("fetch_id"))
    recorded = writes.select(*HISTORY_KEY, order.alias("recorded"))
    joined = history.join(recorded, HISTORY_KEY, "left")
    return joined.select(
        *(history[c] for c in HISTORY_COLUMNS),
        merge_order(0).alias("name_seq"),
        F.coalesce("recorded", merge_order(0)).alias("value_seq"),
    )


def as_managed(history: DataFrame) -> DataFrame:
    """A history with bookkeeping columns; plain stored rows get rank 0 orders."""
    if set(SEQ_COLUMNS) <= set(history.columns):
        return history.select(*HISTORY_COLUMNS, *SEQ_COLUMNS)
    return history.select(
        *HISTORY_COLUMNS, merge_order(0).alias("name_seq"), merge_order(0).alias("value_seq")
    )


def merge_history(stored: DataFrame, incoming: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Insert-or-update ``incoming`` rows into ``stored`` by ``(latitude, longitude, dt)``.

    ``incoming`` is :func:`incoming_rows` output.  The result has one row per
    key of either side with the 20 history columns (plus ``name_seq`` and
    ``value_seq`` when ``keep_seq``).  A response that wrote a stored row and comes again
    replaces it, since it may have been decoded anew.
    """
    new = incoming.select(
        *HISTORY_COLUMNS, F.col("seq").alias("name_seq"), F.col("seq").alias("value_seq"), F.lit(1).alias("_new")
    )
    both = as_managed(stored).withColumn("_new", F.lit(0)).unionByName(new)
    merged = both.groupBy(*HISTORY_KEY).agg(
        F.min_by("city_name", "name_seq").alias("city_name"),
        F.max_by(F.struct(*UPDATED_COLUMNS), F.struct("value_seq", "_new")).alias("_last"),
        F.min("name_seq").alias("name_seq"),
        F.max("value_seq").alias("value_seq"),
    )
    cols = _history_projection()
    if keep_seq:
        cols += [F.col("name_seq"), F.col("value_seq")]
    return merged.select(*cols)


def _beside_stored(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored and incoming rows in one table, so that one aggregation, reading each once, compares them."""
    old = stored.select(*HISTORY_COLUMNS, F.lit(None).cast("bigint").alias("fetch_id"), merge_order(0).alias("seq"))
    return old.unionByName(incoming.select(*HISTORY_COLUMNS, "fetch_id", "seq"))


def change_log(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """What a merge does to each key that has incoming rows.

    ``change`` is ``insert`` (key not stored), ``update`` (some column differs)
    or ``unchanged``; ``changed_columns`` lists differing columns in ascending
    order (NULL for inserts).  Values compare exactly with NULL equal to NULL
    and NaN equal to NaN.
    """
    is_stored = F.col("seq.rank") == 0
    keys = _beside_stored(stored, incoming).groupBy(*HISTORY_KEY).agg(
        F.max_by(F.struct("city_name", *UPDATED_COLUMNS), F.when(is_stored, F.col("seq"))).alias("old"),
        F.min_by("city_name", "seq").alias("city_name"),
        F.max_by(F.struct(*UPDATED_COLUMNS), "seq").alias("new"),
        F.count_if(~is_stored).alias("n_incoming"),
        F.max("seq").alias("last"),
    ).filter("n_incoming > 0")
    compared = {"city_name": F.col("city_name"), **{c: F.col("new").getField(c) for c in UPDATED_COLUMNS}}
    diffs = F.filter(
        F.array(*[F.when(~F.col("old").getField(c).eqNullSafe(compared[c]), F.lit(c)) for c in sorted(compared)]),
        lambda x: x.isNotNull(),
    )
    return keys.select(
        *HISTORY_KEY,
        F.when(F.col("old").isNull(), "insert").when(F.size(diffs) > 0, "update").otherwise("unchanged").alias("change"),
        "n_incoming",
        F.col("last.fetch_id").alias("last_fetch_id"),
        F.when(F.col("old").isNotNull(), diffs).alias("changed_columns"),
    )


def name_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keys whose kept name differs from the name of their last incoming row.

    ``n_names`` counts distinct non-NULL names among the stored row and all
    incoming rows of the key (a distinct count per key, with no per-key lists).
    """
    names = _beside_stored(stored, incoming).groupBy(*HISTORY_KEY, "city_name").agg(
        F.min("seq").alias("first"), F.max("seq").alias("last")
    )
    return names.groupBy(*HISTORY_KEY).agg(
        F.min_by("city_name", "first").alias("kept_name"),
        F.max_by("city_name", "last").alias("last_name"),
        F.count("city_name").alias("n_names"),
        F.max("last").alias("last"),
    ).filter((F.col("last.rank") > 0) & ~F.col("kept_name").eqNullSafe(F.col("last_name"))).drop("last")
