"""Dated versions of the daily summary: which values stood after which refresh.

The summary is refreshed twice a day from the responses landed by then.  Rerunning the whole
merge for each refresh would cost one full pass per half day of history.  Instead:

1. A response counts from the first refresh at or after its landing.  For every key, a running
   maximum and minimum of the merge order over its refreshes give the row as it stood after
   each, together with the refresh that replaced it.
2. The summary of a city and day can only change where such a row begins or ends.  Its means
   are computed for those refreshes alone, from the rows that stood then.
3. Refreshes that moved no mean join the run before them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxspark.functions.time import epoch_to_timestamp, ntz_to_epoch_micros
from wxspark.operators.merge import merge_order
from wxspark.operators.summary import complete_rows, mean_measures, with_measures
from wxspark.schemas import HISTORY_KEY, SUMMARY_MEASURES, UPDATED_COLUMNS

#: Refreshes run at 06:00 and 18:00 UTC.
FIRST_REFRESH_SECONDS, REFRESH_SECONDS = 6 * 3600, 12 * 3600

#: Refresh numbers of what stood before any response landed, and of what still stands.
BEFORE, NEVER = -(2**62), 2**62

#: A mean changes when it moves by more than this share of itself, or of 1 if it is smaller.
TOLERANCE = 1e-9


def refresh_number(landed_at: Column | str) -> Column:
    """Number of the first refresh at or after a landing time."""
    since_first = ntz_to_epoch_micros(landed_at) - FIRST_REFRESH_SECONDS * 1_000_000
    over = F.pmod(since_first, F.lit(REFRESH_SECONDS * 1_000_000))
    return ((since_first - over) / (REFRESH_SECONDS * 1_000_000)).cast("bigint") + (over > 0).cast("bigint")


def _refresh_time(number: str) -> Column:
    seconds = F.col(number) * REFRESH_SECONDS + FIRST_REFRESH_SECONDS
    return F.when(~F.col(number).isin(BEFORE, NEVER), epoch_to_timestamp(seconds))


def row_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every state a history row had: 20 columns, and the refreshes ``since`` and ``until`` it stood.

    ``incoming`` is :func:`wxspark.operators.merge.incoming_rows` output with ``landed_at``.
    """
    values, none = F.struct(*UPDATED_COLUMNS), merge_order(0)
    landed = incoming.groupBy(*HISTORY_KEY, refresh_number("landed_at").alias("since")).agg(
        F.max(F.struct("seq", values.alias("values"))).alias("last"), F.min(F.struct("seq", "city_name")).alias("first")
    )
    before = stored.select(
        *HISTORY_KEY, F.lit(BEFORE).alias("since"),
        F.struct(none.alias("seq"), values.alias("values")).alias("last"), F.struct(none.alias("seq"), "city_name").alias("first"),
    )
    key = Window.partitionBy(*HISTORY_KEY).orderBy("since")
    standing = landed.unionByName(before).withColumns({"last": F.max("last").over(key), "first": F.min("first").over(key)})
    marks = F.struct("last.seq", F.col("first.seq").alias("name_seq"))
    standing = standing.withColumn("is_new", ~marks.eqNullSafe(F.lag(marks).over(key))).filter("is_new")
    return standing.withColumn("until", F.coalesce(F.lead("since").over(key), F.lit(NEVER))).select(
        *HISTORY_KEY, F.col("first.city_name").alias("city_name"), "last.values.*", "since", "until"
    )


def _has_moved(name: str) -> Column:
    old, new = F.col("old").getField(name), F.col(name)
    allowed = F.when(F.abs(old) < float("inf"), F.greatest(F.lit(1.0), F.abs(old)) * TOLERANCE).otherwise(0.0)
    return ~old.eqNullSafe(new) & ~(F.abs(new - old) <= allowed)


def summary_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row per city, day and unbroken run of refreshes in which its summary stood unchanged.

    ``valid_from`` is the refresh that brought the means, NULL when they stood before any response
    landed; ``valid_to`` is the refresh that changed or removed them, NULL when they still stand.
    """
    group, means = ["city_name", "day"], [name for name, _ in SUMMARY_MEASURES]
    rows = with_measures(complete_rows(row_versions(stored, incoming)))
    rows = rows.select(*group, "since", "until", *[source for _, source in SUMMARY_MEASURES])
    ends = rows.select(*group, F.explode(F.array("since", "until")).alias("at")).filter(F.col("at") < NEVER).distinct()
    stood = (F.col("since") <= F.col("at")) & (F.col("at") < F.col("until"))
    later = ends.select(*[F.col(c).alias(f"of_{c}") for c in group], "at")
    same = (F.col("of_city_name") == F.col("city_name")) & (F.col("of_day") == F.col("day"))
    states = later.join(rows, same & stood, "left").groupBy("of_city_name", "of_day", "at").agg(
        F.count("since").alias("n"), *mean_measures()
    ).withColumnsRenamed({f"of_{c}": c for c in group})
    order = Window.partitionBy(*group).orderBy("at")
    moved = reduce(Column.__or__, [_has_moved(name) for name in means])
    states = states.withColumn("old", F.lag(F.struct("n", *means)).over(order))
    is_change = F.col("old").isNull() | ((F.col("n") == 0) != (F.col("old.n") == 0)) | ((F.col("n") > 0) & moved)
    runs = states.filter(is_change).withColumn("next", F.coalesce(F.lead("at").over(order), F.lit(NEVER)))
    return runs.filter("n > 0").select(
        *group, _refresh_time("at").alias("valid_from"), _refresh_time("next").alias("valid_to"), *means
    )
