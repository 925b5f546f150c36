"""Joins of rows with the one row of their group, when a group may hold a third of all rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than one in this many rows is large, so there are fewer large groups than this.
LARGE_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the columns of their group; rows without a group are left out.

    ``groups`` has one row per key and its number of ``rows`` as ``n``, which is dropped.
    Rows of large groups meet a broadcast copy where they lie; only the others are shuffled.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    is_large = F.col("n") * LARGE_SHARE > total
    large = F.broadcast(groups.filter(is_large).drop("n"))
    small = groups.filter(~is_large).drop("n")
    rest = rows.join(large.select(*keys), keys, "left_anti")
    return reduce(DataFrame.unionByName, [rows.join(large, keys), rest.join(small, keys)])
