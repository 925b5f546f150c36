"""Connected components of a link table, by repeated contraction.

Every round points each node at its smallest neighbour, follows that pointer once
more, and replaces nodes by what they point at.  Links inside a merged group
disappear, so the table shrinks by at least half its nodes a round, long chains
included.  Hubs are safe: neighbours are only ever reduced to a minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.session import checkpoint_frame


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every end of ``links`` (``a``, ``b``, two ids of one type).

    The component is the smallest id reachable.  Null ends and self-links add nothing.
    """
    links = checkpoint_frame(links.select("a", "b").filter("a <> b").distinct())
    labels = None
    while True:
        ends = links.union(links.select("b", "a"))
        parent = ends.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("up"))
        above = parent.select(F.col("node").alias("up"), F.col("up").alias("top"))
        step = parent.join(above, "up", "left").select("node", F.coalesce("top", "up").alias("top"))
        if labels is None:
            labels = checkpoint_frame(step.withColumnRenamed("top", "component"))
            step = labels.withColumnRenamed("component", "top")
        else:
            step = checkpoint_frame(step)
            moved = step.withColumnRenamed("node", "component")
            labels = checkpoint_frame(
                labels.join(moved, "component", "left").select(
                    labels["node"], F.coalesce("top", "component").alias("component")
                )
            )
        links = checkpoint_frame(
            links.join(step.select(F.col("node").alias("a"), F.col("top").alias("ra")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("top").alias("rb")), "b")
            .filter("ra <> rb")
            .select(F.col("ra").alias("a"), F.col("rb").alias("b"))
            .distinct()
        )
        if links.isEmpty():
            return labels
