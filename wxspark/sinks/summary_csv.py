"""CSV files in order, for tools that cannot read Parquet or a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wxspark.session import checkpoint_frame

#: Quotes are doubled, blanks kept, and NULL is a control character instead of an empty field,
#: so that every text comes back as it was.
FORMAT = {
    "header": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "lineSep": "\n", "nullValue": "\0",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_ordered(rows: DataFrame, order: list[str], path: str) -> None:
    """Replace the export at ``path`` by ``rows``, ascending by ``order`` across its files.

    The files' names sort as their rows do.  ``position``, the first column, numbers the rows from
    1 on without gaps: each sorted partition counts its own, behind all before it.
    """
    placed = checkpoint_frame(rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    starts = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_start"))
    own = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    # One row per partition, so the copy that every task gets is small.
    numbered = placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
    out = numbered.select((F.col("_start") + own + 1).alias("position"), *rows.columns)
    out.write.mode("overwrite").options(**FORMAT, quoteAll=True).csv(path)


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of an export whose columns are ``position`` and those of ``schema``."""
    columns = StructType([StructField("position", LongType()), *schema])
    return spark.read.schema(columns).options(**FORMAT, multiLine=True).csv(path)
