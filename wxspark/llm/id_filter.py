"""Picks the rows of a large text table that a set of ids names, without shuffling texts.

The ids are hashed to the bits of a bitmap of fixed size, which every scan task can hold.
A few other rows pass as well, so callers join the result with the ids where it matters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

#: Bits of the bitmap; 16 MB.
PLACES = 1 << 27


def rows_with_ids(rows: DataFrame, ids: DataFrame, then: BatchFunction | None = None, schema: str | None = None) -> DataFrame:
    """All ``rows`` whose ``doc_id`` is in ``ids`` and a few others; none without ``doc_id``.

    ``then`` turns the chosen batches into rows of ``schema`` in the same Python process.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(PLACES))
    marks = ids.select((place + 1).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
    bitmap = np.zeros(PLACES // 8, np.uint8)
    for part in marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toLocalIterator():
        bits = np.frombuffer(part.bits, np.uint8)
        bitmap[(part.part - 1) * len(bits) : part.part * len(bits)] = bits
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = shared.value
        for batch in batches:
            at = batch.column("_place").to_numpy(zero_copy_only=False)
            found = marked[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1
            yield batch.filter(pa.array(found)).drop_columns(["_place"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return then(choose(batches)) if then else choose(batches)

    placed = rows.filter("doc_id is not null").withColumn("_place", place)
    return placed.mapInArrow(run, schema or rows.schema)
