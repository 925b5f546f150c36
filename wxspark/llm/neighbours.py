"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are rotated so that the signs of their coordinates lose as little as possible
(the rotation is learned from at most ``sample_size`` vectors), which gives every vector
a binary code.  Codes are split into 16-bit parts, each with an index of its own.  Two codes
within Hamming distance r agree in some part up to r / parts bits, so looking up the near
buckets of every part finds all codes within r.  Those are ranked by the inner product of
the original vectors in double precision.

The radius is taken from the sample: it covers ``coverage`` of the true neighbours there.
Neighbours in the whole table are nearer than in a sample, so recall is higher than that.
A query that meets too few codes widens its radius until it has enough.

All rows are indexed, in shards of about ``SHARD_ROWS`` vectors that each fit a task; blocks of
queries visit every shard, and only the best results of a visit leave it.  Of equal vectors
only the smallest ids can be results, so larger ones are left out before indexing.

Defined cases: vectors that are null, zero, of another length than most of the sample, or hold null or
non-finite numbers take no part; ties go to the smaller id; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxspark.session import checkpoint_frame

SAMPLE_SIZE = 4000
COVERAGE = 0.95
SHARD_ROWS = 50_000
QUERY_BLOCK = 5000
PART_BITS = 16


def learn_rotation(sample: np.ndarray, steps: int = 30) -> np.ndarray:
    """Orthogonal matrix after which signs approximate the vectors of ``sample`` best."""
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(sample.shape[1],) * 2))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ rotation))
        rotation = left @ right
    return rotation


def binary_codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Signs of the rotated vectors, packed into 16-bit parts (n x parts)."""
    bits = np.packbits(vectors @ rotation > 0, axis=1, bitorder="little")
    if bits.shape[1] % 2:
        bits = np.pad(bits, ((0, 0), (0, 1)))
    return np.ascontiguousarray(bits).view(np.uint16)


def distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(1, dtype=np.int64)


def covering_radius(sample: np.ndarray, codes: np.ndarray, k: int, coverage: float) -> int:
    """Hamming radius that holds ``coverage`` of the ``k`` nearest neighbours within the sample."""
    found = [np.zeros(1, np.int64)]
    for i in range(0, len(sample), max(1, len(sample) // 500)):
        scores = sample @ sample[i]
        scores[i] = -np.inf
        found.append(distances(codes[np.argsort(-scores)[: min(k, len(sample) - 1)]], codes[i]))
    return int(np.quantile(np.concatenate(found), coverage, method="higher"))


class CodeIndex:
    """One index per 16-bit part: row numbers ordered by the part's value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.parts = []
        for part in codes.T:
            order = np.argsort(part, kind="stable")
            values, first = np.unique(part[order], return_index=True)
            self.parts.append((order, values, np.append(first, len(order))))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose codes lie within ``radius`` of ``code``, all of them."""
        met = np.zeros(len(self.codes), bool)
        for value, (order, values, first) in zip(code, self.parts):
            near = np.bitwise_count(values ^ value) <= radius // len(self.parts)
            met[order[np.repeat(near, np.diff(first))]] = True
        rows = np.flatnonzero(met)
        return rows[distances(self.codes[rows], code) <= radius]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of each block as two binary values: ids and vectors."""
    for batch in batches:
        block = batch.column("block").to_numpy(zero_copy_only=False)
        ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
        vectors = batch.column("embedding").flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        names = np.unique(block)
        own = [np.flatnonzero(block == name) for name in names]
        columns = [pa.array(names), pa.array([ids[x].tobytes() for x in own], pa.binary()), pa.array([vectors[x].tobytes() for x in own], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["block", "ids", "vectors"])


def _searcher(shared, k: int) -> Callable[[pa.Table], pa.Table]:
    def unpack(ids: pa.Scalar, vectors: pa.Scalar, width: int) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.frombuffer(b"".join(ids.as_py()), np.int64),
            np.frombuffer(b"".join(vectors.as_py()), np.float64).reshape(-1, width),
        )

    def search(visit: pa.Table) -> pa.Table:
        rotation, radius = shared.value
        ids, vectors = unpack(visit["ids"][0], visit["vectors"][0], len(rotation))
        query_ids, queries = unpack(visit["query_ids"][0], visit["queries"][0], len(rotation))
        index, found = CodeIndex(binary_codes(vectors, rotation)), []
        for query_id, query, code in zip(query_ids, queries, binary_codes(queries, rotation)):
            reach = radius
            rows = index.within(code, reach)
            while len(rows) <= k and reach < PART_BITS * len(code):
                reach += len(code)
                rows = index.within(code, reach)
            rows = rows[ids[rows] != query_id]
            scores = vectors[rows] @ query
            best = np.lexsort((ids[rows], -scores))[:k]
            found.append((np.full(len(best), query_id), ids[rows[best]], scores[best]))
        return pa.table([pa.array(np.concatenate(x)) for x in zip(*found)], names=["query_id", "vec_id", "score"])

    return search


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, sample_size: int = SAMPLE_SIZE, coverage: float = COVERAGE
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` vectors of largest inner product for each query.

    Both tables have ``vec_id`` (a whole number) and ``embedding`` (an array of numbers); a query
    is never its own neighbour.
    """
    spark = vectors.sparkSession
    usable = F.expr("forall(embedding, x -> x is not null and abs(x) < double('Infinity')) and exists(embedding, x -> x <> 0)")
    clean = lambda df: df.select(F.col("vec_id").cast("bigint"), "embedding").filter(usable).filter("vec_id is not null")
    rows = clean(vectors).orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).collect()
    if not rows:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    lengths, counts = np.unique([len(r.embedding) for r in rows], return_counts=True)
    width = int(lengths[counts.argmax()])
    sample = np.array([r.embedding for r in rows if len(r.embedding) == width], np.float64)
    rotation = learn_rotation(sample)
    radius = covering_radius(sample, binary_codes(sample, rotation), k, coverage)
    shared = spark.sparkContext.broadcast((rotation, radius))

    def blocks(df: DataFrame, size: int, names: tuple[str, str]) -> DataFrame:
        n = max(1, -(-df.count() // size))
        dealt = df.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n)))
        packed = dealt.mapInArrow(_pack, "block bigint, ids binary, vectors binary").groupBy("block")
        return packed.agg(*(F.collect_list(F.struct("ids", "vectors")).alias("x"),)).select(
            F.col("block").alias(f"{names[0]}_block"), F.col("x.ids").alias(names[0]), F.col("x.vectors").alias(names[1]), F.lit(n).alias("n")
        )

    same = Window.partitionBy("embedding").orderBy("vec_id")
    fitting = F.size("embedding") == width
    kept = clean(vectors).filter(fitting).withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1)
    shards = checkpoint_frame(blocks(checkpoint_frame(kept.drop("copy")), SHARD_ROWS, ("ids", "vectors")))
    asked = blocks(clean(queries).filter(fitting), QUERY_BLOCK, ("query_ids", "queries")).drop("n")
    n_shards = shards.select("n").first()[0]
    visits = asked.withColumn("ids_block", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)).cast("array<bigint>")))
    visits = visits.join(shards, "ids_block").groupBy("ids_block", "query_ids_block")
    found = visits.applyInArrow(_searcher(shared, k), "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
