"""Near-duplicate documents by SimHash fingerprints, joined through a Gray-order index.

A fingerprint has a bit for each bit of the 64-bit XXH64 hashes (seed 42) of a text's
four-word shingles, set where more than half of them have it.  Words are runs of non-blank
characters with A-Z lower-cased; shingles count as often as they occur.  Fingerprints that
differ in at most ``RADIUS`` bits are linked, and groups are what links connect.

All links are found, by an index over the distinct fingerprints:

1. Fingerprints are sorted by Gray rank, in which neighbours share long bit patterns, and
   cut into blocks.  A node keeps the bits that all below it have set, and those that any has;
   where the two agree is the pattern they share.  ``FANOUT`` nodes in a row make one above.
2. The index is joined with itself from the root down.  Where two nodes' shared patterns
   already differ in more bits than allowed, all pairs below them are dropped together.
3. Blocks that are left meet in one task, which goes on the same way through runs of
   ``RUN`` fingerprints.  It returns links that join what was apart, never all pairs.

Of two fingerprints that differ in ``RADIUS`` bits, one half differs in ``RADIUS // 2`` at
most.  So there are two such indexes, each led by another half, and a pair of nodes must
also agree in the leading half.  That keeps the pairs few while the table grows.

Defined cases: null texts and texts without words have the fingerprint zero and are linked
like any other; fewer than four words make one shingle.  Rows without a ``doc_id`` get a
fingerprint and the group's id.  Rows that repeat a ``doc_id`` are judged by their own texts.
An empty table gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wxspark.llm.components import connected_components
from wxspark.llm.hot_keys import join_groups
from wxspark.session import checkpoint_frame

SHINGLE_WORDS = 4
HASH_SEED = 42
#: Most bits in which linked fingerprints differ.
RADIUS = 4
#: Fingerprints of a block, the part of the index that one task holds twice.
BLOCK = 1 << 14
RUN = 1 << 6
FANOUT = 16
#: Shingles whose bits are counted at a time, each bit in a byte, so at most 255.
_CHUNK = 255
_LEADING = 0xFFFFFFFF << 32


def fingerprint(text: str | None) -> int:
    """The 64-bit SimHash fingerprint of one text."""
    words = (text or "").encode().lower().split()
    size = min(SHINGLE_WORDS, len(words))
    n = len(words) - size + 1 if words else 0
    counts = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        own = words[at : at + _CHUNK + size - 1]
        joined = map(b" ".join, zip(*(own[i:] for i in range(size))))
        hashes = np.fromiter(map(xxh64_intdigest, joined, repeat(HASH_SEED)), np.uint64)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).view(np.uint64).reshape(-1, 8)
        counts += bits.sum(axis=0).view(np.uint8)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = np.array([fingerprint(text.as_py()) for text in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes.view(np.int64))], ["doc_id", "code"])


def gray_rank(code: Column) -> Column:
    """Where a code stands in the Gray sequence, whose neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _swap_halves(code: Column) -> Column:
    return F.shiftleft(code, 32).bitwiseOR(F.shiftrightunsigned(code, 32))


def _blocks(codes: DataFrame, n_codes: int) -> DataFrame:
    """``block``, ``codes``, ``every``, ``any``: consecutive runs of the codes in Gray order."""
    ranked = codes.select("code", gray_rank(F.col("code")).alias("rank"))
    n_parts = -(-n_codes // BLOCK)
    placed = ranked.repartitionByRange(n_parts, "rank").sortWithinPartitions("rank")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64)
        for batch in batches:
            held = np.concatenate([held, batch.column("code").to_numpy()])
            while len(held) >= BLOCK:
                yield block_of(held[:BLOCK])
                held = held[BLOCK:]
        if len(held):
            yield block_of(held)

    def block_of(own: np.ndarray) -> pa.RecordBatch:
        every, some = np.bitwise_and.reduce(own), np.bitwise_or.reduce(own)
        columns = [pa.array([own]), pa.array([every]), pa.array([some])]
        return pa.RecordBatch.from_arrays(columns, ["codes", "every", "any"])

    cut_up = placed.mapInArrow(cut, "codes array<bigint>, every bigint, any bigint")
    return checkpoint_frame(cut_up.withColumn("place", F.monotonically_increasing_id()))


def _levels(blocks: DataFrame) -> list[DataFrame]:
    """Nodes of the index from the root's children down to the blocks: ``node``, ``up``, ``every``, ``any``."""
    parts = blocks.groupBy(F.shiftright("place", 33).alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect()
    starts = np.concatenate([[0], np.cumsum([p.n for p in parts])])
    offsets = blocks.sparkSession.createDataFrame(
        [(p.part, int(s)) for p, s in zip(parts, starts)], "part bigint, start bigint"
    )
    own = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    leaf = blocks.withColumn("part", F.shiftright("place", 33)).join(offsets, "part").withColumn("node", own)
    levels, n = [checkpoint_frame(leaf.select("node", (F.col("node") / FANOUT).cast("bigint").alias("up"), "every", "any", "place"))], int(starts[-1])
    while n > FANOUT:
        n = -(-n // FANOUT)
        above = levels[-1].groupBy(F.col("up").alias("node")).agg(
            F.bit_and("every").alias("every"), F.bit_or("any").alias("any")
        )
        levels.append(checkpoint_frame(above.withColumn("up", (F.col("node") / FANOUT).cast("bigint"))))
    return levels[::-1]


def _may_be_near() -> Column:
    """Whether nodes ``a`` and ``b`` share few enough differing bits for a pair below them to be near."""
    differ = (
        F.col("a_every").bitwiseAND(F.bitwise_not("b_any")).bitwiseOR(F.col("b_every").bitwiseAND(F.bitwise_not("a_any")))
    )
    leading = F.shiftrightunsigned(differ, 32)
    return (F.bit_count(differ) <= RADIUS) & (F.bit_count(leading) <= RADIUS // 2)


def _near_blocks(levels: list[DataFrame]) -> DataFrame:
    """Pairs of blocks (``a``, ``b``, their places) that may hold near codes, found from the root down."""
    pairs = None
    for level in levels:
        place = [c for c in ("place",) if c in level.columns]
        a, b = (level.select(*(F.col(c).alias(f"{s}_{c}") for c in ("node", "up", "every", "any", *place))) for s in "ab")
        if pairs is None:
            both = a.join(b, F.col("a_up") == F.col("b_up"))
        else:
            both = pairs.join(a, F.col("a") == F.col("a_up")).join(b, F.col("b") == F.col("b_up"))
        both = both.filter((F.col("a_node") <= F.col("b_node")) & _may_be_near())
        pairs = checkpoint_frame(
            both.select(F.col("a_node").alias("a"), F.col("b_node").alias("b"), *(F.col(f"{s}_{c}") for s in "ab" for c in place))
        )
    return pairs.select(F.col("a_place").alias("a"), F.col("b_place").alias("b"))


def _runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.arange(0, len(codes), RUN)
    return starts, np.bitwise_and.reduceat(codes, starts), np.bitwise_or.reduceat(codes, starts)


def near_links(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between near codes of two blocks, or within one given twice.

    They connect whatever near pairs connect, with less than one link per code.
    """
    codes = np.concatenate([one, two]).astype(np.int64).view(np.uint64)
    first, second = codes[: len(one)], codes[len(one) :]
    same = len(one) == len(two) and bool((first == second).all())
    group = np.arange(len(codes))
    if same:
        group[len(one) :] = group[: len(one)]
    (at_a, every_a, any_a), (at_b, every_b, any_b) = _runs(first), _runs(second)
    differ = (every_a[:, None] & ~any_b) | (every_b & ~any_a[:, None])
    near = (np.bitwise_count(differ) <= RADIUS) & (np.bitwise_count(differ & np.uint64(_LEADING)) <= RADIUS // 2)
    if same:
        near = np.triu(near)
    left, right = [], []
    for i, j in zip(*np.nonzero(near)):
        a, b = at_a[i], at_b[j]
        rows, columns = np.nonzero(np.bitwise_count(first[a : a + RUN, None] ^ second[b : b + RUN]) <= RADIUS)
        rows, columns = rows + a, columns + b + len(one)
        while len(rows := rows[(apart := group[rows] != group[columns])]):
            columns = columns[apart]
            low, high = np.minimum(group[rows], group[columns]), np.maximum(group[rows], group[columns])
            _, chosen = np.unique(high, return_index=True)
            left.append(codes[rows[chosen]])
            right.append(codes[columns[chosen]])
            moved = np.arange(len(codes))
            moved[high[chosen]] = low[chosen]
            while (moved[moved] != moved).any():
                moved = moved[moved]
            group = moved[group]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *left]).view(np.int64), np.concatenate([none, *right]).view(np.int64)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for one, two in zip(batch.column("codes_a"), batch.column("codes_b")):
            links = near_links(one.values.to_numpy(), two.values.to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in links], ["a", "b"])


def _links(codes: DataFrame, n_codes: int) -> DataFrame:
    """Links (``a``, ``b``) between near codes, led by their upper half."""
    blocks = _blocks(codes, n_codes)
    pairs = _near_blocks(_levels(blocks))
    held = blocks.select("place", "codes")
    both = pairs.join(held.select(F.col("place").alias("a"), F.col("codes").alias("codes_a")), "a").join(
        held.select(F.col("place").alias("b"), F.col("codes").alias("codes_b")), "b"
    )
    return both.select("codes_a", "codes_b").mapInArrow(_compare, "a bigint, b bigint")


def simhash_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for each row of ``docs``.

    ``docs`` has ``doc_id`` (a number or string) and ``text``.  ``component_id`` is the
    smallest ``doc_id`` of the group.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    table = checkpoint_frame(docs.select("doc_id", "text").mapInArrow(_fingerprints, f"doc_id {id_type}, code bigint"))
    distinct = checkpoint_frame(table.groupBy("code").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
    n_codes = max(distinct.count(), 1)
    upper = _links(distinct, n_codes)
    lower = _links(distinct.select(_swap_halves(F.col("code")).alias("code")), n_codes)
    links = upper.union(lower.select(_swap_halves(F.col("a")).alias("a"), _swap_halves(F.col("b")).alias("b")))
    linked = connected_components(links).withColumnRenamed("node", "code")
    named = checkpoint_frame(distinct.join(linked, "code", "left").withColumn("component", F.coalesce("component", "code")))
    groups = named.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("n"))
    of_code = join_groups(named.select("component", "code", F.col("n").alias("n_docs")), checkpoint_frame(groups), ["component"])
    of_code = checkpoint_frame(of_code.select("code", "component_id", F.col("n_docs").alias("n")))
    return join_groups(table, of_code, ["code"]).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )
