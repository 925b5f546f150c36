"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

A document is the set of its distinct five-word shingles, words being runs of
non-blank characters with A-Z lower-cased.  Two documents are linked when their sets
share at least 75 % of their union; groups are the connected components of the links.

The steps:

1. One pass over the texts takes 128 minima per set.  Bands of four minima become
   bucket keys; of every minimum only the low two bits are kept, packed into four longs.
2. Documents with equal sets collapse to their smallest id.
3. In each bucket the smallest document is compared with the others, so a bucket of n
   documents gives n pairs.  Counting equal low bits and correcting for chance
   collisions estimates the similarity; pairs that may reach the threshold are
   confirmed on the full sets.
4. Links still missing can only join different groups of one bucket.  In small buckets all
   such pairs are estimated and confirmed the same way.  Large ones, as a passage in
   thousands of documents makes them, are compared exactly in blocks that return links only.

A pair at the threshold shares no bucket with a chance of 5 in a million, and is
misjudged by the estimate with one of 3 in ten million.

Defined cases: null and blank texts have empty sets and are linked with nothing; fewer
than five words make one shingle; rows that repeat a ``doc_id`` keep one row each;
rows without a ``doc_id`` are linked with nothing and kept.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxspark.llm.components import connected_components
from wxspark.llm.id_filter import rows_with_ids
from wxspark.llm.words import byte_class, groups, mix, shingles, split_words, text_buffer
from wxspark.session import checkpoint_frame

SHINGLE_WORDS = 5
#: Least share of the union, in hundredths.
SIMILARITY = 75
BANDS, BAND_ROWS = 32, 4
HASHES = BANDS * BAND_ROWS
#: Equal two-bit values that a pair at the threshold has at least, five deviations below the mean.
_AT_THRESHOLD = 0.25 + 0.75 * SIMILARITY / 100
LEAST_EQUAL = int(HASHES * _AT_THRESHOLD - 5 * (HASHES * _AT_THRESHOLD * (1 - _AT_THRESHOLD)) ** 0.5)
#: Documents of a bucket up to this size are compared as pairs, those of larger ones block by block.
LARGE_BUCKET = 64
BLOCK_SETS = 256
CODES = ["code0", "code1", "code2", "code3"]

NOT_BLANK = ~byte_class((0x09, 0x0D), (0x20, 0x20))
_FACTORS = mix(np.arange(1000, 1000 + HASHES, dtype=np.uint64)) | np.uint64(1)
_OFFSETS = mix(np.arange(5000, 5000 + HASHES, dtype=np.uint64))


def _distinct_sets(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """Sorted distinct shingle hashes of each text, a group of texts at a time."""
    data, bounds = text_buffer(texts)
    for i, j in groups(bounds):
        words = split_words(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i], NOT_BLANK)
        hashes, first = shingles(words, SHINGLE_WORDS)
        out = []
        for k in range(j - i):
            own = np.sort(hashes[first[k] : first[k + 1]])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
        yield out


def _signature_columns(sets: list[np.ndarray]) -> list[np.ndarray]:
    """Size, two set sums, four packed codes and the bucket keys of each set."""
    sizes = np.array([len(x) for x in sets], np.int64)
    full = np.flatnonzero(sizes)
    sums, codes = np.zeros((2, len(sets)), np.uint64), np.zeros((4, len(sets)), np.uint64)
    buckets = np.zeros((len(sets), BANDS), np.uint64)
    if len(full):
        items = np.concatenate([sets[k] for k in full])
        starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        for i in range(2):
            sums[i, full] = np.add.reduceat(mix(items + np.uint64(i + 1)), starts)
        minima = np.empty((HASHES, len(full)), np.uint64)
        hashed = np.empty_like(items)
        for k in range(HASHES):
            np.multiply(items, _FACTORS[k], out=hashed)
            np.add(hashed, _OFFSETS[k], out=hashed)
            minima[k] = np.minimum.reduceat(hashed, starts)
        for k in range(HASHES):
            codes[k // 32, full] |= (minima[k] & np.uint64(3)) << np.uint64(2 * (k % 32))
        for band in range(BANDS):
            key = np.full(len(full), band + 1, np.uint64)
            for row in range(BAND_ROWS):
                key = mix(key ^ minima[band * BAND_ROWS + row]) * np.uint64(0x9E3779B97F4A7C15)
            buckets[full, band] = key
    return [sizes, *sums.view(np.int64), *codes.view(np.int64), buckets.view(np.int64)]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for sets in _distinct_sets(batch.column("text")):
            *plain, buckets = _signature_columns(sets)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(buckets.ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, len(sets)), *map(pa.array, plain), lists],
                ["doc_id", "n_shingles", "sum0", "sum1", *CODES, "buckets"],
            )
            at += len(sets)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for sets in _distinct_sets(batch.column("text")):
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(sets)), lists], ["doc_id", "shingles"])
            at += len(sets)


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id``, ``shingles`` of the documents in ``ids``, and of a few others."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, shingles array<bigint>"
    return checkpoint_frame(rows_with_ids(docs.select("doc_id", "text"), ids, _full_sets, schema))


def _cross_links(block: pd.DataFrame) -> pd.DataFrame:
    """One link for every two components of a block that similar sets connect, counted exactly."""
    sizes = np.array([len(x) for x in block["shingles"]])
    rows = np.repeat(np.arange(len(block)), sizes)
    _, names, counts = np.unique(np.concatenate(list(block["shingles"])), return_inverse=True, return_counts=True)
    repeated = counts > 1
    rows, names = rows[repeated[names]], (np.cumsum(repeated) - 1)[names[repeated[names]]]
    order = np.argsort(names, kind="stable")
    rows, names = rows[order], names[order]
    shared = np.zeros((len(block), len(block)), np.float32)
    for low in range(0, int(repeated.sum()), 8192):
        at = slice(*np.searchsorted(names, [low, low + 8192]))
        holds = np.zeros((len(block), 8192), np.float32)
        holds[rows[at], names[at] - low] = 1
        shared += holds @ holds.T
    similar = 100 * shared >= SIMILARITY * (sizes[:, None] + sizes - shared)
    groups_of = pd.factorize(block["component"])[0]
    one, two = np.nonzero(similar & (groups_of[:, None] < groups_of))
    links = pd.DataFrame({"a": block["doc_id"].to_numpy()[one], "b": block["doc_id"].to_numpy()[two]})
    return links[~pd.DataFrame({"a": groups_of[one], "b": groups_of[two]}).duplicated().to_numpy()]


def _may_be_similar(left: str, right: str) -> Column:
    """Whether enough two-bit minima agree; ``left`` and ``right`` prefix the code columns."""
    unequal = F.lit(0)
    for code in CODES:
        differ = F.col(left + code).bitwiseXOR(F.col(right + code))
        either = differ.bitwiseOR(F.shiftrightunsigned(differ, 1))
        unequal = unequal + F.bit_count(either.bitwiseAND(F.lit(0x5555555555555555)))
    return unequal <= HASHES - LEAST_EQUAL


def _confirmed(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full shingle sets reach the similarity."""
    pairs = checkpoint_frame(pairs.select("a", "b").distinct())
    sets = _sets_of(docs, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")))
    both = pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b").join(
        sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a"
    )
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return checkpoint_frame(both.filter(100 * shared >= SIMILARITY * union).select("a", "b"))


def _links_in_crowds(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Links between components in large buckets (``bucket``, ``first``, ``doc_id``, ``component``).

    Large buckets that overlap form a crowd.  Its documents are dealt into blocks of about
    ``BLOCK_SETS`` sets, and every two blocks meet in one task, which returns links only.
    """
    joined = members.select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    crowds = connected_components(joined).select(F.col("node").alias("doc_id"), F.col("component").alias("crowd"))
    rows = checkpoint_frame(members.select("doc_id", "component").distinct().join(crowds, "doc_id"))
    blocks = rows.groupBy("crowd").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("n_blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks"))
    dealt = rows.join(blocks, "crowd").withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1)))
    dealt = dealt.select(
        "doc_id", "component", "crowd", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return checkpoint_frame(
        _sets_of(docs, rows).join(dealt, "doc_id").groupBy("crowd", "low", "high")
        .applyInPandas(_cross_links, f"a {id_type}, b {id_type}")
    )


def _links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``node``, ``component`` of the sets that are linked with another set."""
    codes = sets.select("doc_id", *CODES)
    banded = sets.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc_id").alias("center"))
    members = banded.join(shared.filter("n > 1").select("bucket", "center"), "bucket").filter("doc_id <> center")
    members = checkpoint_frame(members)
    centers = codes.select(F.col("doc_id").alias("center"), *(F.col(c).alias(f"center_{c}") for c in CODES))
    starred = members.select("center", "doc_id").distinct().join(codes, "doc_id").join(centers, "center")
    first = _confirmed(
        docs,
        starred.filter(_may_be_similar("", "center_")).select(F.col("center").alias("a"), F.col("doc_id").alias("b")),
    )
    grouped = connected_components(first)
    members = members.join(grouped.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    spread = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first"),
        F.min("component").alias("low"), F.max("component").alias("high"),
    )
    members = checkpoint_frame(members.join(spread.filter("low <> high"), "bucket"))
    crowd = members.filter(F.col("n") > LARGE_BUCKET)
    links = [first] if crowd.isEmpty() else [first, _links_in_crowds(docs, crowd)]
    few = members.filter(F.col("n") <= LARGE_BUCKET).select("bucket", "doc_id", "component").join(codes, "doc_id")
    other = few.select("bucket", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "component", *CODES)))
    apart = (F.col("doc_id") < F.col("other_doc_id")) & (F.col("component") != F.col("other_component"))
    pairs = few.join(other, "bucket").filter(apart & _may_be_similar("", "other_"))
    links.append(_confirmed(docs, pairs.select(F.col("doc_id").alias("a"), F.col("other_doc_id").alias("b"))))
    return connected_components(reduce(DataFrame.union, links))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``docs`` has ``doc_id`` (a number or string) and ``text``.  ``component_id`` is the
    smallest ``doc_id`` of the group; ``kept`` marks that one document of each group.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{c} bigint" for c in ("n_shingles", "sum0", "sum1", *CODES))
    table = checkpoint_frame(
        docs.select("doc_id", "text").mapInArrow(
            _signatures, f"doc_id {id_type}, {columns}, buckets array<bigint>"
        )
    )
    of_set = ["n_shingles", "sum0", "sum1"]
    first = table.filter("n_shingles > 0").groupBy(*of_set).agg(F.min("doc_id").alias("first_id"))
    sets = table.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    grouped = _links(docs, sets.dropDuplicates(["doc_id"]))
    groups_of_sets = first.join(grouped.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *of_set, F.coalesce("component", "first_id").alias("component_id")
    )
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        table.select("doc_id", *of_set)
        .join(groups_of_sets, of_set, "left")
        .select("doc_id", "n_shingles", own.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every near-duplicate group, all columns unchanged."""
    dropped = near_duplicate_groups(docs).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
