"""Incremental, reversible removal of lines that many documents share.

A :class:`LineIndex` counts in how many documents each line occurs and can both take
in documents and give them back, so a corpus can be cleaned, corrected and cleaned
again without recounting it.  It has two tables:

* ``counts``, the exact reference counts: line key and number of documents;
* ``filters``, one cuckoo filter per shard over the keys that reach ``min_documents``.
  Filters take single insertions and deletions as keys cross that count.

To clean documents, their lines are first looked up in the filters; only the few
that pass travel to the exact counts, which decide.  The filters are broadcast while
they fit in ``broadcast_bytes``; beyond it every line is looked up in the counts, with
the same result.

Lines end at ``\\n``.  A line's key is the line without ASCII white space at its ends
and with A-Z lower-cased; blank lines are never dropped.  Keys are 128-bit hashes.

Defined cases: null and empty texts are one blank line and come back as empty texts; a
line repeated inside a document counts once; rows that repeat a ``doc_id`` count as
documents of their own; rows without a ``doc_id`` are cleaned like others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.llm.words import mix
from wxspark.session import checkpoint_frame

MIN_DOCUMENTS = 10
SHARDS = 64
#: Filters hold about three bytes a key, so this covers some twenty million repeated lines.
BROADCAST_BYTES = 64 << 20

KEY = ["key_high", "key_low"]
_SLOTS = 4


class CuckooFilter:
    """Approximate set of 128-bit keys with deletion; never misses a key it holds."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, _SLOTS)

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter that holds ``keys`` (n x 2 ``uint64``), sized with room to grow."""
        buckets = 1 << max(2, int(len(keys) * 1.5 / _SLOTS).bit_length())
        while True:
            made = cls(np.zeros((buckets, _SLOTS), np.uint16))
            if made.insert(keys):
                return made
            buckets *= 2

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = (keys[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        one = keys[:, 0] & np.uint64(len(self.slots) - 1)
        return prints, one, self._other(one, prints)

    def _other(self, place: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return place ^ (mix(prints.astype(np.uint64)) & np.uint64(len(self.slots) - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, one, two = self._places(keys)
        own = prints[:, None]
        return (self.slots[one] == own).any(1) | (self.slots[two] == own).any(1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys; false when the filter is too full, which leaves it unusable."""
        turn = 0
        for fingerprint, *places in zip(*self._places(keys)):
            for place in places:
                free = np.flatnonzero(self.slots[place] == 0)
                if len(free):
                    self.slots[place, free[0]] = fingerprint
                    break
            else:
                for _ in range(500):
                    turn += 1
                    at = (place, turn % _SLOTS)
                    fingerprint, self.slots[at] = self.slots[at], fingerprint
                    place = self._other(np.array([place]), np.array([fingerprint]))[0]
                    free = np.flatnonzero(self.slots[place] == 0)
                    if len(free):
                        self.slots[place, free[0]] = fingerprint
                        break
                else:
                    return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Take out keys that were inserted."""
        for fingerprint, *places in zip(*self._places(keys)):
            for place in places:
                held = np.flatnonzero(self.slots[place] == fingerprint)
                if len(held):
                    self.slots[place, held[0]] = 0
                    break


def _line_keys(text: str | None) -> list[bytes]:
    """The 16-byte key of each line, empty for blank lines."""
    lines = (line.strip().lower() for line in (text or "").encode().split(b"\n"))
    return [xxhash.xxh3_128_digest(line) if line else b"" for line in lines]


def _as_integers(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), ">u8").astype(np.uint64).reshape(-1, 2)


def _count_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: Counter[bytes] = Counter()
        for text in batch.column("text"):
            found.update(set(_line_keys(text.as_py())))
        found.pop(b"", None)
        keys = _as_integers(list(found)).view(np.int64)
        counts = np.fromiter(found.values(), np.int64, len(found))
        yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(counts)], [*KEY, "n"])


def _shard_of(keys: np.ndarray) -> np.ndarray:
    return (keys[:, 0] >> np.uint64(32)) % np.uint64(SHARDS)


def _update_filter(old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
    """Bring one shard's filter from the keys that were frequent to those that are."""
    shard = int((keys if len(keys) else old)["shard"].iloc[0])
    own = keys[KEY].to_numpy(np.int64).view(np.uint64)
    was, now = keys["was"].to_numpy(bool), keys["now"].to_numpy(bool)
    held = None
    if len(old):
        held = CuckooFilter(np.frombuffer(old["slots"].iloc[0], np.uint16).copy())
        held.delete(own[was & ~now])
    if held is None or not held.insert(own[now & ~was]):
        held = CuckooFilter.of(own[now])
    return pd.DataFrame({"shard": [shard], "slots": [held.slots.tobytes()]})


def _suspects(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``doc_id`` and key of each distinct line that the filters let pass; all without filters."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = shared and {k: CuckooFilter(np.frombuffer(v, np.uint16)) for k, v in shared.value.items()}
        for batch in batches:
            keys, docs = [], []
            for i, text in enumerate(batch.column("text")):
                own = set(_line_keys(text.as_py())) - {b""}
                keys.extend(own)
                docs.extend([i] * len(own))
            numbers, rows = _as_integers(keys), np.array(docs, np.int64)
            if filters is not None:
                passed, shards = np.zeros(len(numbers), bool), _shard_of(numbers)
                for shard, held in filters.items():
                    at = np.flatnonzero(shards == np.uint64(shard))
                    passed[at] = held.contains(numbers[at])
                numbers, rows = numbers[passed], rows[passed]
            columns = [batch.column("doc_id").take(pa.array(rows)), *(pa.array(numbers[:, i].view(np.int64)) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *KEY])

    return find


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the lines named in ``_dropped_keys`` and count lines before and after."""
    for batch in batches:
        texts, lines, dropped = [], [], []
        for text, keys in zip(batch.column("text"), batch.column("_dropped_keys")):
            text, keys = text.as_py() or "", keys.as_py()
            n_lines = kept = text.count("\n") + 1
            if keys:
                gone = {(k["key_high"] % 2**64).to_bytes(8) + (k["key_low"] % 2**64).to_bytes(8) for k in keys}
                left = [x for x, key in zip(text.split("\n"), _line_keys(text)) if key not in gone]
                text, kept = "\n".join(left), len(left)
            texts.append(text)
            lines.append(n_lines)
            dropped.append(n_lines - kept)
        columns = {name: batch.column(name) for name in batch.schema.names if name != "_dropped_keys"}
        columns |= {"text": pa.array(texts, pa.string()), "n_lines": pa.array(lines, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


@dataclass(frozen=True)
class LineIndex:
    """Line counts of a corpus; each change returns a new index and leaves the old one valid."""

    counts: DataFrame
    filters: DataFrame
    min_documents: int = MIN_DOCUMENTS

    @classmethod
    def empty(cls, spark: SparkSession, min_documents: int = MIN_DOCUMENTS) -> LineIndex:
        counts = spark.createDataFrame([], "key_high bigint, key_low bigint, n_docs bigint")
        return cls(counts, spark.createDataFrame([], "shard bigint, slots binary"), min_documents)

    def add(self, docs: DataFrame) -> LineIndex:
        """The index with the lines of ``docs`` counted in."""
        return self._changed(docs, 1)

    def remove(self, docs: DataFrame) -> LineIndex:
        """The index without ``docs``, which must be documents it has taken in."""
        return self._changed(docs, -1)

    def _changed(self, docs: DataFrame, sign: int) -> LineIndex:
        found = docs.select("text").mapInArrow(_count_batch, "key_high bigint, key_low bigint, n bigint")
        rows = self.counts.select(*KEY, F.col("n_docs").alias("before"), F.col("n_docs").alias("after")).union(
            found.select(*KEY, F.lit(0).cast("bigint"), F.lit(sign) * F.col("n"))
        )
        counts = checkpoint_frame(rows.groupBy(*KEY).agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
        shard = F.pmod(F.shiftrightunsigned("key_high", 32), F.lit(SHARDS))
        keys = counts.select(
            shard.alias("shard"), *KEY,
            (F.col("before") >= self.min_documents).alias("was"), (F.col("after") >= self.min_documents).alias("now"),
        ).filter("was or now")
        filters = (
            self.filters.groupBy("shard")
            .cogroup(keys.groupBy("shard"))
            .applyInPandas(_update_filter, "shard bigint, slots binary")
        )
        left = counts.filter("after > 0").select(*KEY, F.col("after").alias("n_docs"))
        return LineIndex(left, checkpoint_frame(filters), self.min_documents)

    def drop_repeated_lines(self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
        """``docs`` without the lines that at least ``min_documents`` documents share.

        Columns stay as they are but for ``text``; ``n_lines`` (before) and ``n_dropped``
        are added, or replaced when ``docs`` has columns of these names.
        """
        size = self.filters.agg(F.sum(F.length("slots"))).first()[0] or 0
        shared = None
        if size <= broadcast_bytes:
            shared = docs.sparkSession.sparkContext.broadcast({r.shard: bytes(r.slots) for r in self.filters.collect()})
        id_type = docs.schema["doc_id"].dataType.simpleString()
        lines = docs.select("doc_id", "text").mapInArrow(_suspects(shared), f"doc_id {id_type}, key_high bigint, key_low bigint")
        frequent = self.counts.filter(F.col("n_docs") >= self.min_documents).select(*KEY)
        dropped = (
            lines.join(frequent, KEY)
            .groupBy(F.col("doc_id").alias("_dropped_from"))
            .agg(F.collect_set(F.struct(*KEY)).alias("_dropped_keys"))
        )
        joined = docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["_dropped_from"]), "left").drop("_dropped_from")
        schema = joined.drop("_dropped_keys").withColumns({c: F.lit(0).cast("bigint") for c in ("n_lines", "n_dropped")}).schema
        return joined.mapInArrow(_rewrite, schema)
