"""Benchmark decontamination: find test passages in training documents.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
Every 13 consecutive words of a benchmark item are a window; a shorter item is one
window as a whole.  The windows are broadcast as a hash set, each document's word
windows are looked up in it, and every hit is verified on the words themselves.

A document is contaminated when at least one word in twenty lies in a hit.

The benchmark reaches the driver and the executors in blocks of about ``block_chars``
characters.  Usual benchmarks fit in one.  With more, the documents and their hits so far
are stored between blocks, so that one block is in memory at a time.

Defined cases: null and empty texts have no words and no hits; a null ``item_id`` marks
words but is not listed; items that share an id count once; an empty benchmark hits nothing.
Every document is judged by its own text, so null and repeated ``doc_id`` make no difference.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.llm.words import (
    Words,
    byte_class,
    groups,
    split_words,
    text_buffer,
    window_hashes,
)
from wxspark.session import checkpoint_frame

WINDOW_WORDS = 13
#: A document is contaminated when hits cover at least one word in this many.
CONTAMINATED_SHARE = 20
BLOCK_CHARS = 2_000_000

WORD_BYTES = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_PROBE_BITS = 20


def _word_text(data: bytes, words: Words, start: int, size: int) -> bytes:
    spans = zip(words.starts[start : start + size], words.ends[start : start + size])
    return b" ".join(data[i:j] for i, j in spans).lower()


def benchmark_windows(items: list[tuple[str | None, str | None]]) -> dict[int, dict[int, list]]:
    """Windows of ``(item_id, text)`` rows: by word count and hash, ``(words, item_id)`` each."""
    found: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
    data, bounds = text_buffer(pa.array([text for _, text in items], pa.string()))
    for (item_id, _), low, high in zip(items, bounds[:-1], bounds[1:]):
        words = split_words(data[low:high], np.array([0, high - low]), WORD_BYTES)
        size = min(WINDOW_WORDS, len(words.hashes))
        if size:
            for at, value in zip(*window_hashes(words, size)):
                own = (_word_text(data[low:high].tobytes(), words, at, size), item_id)
                if own not in found[size][int(value)]:
                    found[size][int(value)].append(own)
    return {size: dict(windows) for size, windows in found.items()}


def _hits(data: np.ndarray, words: Words, windows: dict, probes: dict) -> Iterator[tuple[int, int, list]]:
    """Start word, word count and item ids of each verified window in a group of texts."""
    raw = None
    for size, by_hash in windows.items():
        at, hashes = window_hashes(words, size)
        maybe = np.flatnonzero(probes[size][hashes >> np.uint64(64 - _PROBE_BITS)])
        for start, value in zip(at[maybe].tolist(), hashes[maybe].tolist()):
            if value in by_hash:
                raw = data.tobytes() if raw is None else raw
                text = _word_text(raw, words, start, size)
                if ids := [item for own, item in by_hash[value] if own == text]:
                    yield start, size, ids


def _scanner(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the hits of one benchmark block to ``hit_words`` and ``hit_items``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, probes = shared.value, {}
        for size, by_hash in windows.items():
            probes[size] = np.zeros(1 << _PROBE_BITS, bool)
            probes[size][np.fromiter(by_hash, np.uint64) >> np.uint64(64 - _PROBE_BITS)] = True
        for batch in batches:
            data, bounds = text_buffer(pc.struct_field(batch.column("document"), "text"))
            counts, spans, items = [], batch.column("hit_spans").to_pylist(), batch.column("hit_items").to_pylist()
            for i, j in groups(bounds):
                part = data[bounds[i] : bounds[j]]
                words = split_words(part, bounds[i : j + 1] - bounds[i], WORD_BYTES)
                counts.append(np.diff(words.first))
                for start, size, ids in _hits(part, words, windows, probes):
                    doc = int(np.searchsorted(words.first, start, "right")) - 1
                    low, text_at = int(words.first[doc]), int(bounds[i + doc] - bounds[i])
                    last = start + size - 1
                    spans[i + doc].append({
                        "word": start - low, "words": size,
                        "byte": int(words.starts[start]) - text_at, "end": int(words.ends[last]) - text_at,
                    })
                    items[i + doc].extend(x for x in ids if x is not None)
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns["n_words"] = pa.array(np.concatenate(counts) if counts else [], pa.int64())
            columns["hit_spans"] = pa.array([_merged(x) for x in spans], batch.schema.field("hit_spans").type)
            columns["hit_items"] = pa.array([sorted(set(x)) for x in items], batch.schema.field("hit_items").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return scan


def _merged(spans: list[dict]) -> list[dict]:
    """Overlapping and adjoining word spans as one."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda x: x["word"]):
        if out and span["word"] <= out[-1]["word"] + out[-1]["words"]:
            last = out[-1]
            last["words"] = max(last["words"], span["word"] + span["words"] - last["word"])
            last["end"] = max(last["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple]]:
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if size >= block_chars:
            yield block
            block, size = [], 0
        block.append(tuple(row))
        size += len(row[1] or "")
    yield block


def _with_hits(docs: DataFrame, benchmark: DataFrame, block_chars: int) -> DataFrame:
    """Every row of ``docs`` as the struct ``document``, next to what of ``benchmark`` its text holds."""
    span = "array<struct<word: bigint, words: bigint, byte: bigint, end: bigint>>"
    found = docs.select(
        F.struct("*").alias("document"), F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast(span).alias("hit_spans"), F.array().cast("array<string>").alias("hit_items"),
    )
    shared = None
    for block in _blocks(benchmark, block_chars):
        if shared:
            found = checkpoint_frame(found)
            shared.unpersist()
        shared = docs.sparkSession.sparkContext.broadcast(benchmark_windows(block))
        found = found.mapInArrow(_scanner(shared), found.schema)
    covered = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda total, x: total + x["words"])
    return found.withColumn("n_hit", covered).withColumn(
        "contaminated", F.expr(f"n_hit > 0 and {CONTAMINATED_SHARE} * n_hit >= n_words")
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id``, ``text`` and what of ``benchmark`` each document holds.

    Adds ``n_words``, ``hit_spans`` (merged runs of hit words: ``word``, ``words`` and the
    UTF-8 bytes from ``byte`` to ``end``), ``hit_items`` (sorted distinct ids), ``n_hit``
    and ``contaminated``.
    """
    found = _with_hits(docs.select("doc_id", "text"), benchmark, block_chars)
    return found.select("document.*", "n_words", "hit_spans", "hit_items", "n_hit", "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` without contaminated documents, all columns unchanged."""
    return _with_hits(docs, benchmark, block_chars).filter("not contaminated").select("document.*")


def remove_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every document, with the hit words cut out."""
    raw = F.encode("text", "UTF-8")
    starts = F.concat(F.array(F.lit(0).cast("bigint")), F.transform("hit_spans", lambda x: x["end"]))
    ends = F.concat(F.transform("hit_spans", lambda x: x["byte"]), F.array(F.length(raw).cast("bigint")))
    pieces = F.transform(
        F.arrays_zip(starts.alias("low"), ends.alias("high")),
        lambda x: F.decode(F.substring(raw, (x["low"] + 1).cast("int"), (x["high"] - x["low"]).cast("int")), "UTF-8"),
    )
    cut = F.when(F.size("hit_spans") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))
    return find_contamination(docs, benchmark).select("doc_id", cut.alias("text"))
