"""Byte-level BPE encoding that encodes text shared between documents once.

Texts are cut where a rolling hash of the last 16 bytes says so, so equal passages
fall into equal chunks wherever they stand.  Each task keeps the token ids of the chunks
it has met and looks repeated ones up.

A cut may fall inside a word, where the ids of two chunks do not add up to those of the
text.  Around every cut the join is therefore widened on both sides to the next place
where both ways of encoding agree (a blank between two ASCII letters, which always
separates tokens), and the text in between is encoded anew.  The ids equal those of the
whole text.

Tokenizer files are JSON files of the ``tokenizers`` library that hold a byte-level BPE
without normalisation.  The driver reads the file and ships its contents, so executors
need no copy.  Special tokens written out in a text become their own ids, as that library does.

Defined cases: null and empty texts have no ids and decode to empty texts; ids that are
not valid UTF-8 together decode with replacement characters; null or repeated ``doc_id``
values pass through; other columns are ignored unless they are to be kept.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.llm.words import byte_class, groups, powers, text_buffer, word_sums

#: Words, numbers, signs and white space are merged apart; the split rule of this tokenizer family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WINDOW_BYTES = 16
#: A cut follows one position in 2**10 on average.
CUT_BITS = 10
#: Token ids a task keeps for reuse; four bytes each.
KEPT_IDS = 8_000_000

_LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A))


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_vocabulary(tokenizer_file: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of ordinary tokens, as bytes, and of special tokens."""
    with open(tokenizer_file, encoding="utf-8") as source:
        content = json.load(source)
    split = content["pre_tokenizer"] or {}
    if content["model"]["type"] != "BPE" or content["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"]:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    special = {x["content"]: x["id"] for x in content["added_tokens"]}
    letters = _byte_letters()
    vocabulary = content["model"]["vocab"]
    merged = [vocabulary["".join(x if isinstance(x, list) else x.split(" "))] for x in content["model"]["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError(f"{tokenizer_file} does not number its tokens in merge order")
    return {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}, special


class ChunkEncoder:
    """Encodes texts with reuse of the chunks seen before."""

    def __init__(self, vocabulary: dict[bytes, int], special: dict[str, int]):
        self.codec = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens=special)
        self.special = set(special)
        self.kept: dict[bytes, np.ndarray] = {}
        self.n_kept = 0

    def encode_whole(self, raw: bytes) -> np.ndarray:
        ids = self.codec.encode(raw.decode(), allowed_special=self.special, disallowed_special=())
        return np.array(ids, np.int32)

    def _encode_chunk(self, raw: bytes) -> np.ndarray:
        key = xxhash.xxh3_128_digest(raw)
        ids = self.kept.get(key)
        if ids is None:
            ids = self.encode_whole(raw)
            if self.n_kept + len(ids) > KEPT_IDS:
                self.kept.clear()
                self.n_kept = 0
            self.kept[key] = ids
            self.n_kept += len(ids)
        return ids

    def encode_group(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """Ids of each text; ``bounds`` are offsets into ``data``."""
        raw, sums = data.tobytes(), word_sums(data)
        at = np.arange(WINDOW_BYTES, len(data) + 1)
        rolling = (sums[at] - sums[at - WINDOW_BYTES]) * powers(len(sums))[1][at - WINDOW_BYTES]
        cuts = at[rolling >> np.uint64(64 - CUT_BITS) == 0]
        agreed = np.flatnonzero((data[1:-1] == 0x20) & _LETTER[data[:-2]] & _LETTER[data[2:]]) + 1
        before = np.searchsorted(agreed, cuts, "right") - 1
        after = np.searchsorted(agreed, cuts)
        edges = np.concatenate([[-1], agreed, [len(data) + 1]])
        left, right = edges[before + 1], edges[after + 1]
        first = np.searchsorted(cuts, bounds)
        for low, high, i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), first[:-1], first[1:]):
            ids, start = [], low
            for a, b in zip(left[i:j].tolist(), right[i:j].tolist()):
                if a > start and b < high:
                    ids.append(self._encode_chunk(raw[start:a]))
                    if b > a:
                        ids.append(self.encode_whole(raw[a:b]))
                    start = b
            if start < high:
                ids.append(self._encode_chunk(raw[start:high]))
            yield np.concatenate(ids) if ids else np.zeros(0, np.int32)


def _packed(ids: np.ndarray, offsets: np.ndarray, item_bytes: int) -> pa.Array:
    """Each text's ids as the bytes of little-endian numbers."""
    if len(ids) and ids.max() >= 256**item_bytes:
        raise ValueError(f"token ids must be numbers that fit into {item_bytes} bytes")
    data = pa.py_buffer(ids.astype(f"<u{item_bytes}").tobytes())
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64) * item_bytes), data]).cast(pa.binary())


def _encoder(shared, keep: tuple[str, ...] = (), item_bytes: int | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(*shared.value)
        for batch in batches:
            data, bounds = text_buffer(batch.column("text"))
            for i, j in groups(bounds):
                ids = list(encoder.encode_group(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]))
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                if item_bytes:
                    lists = _packed(np.concatenate(ids), offsets, item_bytes)
                else:
                    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                kept = [batch.column(c).slice(i, j - i) for c in ("doc_id", *keep)]
                yield pa.RecordBatch.from_arrays([*kept, lists], ["doc_id", *keep, "ids"])

    return encode_batches


def encode(docs: DataFrame, tokenizer_file: str, keep: tuple[str, ...] = (), item_bytes: int | None = None) -> DataFrame:
    """``doc_id``, the columns to ``keep`` and ``ids`` (``array<int>``) of every row of ``docs`` (``doc_id``, ``text``).

    With ``item_bytes``, ``ids`` is ``binary``: little-endian numbers of so many bytes, which are smaller to store.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(tokenizer_file))
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in ("doc_id", *keep))
    return docs.select("doc_id", *keep, "text").mapInArrow(_encoder(shared, keep, item_bytes), f"{schema}, ids {'binary' if item_bytes else 'array<int>'}")


def _decoder(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordinary, special = shared.value
        names = {i: token for token, i in ordinary.items()} | {i: token.encode() for token, i in special.items()}
        tokens = [names.get(i, b"") for i in range(max(names) + 1)]
        for batch in batches:
            texts = [b"".join([tokens[i] for i in ids.as_py() or ()]).decode("utf-8", "replace") for ids in batch.column("ids")]
            columns = {name: batch.column(name) for name in batch.schema.names} | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return decode_batches


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` decoded from them, in one pass over the texts."""
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(tokenizer_file))
    there, back = _encoder(shared), _decoder(shared)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, ids array<int>, text string"
    return docs.select("doc_id", "text").mapInArrow(lambda batches: back(there(batches)), schema)


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """``tokens`` with the ``text`` that each row's ``ids`` stand for."""
    shared = tokens.sparkSession.sparkContext.broadcast(load_vocabulary(tokenizer_file))
    return tokens.mapInArrow(_decoder(shared), tokens.withColumn("text", F.lit("")).schema)
