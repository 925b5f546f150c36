"""Token sequences in training order, in files that are read front to back.

Documents are lists of token ids, or their bytes, as :func:`wxspark.llm.bpe.encode` gives them.
They are laid end to end as one stream, each followed by an end token, and the stream is cut into sequences of ``sequence_tokens``.  A keyed Feistel permutation gives
every sequence its slot in the training order: it is a bijection on the next power of
four, and values beyond the last sequence walk on through it until they fall inside.  Any
task can therefore compute any slot, and no sort decides the order.

Slots are divided into ranges; one task sorts and writes one range as a shard of fixed
stride, with every id as a little-endian number of ``item_bytes``.  Slot s stands in shard ``s // shard_sequences`` at byte
``(s % shard_sequences) * sequence_tokens * item_bytes``, so training reads files in order
and resumes at any slot with one seek.  A shard appears under its name only when complete.

Defined cases: null and empty lists are a lone end token; null ids and ids too large for
``item_bytes`` are refused; the last sequence is filled up
with end tokens; an empty table writes nothing; null or repeated document ids are kept as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from wxspark.llm.storage import locate, read_range
from wxspark.llm.words import mix

SEQUENCE_TOKENS = 2048
#: Sequences in a shard; 64 MB of four-byte ids.
SHARD_SEQUENCES = 8192
#: Room for the ids of any vocabulary; two bytes hold those of up to 65,536 tokens.
ITEM_BYTES = 4


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Slot of each sequence number under ``key``: a bijection on ``range(n)``."""
    half = np.uint64(max(1, (int(n - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(4, dtype=np.uint64) + np.uint64(4 * key % 2**64))
    slots = index.astype(np.uint64)
    left_out = np.arange(len(slots))
    while len(left_out):
        left, right = slots[left_out] >> half, slots[left_out] & low
        for own in keys:
            left, right = right, left ^ (mix(right ^ own) & low)
        slots[left_out] = (left << half) | right
        left_out = left_out[slots[left_out] >= np.uint64(n)]
    return slots.astype(np.int64)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total += int(batch.column("n").to_numpy().sum()) + len(batch)
    yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "n": [total]})


def _packed(lists: pa.Array, end_token: int, item_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all lists end to end as fixed-width numbers, each list with its end token, and the lists' lengths."""
    if pa.types.is_binary(lists.type):
        sizes = pc.fill_null(pc.binary_length(lists), 0).to_numpy().astype(np.int64)
        if (sizes % item_bytes).any():
            raise ValueError(f"token ids must take {item_bytes} bytes each")
        ids = np.frombuffer(b"".join(x.as_buffer() for x in lists.drop_null()), f"<u{item_bytes}")
        return np.insert(ids, np.cumsum(sizes // item_bytes), end_token), sizes // item_bytes + 1
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ids = lists.flatten()
    if ids.null_count or len(ids) and not 0 <= pc.min(ids).as_py() <= pc.max(ids).as_py() < 256**item_bytes:
        raise ValueError(f"token ids must be numbers that fit into {item_bytes} bytes")
    return np.insert(ids.to_numpy().astype(f"<u{item_bytes}"), np.cumsum(sizes), end_token), sizes + 1


def _cutter(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The stream cut at sequence ends, compressed, with the documents that each part holds.

    Documents that share a sequence travel as one part: short texts hardly compress alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, n_sequences, length, key, end_token, item_bytes = shared.value
        pack = zstandard.ZstdCompressor().compress
        part = TaskContext.get().partitionId()
        at, end = starts[part]
        for batch in batches:
            if not len(batch):
                continue
            stream, sizes = _packed(batch.column("ids"), end_token, item_bytes)
            first = at + np.concatenate([[0], np.cumsum(sizes)])
            n_pieces = (first[1:] - 1) // length - first[:-1] // length + 1
            doc = np.repeat(np.arange(len(batch)), n_pieces)
            number = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
            sequence = first[doc] // length + number
            low = np.maximum(sequence * length, first[doc])
            high = np.minimum((sequence + 1) * length, first[doc + 1])
            own, begins = np.unique(sequence, return_index=True)
            offsets = pa.array(np.append(begins, len(doc)), pa.int32())
            cuts = np.append(low[begins], first[-1]) - at
            tokens = [pack(stream[i:j].tobytes()) for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
            lists = (batch.column("doc_id").take(pa.array(doc)), pa.array(low - first[doc]), pa.array(high - low))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(permute(own, n_sequences, key)), pa.array(low[begins] - own * length), pa.array(tokens, pa.binary()),
                    *(pa.ListArray.from_arrays(offsets, values) for values in lists),
                ],
                ["slot", "position", "tokens", "doc_id", "doc_token", "n_tokens"],
            )
            at = int(first[-1])
        if at != end:
            raise RuntimeError("the documents changed between two reads; write them to a table first")

    return cut


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def _writer(folder: str, length: int, shard_sequences: int, end_item: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes sorted parts to their shards and passes on where each document's pieces went."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = locate(folder)
        system.create_dir(root, recursive=True)
        item_bytes, unpack = len(end_item), zstandard.ZstdDecompressor().decompress
        shard, sink, written, name = -1, None, 0, ""

        def close() -> None:
            if sink is not None:
                sink.write(end_item * (-(written // item_bytes) % length))
                sink.close()
                system.move(name, shard_path(root, shard))

        for batch in batches:
            slots = batch.column("slot").to_numpy()
            offsets = (slots % shard_sequences * length + batch.column("position").to_numpy()) * item_bytes
            for own, offset, packed in zip((slots // shard_sequences).tolist(), offsets.tolist(), batch.column("tokens")):
                if own != shard:
                    close()
                    shard, written = own, 0
                    name = f"{shard_path(root, shard)}.{uuid.uuid4().hex}"
                    sink = system.open_output_stream(name, compression=None)
                tokens = unpack(packed.as_buffer())
                sink.write(end_item * ((offset - written) // item_bytes))
                sink.write(tokens)
                written = offset + len(tokens)
            n_pieces = pc.list_value_length(batch.column("doc_id")).to_numpy()
            doc_id, doc_token, n_tokens = (batch.column(c).flatten() for c in ("doc_id", "doc_token", "n_tokens"))
            before = np.cumsum(n_tokens.to_numpy()) - n_tokens.to_numpy()
            before -= np.repeat(before[np.cumsum(n_pieces) - n_pieces], n_pieces)
            slots = np.repeat(slots, n_pieces)
            columns = (
                slots, np.repeat(batch.column("position").to_numpy(), n_pieces) + before, n_tokens,
                slots // shard_sequences, np.repeat(offsets, n_pieces) + before * item_bytes,
            )
            yield pa.RecordBatch.from_arrays(
                [doc_id, doc_token, *map(pa.array, columns)],
                ["doc_id", "doc_token", "slot", "position", "n_tokens", "shard", "shard_offset"],
            )
        close()

    return write


def write_shards(
    docs: DataFrame, folder: str, end_token: int, key: int = 0,
    sequence_tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES, item_bytes: int = ITEM_BYTES,
) -> DataFrame:
    """Write the token ids of ``docs`` (``doc_id``, ``ids``) as shards under ``folder``.

    ``ids`` are numbers, or ``binary`` with ``item_bytes`` for each.

    Returns where every piece of a document went: ``doc_id``, ``doc_token`` (its first
    token's place in the document), ``slot``, ``position`` in the sequence, ``n_tokens``, ``shard`` and
    ``shard_offset`` in bytes.  Shards are written when the result is computed.  ``docs`` must be a stored
    table, as it is read twice and both reads must see the same order.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "ids")
    if docs.schema["ids"].dataType == BinaryType():
        size = F.coalesce(F.octet_length("ids") / item_bytes, F.lit(0)).cast("int")
    else:
        size = F.greatest(F.size("ids"), F.lit(0))
    n_ids = docs.select(size.alias("n"))
    sizes = sorted(map(tuple, n_ids.mapInArrow(_sizes, "part bigint, n bigint").collect()))
    starts, total = {}, 0
    for part, n in sizes:
        starts[part] = (total, total + n)
        total += n
    n_sequences = max(1, -(-total // sequence_tokens))
    shared = spark.sparkContext.broadcast((starts, n_sequences, sequence_tokens, key, end_token, item_bytes))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    held = f"doc_id array<{id_type}>, doc_token array<bigint>, n_tokens array<bigint>"
    parts = docs.mapInArrow(_cutter(shared), f"slot bigint, position bigint, tokens binary, {held}")
    n_shards = -(-n_sequences // shard_sequences)
    shard = F.floor(F.col("slot") / shard_sequences).cast("int")
    ordered = parts.repartitionById(n_shards, shard).sortWithinPartitions("slot", "position")
    write = _writer(folder, sequence_tokens, shard_sequences, end_token.to_bytes(item_bytes, "little"))
    place = f"doc_id {id_type}, doc_token bigint, slot bigint, position bigint"
    return ordered.mapInArrow(write, f"{place}, n_tokens bigint, shard bigint, shard_offset bigint")


def read_sequences(
    folder: str, first_slot: int, n_slots: int,
    sequence_tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES, item_bytes: int = ITEM_BYTES,
) -> Iterator[np.ndarray]:
    """The sequences from ``first_slot`` on, in training order."""
    for slot in range(first_slot, first_slot + n_slots):
        size = sequence_tokens * item_bytes
        yield np.frombuffer(read_range(shard_path(folder, slot // shard_sequences), slot % shard_sequences * size, size), f"<u{item_bytes}")
