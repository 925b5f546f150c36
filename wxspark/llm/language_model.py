"""Text quality as perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model over the tokens of a byte-level BPE
tokenizer: three tokens are an n-gram, so it knows which words follow each other, and no text of
any language is outside its vocabulary.  It grows with the trusted text.

Texts are encoded once and stored as compressed token ids, which stay where they are.  Blocks of
about ``BLOCK_TOKENS`` are read from these files twice.  First, each block asks for its distinct n-grams,
which are far fewer than its tokens, and tells how often trusted texts of the block have them.
The n-grams are dealt to shards by hash; a shard adds up the counts of all blocks and answers each
block.  Then the block turns the counts into probabilities and scores its texts.  Questions and
answers travel as compressed lists of sorted numbers.  So nothing the size of the model
is ever held in one place; only sums per token of the vocabulary are known everywhere.

Perplexities are per byte of text, so they do not depend on how many tokens a text is cut into.
A document passes when its perplexity is at most the ``quantile`` of good documents in its
language; a language without good documents is judged by those of all languages.  The good
documents should not be those that the model learned from: it knows their word sequences, and
would hold every other text to them.

Defined cases: null and empty texts have no perplexity and do not pass; a null language is a
language of its own; without trusted text every n-gram is equally likely and every text passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.llm import bpe
from wxspark.llm.storage import locate
from wxspark.llm.words import groups, mix
from wxspark.session import checkpoint_frame, scratch_path

ORDER = 3
#: Bits of a token in an n-gram; three tokens fit into a positive ``bigint``.
TOKEN_BITS = 21
BLOCK_TOKENS = 8 << 20
#: Bytes of text whose n-grams make up a shard, so that a task can hold them.
SHARD_BYTES = 32 << 20
QUANTILE = 0.99

_TOKEN = 2**TOKEN_BITS - 1
_PAIR = 2 ** (2 * TOKEN_BITS) - 1

Batches = Iterator[pa.RecordBatch]


def _starts(values: np.ndarray) -> np.ndarray:
    """Whether each of the grouped ``values`` is the first of its group."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def _grams(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each token, ids counted from one; zeros stand before the start of a text."""
    padded = np.zeros(len(ids) + (ORDER - 1) * (len(bounds) - 1), np.int64)
    at = np.arange(len(ids)) + np.repeat(np.arange(1, len(bounds)), np.diff(bounds)) * (ORDER - 1)
    padded[at] = ids
    padded[at] += 1
    out = np.zeros(len(ids), np.int64)
    for back in range(ORDER - 1, -1, -1):
        out = out << TOKEN_BITS | padded[at - back]
    return out


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers from zero on, compressed with the bytes of equal weight side by side."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor().compress(np.ascontiguousarray(planes))


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel().astype(np.int64)


def _pack_grams(grams: np.ndarray) -> list[bytes]:
    """Sorted n-grams as steps between their different beginnings, how many have each, and steps between last tokens."""
    new, last = _starts(grams >> TOKEN_BITS), grams & _TOKEN
    first = np.flatnonzero(new)
    steps = np.where(new, last, np.diff(last, prepend=0))
    return [_pack(x) for x in (np.diff(grams[first] >> TOKEN_BITS, prepend=0), np.diff(first, append=len(grams)), steps)]


def _unpack_grams(parts: list[bytes]) -> np.ndarray:
    beginnings, sizes, steps = map(_unpack, parts)
    first, last = np.cumsum(sizes) - sizes, np.cumsum(steps)
    return (np.cumsum(beginnings) << TOKEN_BITS).repeat(sizes) + last - (last[first] - steps[first]).repeat(sizes)


class _Block(NamedTuple):
    """Consecutive rows of a file of token ids."""

    first_row: int
    rows: pa.Table
    bounds: np.ndarray
    grams: np.ndarray


def _blocks(file: str, item_bytes: int) -> Iterator[_Block]:
    """The rows of a file in runs of about ``BLOCK_TOKENS``, the same ones on every call."""
    system, name = locate(file)
    first_row, held, size = 0, [], 0

    def block() -> _Block:
        rows = pa.Table.from_batches(held)
        texts = [x or b"" for x in rows.column("ids").to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(x) // item_bytes for x in texts], dtype=np.int64)])
        ids, grams = np.frombuffer(b"".join(texts), f"<u{item_bytes}"), np.empty(bounds[-1], np.int64)
        for i, j in groups(bounds, 1 << 20):
            grams[bounds[i] : bounds[j]] = _grams(ids[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
        return _Block(first_row, rows.drop_columns(["ids"]), bounds, grams)

    with system.open_input_file(name) as source:
        for batch in pq.ParquetFile(source).iter_batches(64, columns=["doc_id", "lang", "n_bytes", "ids"]):
            held.append(batch)
            size += batch.column("ids").nbytes // item_bytes
            if size >= BLOCK_TOKENS:
                yield block()
                first_row, held, size = first_row + sum(map(len, held)), [], 0
    if held:
        yield block()


def _dealt(grams: np.ndarray, keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of distinct ``grams`` by shard and value, and where each shard begins; equal ``keys`` share a shard."""
    order = np.argsort(grams)
    shard = (mix(keys[order].astype(np.uint64)) % np.uint64(n_shards)).astype(np.int64)
    by_shard = np.argsort(shard, kind="stable")
    return order[by_shard], np.searchsorted(shard[by_shard], np.arange(n_shards + 1))


def _ask(folder: str, item_bytes: int, n_shards: int) -> Callable[[Batches], Batches]:
    """What each block wants to know of every shard, and what it knows of the trusted texts.

    The first ``n_shards`` shards count n-grams and get each with its count in the block.  The others
    count in how many n-grams a pair of tokens comes last; they get the pairs, and the n-grams of trusted
    texts with the first token moved to the end, as pairs with the same hash then stand together.
    """

    def ask(batches: Batches) -> Batches:
        for batch in batches:
            for task, file, trusted in zip(batch["task"].to_pylist(), batch["file"].to_pylist(), batch["trusted"]):
                for part, block in enumerate(_blocks(f"{folder}/{file}", item_bytes)):
                    known = np.isin(np.arange(block.first_row, block.first_row + len(block.rows)), trusted.values.to_numpy())
                    codes, grams = pd.factorize(block.grams)
                    counts = np.bincount(codes[np.repeat(known, np.diff(block.bounds))], minlength=len(grams))
                    pairs, seen = pd.unique(grams & _PAIR), grams[counts > 0]
                    before = (seen & _PAIR) << TOKEN_BITS | seen >> 2 * TOKEN_BITS
                    order, at = _dealt(grams, grams >> TOKEN_BITS, n_shards)
                    asked = [(_pack_grams(grams[order[i:j]]), [_pack(counts[order[i:j]])]) for i, j in zip(at, at[1:])]
                    order, at = _dealt(pairs, pairs, n_shards)
                    before_order, before_at = _dealt(before, before >> TOKEN_BITS, n_shards)
                    asked += [
                        (_pack_grams(pairs[order[i:j]]), _pack_grams(before[before_order[k:m]]))
                        for i, j, k, m in zip(at, at[1:], before_at, before_at[1:])
                    ]
                    rows = [(task, file, part, shard, *lists) for shard, lists in enumerate(asked)]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["task", "file", "part", "shard", "asked", "seen"]).cast(_ASKED)

    return ask


_PLACE = [("task", pa.int32()), ("file", pa.string()), ("part", pa.int32()), ("shard", pa.int32())]
_ASKED = pa.schema([*_PLACE, ("asked", pa.list_(pa.binary())), ("seen", pa.list_(pa.binary()))])
_ANSWERED = pa.schema([*_PLACE, ("answer", pa.binary()), ("key", pa.int32()), ("sums", pa.list_(pa.int64()))])


def _found(names: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each ``wanted`` name, zero for unknown ones; ``names`` are sorted."""
    at = np.searchsorted(names, wanted)
    at[at == len(names)] = 0
    return np.where(names[at] == wanted, values[..., at], 0) if len(names) else np.zeros((*values.shape[:-1], len(wanted)), np.int64)


def _follower_sums(n: np.ndarray) -> np.ndarray:
    """For counts of n-grams: the counts, and whether they are one, two or more."""
    return np.stack([n, n == 1, n == 2, n > 2]).astype(np.int64)


def _tally(n: np.ndarray) -> list[int]:
    return [int((n == i).sum()) for i in (1, 2, 3, 4)] + [0]


def _answer(n_shards: int) -> Callable[[Batches], Batches]:
    """Answers to each block's questions, and sums over the shard; a partition is a shard.

    Sums are by last token (in how many pairs it comes last) and first token (:func:`_follower_sums`) of
    pairs.  The sums at -2 and -3 tell how many pairs and n-grams have a count of one to four.
    """

    def answer(batches: Batches) -> Batches:
        pieces = [row for batch in batches for row in zip(*(batch[c].to_pylist() for c in _ASKED.names))]
        if not pieces:
            return
        asked = [_unpack_grams(x[4]) for x in pieces]
        if pieces[0][3] < n_shards:
            seen = [_unpack(*x[5]) for x in pieces]
            codes, names = pd.factorize(np.concatenate([a[n > 0] for a, n in zip(asked, seen)]))
            n = np.bincount(codes, np.concatenate([n[n > 0] for n in seen]), len(names)).astype(np.int64)
            order = np.argsort(names)
            names, n = names[order], n[order]
            first = np.flatnonzero(_starts(names >> TOKEN_BITS))
            contexts, after = names[first] >> TOKEN_BITS, np.add.reduceat(_follower_sums(n), first, axis=1)
            keys, sums = [-3], [_tally(n)]
        else:
            names, n = np.unique(pd.unique(np.concatenate([_unpack_grams(x[5]) for x in pieces])) >> TOKEN_BITS, return_counts=True)
            first, last = names >> TOKEN_BITS, names & _TOKEN
            size = int(max(first.max(initial=0), last.max(initial=0))) + 1
            found = np.stack([np.bincount(last, minlength=size), *(np.bincount(first, x, size).astype(np.int64) for x in _follower_sums(n))])
            keys = np.flatnonzero(found.any(axis=0))
            keys, sums = [-2, *keys.tolist()], [_tally(n), *found[:, keys].T.tolist()]
        for (task, file, part, shard, _, _), wanted in zip(pieces, asked):
            reply = _found(names, n, wanted)
            if shard < n_shards:
                wanted = wanted[_starts(wanted >> TOKEN_BITS)] >> TOKEN_BITS
                reply = np.concatenate([reply, _found(contexts, after, wanted).ravel()])
            columns = {"task": [task], "file": [file], "part": [part], "shard": [shard], "answer": [_pack(reply)], "key": [None], "sums": [None]}
            yield pa.RecordBatch.from_pydict(columns, _ANSWERED)
        none = [None] * len(keys)
        yield pa.RecordBatch.from_pydict(dict.fromkeys(_ANSWERED.names, none) | {"key": keys, "sums": sums}, _ANSWERED)

    return answer


def _discounts(one: int, two: int, three: int, four: int) -> tuple[float, float, float]:
    if not (one and two and three):
        return 0.5, 1.0, 1.5
    share = one / (one + 2 * two)
    found = 1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three
    return tuple(min(max(d, 0.1), i - 0.1) for i, d in enumerate(found, 1))


def discounts(counts: DataFrame) -> tuple[float, float, float]:
    """What n-grams seen once, twice and more often give up, from how many there are of each."""
    return _discounts(*counts.agg(*(F.count_if(F.col("n") == i) for i in (1, 2, 3, 4))).first())


def _chances(n: np.ndarray, after: np.ndarray, cuts: tuple[float, float, float], lower: np.ndarray | float) -> np.ndarray:
    """The chance of n-grams with counts ``n``, given the sums over all that follow their context and the chances without its first token."""
    total, one, two, more = after
    freed = cuts[0] * one + cuts[1] * two + cuts[2] * more
    return np.where(total > 0, (n - np.array([0, *cuts])[np.minimum(n, 3)] + freed * lower) / np.maximum(total, 1), lower)


class _Shared(NamedTuple):
    """What every task knows of the model: values by token, and discounts of pairs and n-grams."""

    chances: np.ndarray
    after: np.ndarray
    pair_cuts: tuple[float, float, float]
    gram_cuts: tuple[float, float, float]


def _shared_part(sums: DataFrame, n_tokens: int, last_token: int) -> _Shared:
    """``sums`` has a ``key`` and ``sums`` for every shard and token."""
    added = checkpoint_frame(sums.groupBy("key").agg(*(F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(5))))
    by_token, tallies = np.zeros((5, last_token + 2), np.int64), {-2: (0,) * 4, -3: (0,) * 4}
    for key, *found in added.toLocalIterator():
        if key < 0:
            tallies[key] = found[:4]
        else:
            by_token[:, key] = found
    ends = by_token[0]
    chances = _chances(ends, _follower_sums(ends).sum(axis=1), discounts(added.filter("key >= 0").select(F.col("s0").alias("n"))), 1 / n_tokens)
    return _Shared(chances, by_token[1:], _discounts(*tallies[-2]), _discounts(*tallies[-3]))


def _gram_chances(grams: np.ndarray, answers: list[np.ndarray], model: _Shared) -> np.ndarray:
    """The chance of the last token of each distinct n-gram after the others, from the answers of all shards in order."""
    n_shards = len(answers) // 2
    codes, pairs = pd.factorize(grams & _PAIR)
    order, _ = _dealt(pairs, pairs, n_shards)
    n = np.empty(len(pairs), np.int64)
    n[order] = np.concatenate(answers[n_shards:])
    lower = _chances(n, model.after[:, pairs >> TOKEN_BITS], model.pair_cuts, model.chances[pairs & _TOKEN])[codes]
    order, at = _dealt(grams, grams >> TOKEN_BITS, n_shards)
    n = np.concatenate([x[: j - i] for x, i, j in zip(answers, at, at[1:])])
    after = np.concatenate([x[j - i :].reshape(4, -1) for x, i, j in zip(answers, at, at[1:])], axis=1)
    context = np.cumsum(_starts(grams[order] >> TOKEN_BITS)) - 1
    out = np.empty(len(grams))
    out[order] = _chances(n, after[:, context], model.gram_cuts, lower[order])
    return out


def _score(folder: str, item_bytes: int, shared) -> Callable[[Batches], Batches]:
    """Perplexity of each text; rows are the answers to whole files, in order of file, block and shard."""

    def score_files(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("file", "part", "answer"))))
        for file, of_file in groupby(rows, lambda row: row[0]):
            for block, (_, of_block) in zip(_blocks(f"{folder}/{file}", item_bytes), groupby(of_file, lambda row: row[1])):
                codes, grams = pd.factorize(block.grams)
                logs = np.log(_gram_chances(grams, [_unpack(row[2]) for row in of_block], shared.value))
                sums, full = np.zeros(len(block.rows)), np.diff(block.bounds) > 0
                sums[full] = np.add.reduceat(logs[codes], block.bounds[:-1][full])
                sizes = block.rows["n_bytes"].to_numpy()
                with np.errstate(invalid="ignore"):
                    mean = sums / sizes
                yield from block.rows.append_column("perplexity", pa.array(np.exp(-mean), mask=sizes == 0)).to_batches()

    return score_files


def score(docs: DataFrame, trusted: DataFrame, tokenizer_file: str, good: DataFrame | None = None, quantile: float = QUANTILE) -> DataFrame:
    """``doc_id``, ``lang``, ``n_bytes``, ``perplexity``, ``threshold`` and ``kept`` of every document.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``trusted`` has the ``doc_id`` of texts to learn from,
    ``good`` that of the texts which set the threshold; by default they are the trusted ones.
    """
    spark, encoded, answered = docs.sparkSession, *(scratch_path(docs.sparkSession, x) for x in ("token-ids", "n-gram-counts"))
    vocabularies = bpe.load_vocabulary(tokenizer_file)
    last_token = max(max(x.values(), default=0) for x in vocabularies)
    item_bytes = 2 if last_token < 2**16 else 4
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"))
    ids = bpe.encode(sized, tokenizer_file, keep=("lang", "n_bytes"), item_bytes=item_bytes).withColumn("task", F.spark_partition_id())
    ids.write.option("parquet.compression.codec.zstd.level", 9).option("parquet.page.size", 8 << 20).parquet(encoded, compression="zstd")
    texts, trusted = spark.read.parquet(encoded), trusted.select("doc_id").distinct()
    good = trusted if good is None else good.select("doc_id").distinct()
    n_bytes, last_task = texts.agg(F.coalesce(F.sum("n_bytes"), F.lit(0)), F.coalesce(F.max("task"), F.lit(0))).first()
    n_shards, n_tasks = n_bytes // SHARD_BYTES + 1, last_task + 1

    places = texts.select("doc_id", "task", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    known = places.join(trusted.withColumn("known", F.lit(True)), "doc_id", "left")
    files = known.groupBy("task", "file").agg(F.collect_list(F.when(F.col("known"), F.col("row"))).alias("trusted"))
    schema = "task int, file string, part int, shard int"
    asked = files.repartitionById(n_tasks, "task").mapInArrow(_ask(encoded, item_bytes, n_shards), f"{schema}, asked array<binary>, seen array<binary>")
    answers = asked.repartitionById(2 * n_shards, "shard").mapInArrow(_answer(n_shards), f"{schema}, answer binary, key int, sums array<bigint>")
    answers.write.parquet(answered, compression="zstd")
    answers = spark.read.parquet(answered)
    shared = spark.sparkContext.broadcast(_shared_part(answers.filter("key is not null"), sum(map(len, vocabularies)), last_token))
    by_file = answers.filter("file is not null").repartitionById(n_tasks, "task").sortWithinPartitions("file", "part", "shard")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    scored = by_file.select("file", "part", "answer").mapInArrow(
        _score(encoded, item_bytes, shared), f"doc_id {id_type}, lang string, n_bytes bigint, perplexity double"
    )
    scored = checkpoint_frame(scored)
    bound = F.percentile_approx("perplexity", quantile, 10_000).alias("threshold")
    known = scored.join(good, "doc_id", "left_semi")
    overall = known.agg(bound).first()[0]
    by_language = known.groupBy(F.col("lang").alias("of_lang")).agg(bound)
    limit = F.coalesce("threshold", F.lit(overall), F.lit(float("inf")))
    judged = scored.join(F.broadcast(by_language) if by_language.count() <= 10_000 else by_language, scored["lang"].eqNullSafe(F.col("of_lang")), "left")
    judged = judged.withColumn("threshold", limit)
    return judged.select(
        "doc_id", "lang", "n_bytes", "perplexity", "threshold", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)).alias("kept")
    )
