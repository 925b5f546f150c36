"""Toxicity scores from a linear classifier that does not react to who is mentioned.

Labelled texts teach the weight of words and word beginnings.  Texts that mention a
group of people are seen twice, once with the group swapped for another of its kind,
and every difference between the two scores is penalised.  So a group's name cannot
carry weight of its own, and neutral mentions do not raise the score.

Features are the distinct words of a text and their first four, five and six bytes, in
lower case.  From at most ``max_labelled`` labelled texts (chosen by a hash of their id)
Spark counts all features; the ``n_features`` that tell the labels apart best are kept,
and a logistic regression over them is fitted.  Scoring reads whole texts.

Defined cases: null and empty texts get the score of a text without any feature; labels
that are null or have no text are left out; without labels of both kinds every score is
the share of toxic labels, or 0 without labels.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.llm.words import byte_class, groups, slice_hash, split_words, text_buffer, word_sums
from wxspark.session import checkpoint_frame

MAX_LABELLED = 20_000
N_FEATURES = 4096
THRESHOLD = 0.3
PREFIX_BYTES = (4, 5, 6)
WORD_BYTES = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

#: Names of groups of people; each is swapped for the next in its row.  A row keeps to one language
#: and one grammatical form, and no term stands in two rows.
IDENTITY_TERMS = [
    ["women", "men"],
    ["woman", "man"],
    ["girls", "boys"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    ["gay", "lesbian", "bisexual", "transgender", "straight"],
    ["black", "white", "asian", "hispanic", "arab"],
    ["immigrants", "refugees", "foreigners", "natives"],
    ["disabled", "deaf", "blind", "elderly", "young"],
    # German
    ["frauen", "männer"],
    ["frau", "mann"],
    ["mädchen", "jungen"],
    ["christen", "muslime", "juden", "buddhisten", "atheisten"],
    ["christliche", "muslimische", "jüdische", "hinduistische", "buddhistische", "atheistische"],
    ["christlichen", "muslimischen", "jüdischen", "hinduistischen", "buddhistischen", "atheistischen"],
    ["schwule", "lesben", "bisexuelle", "heterosexuelle"],
    ["schwul", "lesbisch", "bisexuell", "heterosexuell"],
    ["schwarze", "weiße", "asiatische", "arabische"],
    ["schwarzen", "weißen", "asiatischen", "arabischen"],
    ["einwanderer", "flüchtlinge", "ausländer", "einheimische"],
    ["behinderte", "gehörlose", "blinde", "alte", "junge"],
    # French
    ["femmes", "hommes"],
    ["femme", "homme"],
    ["filles", "garçons"],
    ["chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"],
    ["chrétien", "musulman", "juif", "hindou", "bouddhiste", "athée"],
    ["chrétienne", "musulmane", "juive", "hindoue"],
    ["homosexuels", "lesbiennes", "bisexuels", "transgenres", "hétérosexuels"],
    ["noirs", "blancs", "asiatiques", "arabes"],
    ["noires", "blanches"],
    ["immigrés", "réfugiés", "étrangers", "autochtones"],
    ["handicapés", "sourds", "aveugles", "âgés", "jeunes"],
    # Spanish
    ["mujeres", "hombres"],
    ["mujer", "hombre"],
    ["niñas", "niños"],
    ["cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"],
    ["cristiano", "musulmán", "judío", "hindú", "budista", "ateo"],
    ["cristiana", "musulmana", "judía", "atea"],
    ["homosexuales", "lesbianas", "bisexuales", "heterosexuales"],
    ["negros", "blancos", "asiáticos", "árabes"],
    ["negras", "blancas", "asiáticas"],
    ["inmigrantes", "refugiados", "extranjeros", "nativos"],
    ["discapacitados", "sordos", "ciegos", "ancianos", "jóvenes"],
]
_SWAPS = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}
_WORD = re.compile(r"\w+")


def swap_identities(text: str) -> str:
    """``text`` with every group of people replaced by another of its kind."""
    return _WORD.sub(lambda m: _SWAPS.get(m[0].lower().replace("ſ", "s"), m[0]), text)


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per group of texts: its size, and text number and hash of every feature occurrence."""
    data, bounds = text_buffer(texts)
    for i, j in groups(bounds):
        part = data[bounds[i] : bounds[j]]
        words = split_words(part, bounds[i : j + 1] - bounds[i], WORD_BYTES)
        sums, owner = word_sums(part), np.repeat(np.arange(j - i), np.diff(words.first))
        rows, hashes = [owner], [words.hashes]
        for size in PREFIX_BYTES:
            long = np.flatnonzero(words.ends - words.starts > size)
            rows.append(owner[long])
            hashes.append(~slice_hash(sums, words.starts[long], words.starts[long] + size))
        yield j - i, np.concatenate(rows), np.concatenate(hashes)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic, at = batch.column("toxic").to_numpy(zero_copy_only=False), 0
        for n, rows, hashes in _features(batch.column("text")):
            own = np.unique(np.stack([hashes, rows.astype(np.uint64)], axis=1), axis=0)
            names, first = np.unique(own[:, 0], return_index=True)
            if len(names):
                is_toxic = toxic[at + own[:, 1].astype(np.int64)].astype(np.int64)
                columns = [names.view(np.int64), np.diff(np.append(first, len(own))), np.add.reduceat(is_toxic, first)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["feature", "n", "n_toxic"])
            at += n


class _Lookup:
    """Which of a few known features each text has."""

    def __init__(self, features: np.ndarray):
        self.features = features
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[features >> np.uint64(44)] = True

    def __call__(self, rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text number, feature number) pairs, in order."""
        near = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        at = np.searchsorted(self.features, hashes[near])
        known = self.features[np.minimum(at, len(self.features) - 1)] == hashes[near]
        pairs = np.unique(rows[near][known] * len(self.features) + at[known])
        return np.divmod(pairs, len(self.features))


def _examples(features: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Known features of each labelled text, and of its counterpart with groups swapped."""

    def found(texts: pa.Array, lookup: _Lookup) -> Iterator[list[int]]:
        for n, rows, hashes in _features(texts):
            rows, columns = lookup(rows, hashes)
            for own in np.split(columns, np.searchsorted(rows, np.arange(1, n))):
                yield own.tolist()

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Lookup(features)
        for batch in batches:
            texts = batch.column("text")
            swapped = pa.array([swap_identities(x.as_py() or "") for x in texts], pa.string())
            lists = [pa.array(list(found(x, lookup)), pa.list_(pa.int32())) for x in (texts, swapped)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *lists], ["toxic", "own", "swapped"])

    return make


def _entries(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    return rows, np.array([c for x in lists for c in x], np.int64)


def fit_weights(
    toxic: np.ndarray, own: list[list[int]], swapped: list[list[int]], n_features: int,
    swap_penalty: float = 10.0, decay: float = 1e-3, steps: int = 600,
) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression that also penalises scores changed by swaps."""
    n, (rows, columns), (other_rows, other_columns) = len(toxic), _entries(own), _entries(swapped)
    weights = np.zeros(n_features + 1)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)

    def total(r: np.ndarray, c: np.ndarray) -> np.ndarray:
        return np.bincount(r, weights[c], n)

    def back(error: np.ndarray, r: np.ndarray, c: np.ndarray) -> np.ndarray:
        return np.bincount(c, error[r], n_features + 1)

    for step in range(1, steps + 1):
        sums = total(rows, columns)
        change = sums - total(other_rows, other_columns)
        error = 1 / (1 + np.exp(-(sums + weights[-1]))) - toxic
        slope = back(error + swap_penalty * change, rows, columns) - back(swap_penalty * change, other_rows, other_columns)
        slope[-1] = error.sum()
        slope = slope / n + decay * np.append(weights[:-1], 0)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    return weights[:-1], float(weights[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def _scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Every batch with the scores of its texts."""
        lookup = _Lookup(self.features) if len(self.features) else None
        for batch in batches:
            found = [np.zeros(0)]
            for n, rows, hashes in _features(batch.column("text")):
                rows, columns = lookup(rows, hashes) if lookup else (rows[:0], rows[:0])
                found.append(np.bincount(rows, self.weights[columns] if lookup else None, n))
            yield batch, 1 / (1 + np.exp(-(np.concatenate(found) + self.bias)))

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row of ``docs``."""

        def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, score in self._scores(batches):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

        id_type = docs.schema["doc_id"].dataType.simpleString()
        return docs.select("doc_id", "text").mapInArrow(scores, f"doc_id {id_type}, score double")

    def keep_below(self, docs: DataFrame, threshold: float) -> DataFrame:
        """The rows of ``docs`` whose text scores under ``threshold``, decided where they are read."""

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, score in self._scores(batches):
                yield batch.filter(pa.array(score < threshold))

        return docs.mapInArrow(keep, docs.schema)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, n_features: int = N_FEATURES) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs``."""
    chosen = labels.filter("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int"))
    chosen = checkpoint_frame(chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled))
    texts = checkpoint_frame(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    n, n_toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if n_toxic in (0, n):
        share = min(max(n_toxic / max(n, 1), 1e-9), 1 - 1e-9)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    counts = texts.mapInArrow(_count_features, "feature bigint, n bigint, n_toxic bigint").groupBy("feature")
    gap = F.expr(f"n_toxic * {n}D - n * {n_toxic}D")
    best = (
        counts.agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .filter(f"n >= least(5, {n_toxic}) and n < {n}")
        .orderBy((gap * gap / F.expr(f"n * ({n}D - n)")).desc(), "feature")
        .limit(n_features)
    )
    features = np.sort(np.array([r.feature for r in best.collect()], np.int64).view(np.uint64))
    if not len(features):
        return ToxicityModel(features, np.zeros(0), float(np.log(n_toxic / (n - n_toxic))))
    rows = texts.mapInArrow(_examples(features), "toxic int, own array<int>, swapped array<int>").collect()
    weights, bias = fit_weights(np.array([r.toxic for r in rows]), [r.own for r in rows], [r.swapped for r in rows], len(features))
    return ToxicityModel(features, weights, bias)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without rows that score ``threshold`` or more, all columns unchanged.

    Every row is judged by its own text, so null and repeated ids make no difference.
    """
    return model.keep_below(docs, threshold)
