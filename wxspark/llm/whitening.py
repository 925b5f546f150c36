"""Whitened embeddings by Golub-Kahan-Lanczos bidiagonalisation of the distributed table.

Entries are put on a grid of integers first, ``floor(64 * entry) + 1000000``, so that sums and
deviations are exact and the same in whatever order tasks finish.  Whitening is fitted on
each distinct vector once, so copies weigh nothing, and applied to all vectors.

With X for the centred rows of the fit table, each step multiplies a right vector v by X and the
resulting left vector u by the transpose of X, in one pass over the table.  Only numbers of the
size of a vector come back to the driver.  Left vectors are as long as the table and never
stored: each is a combination of the centred rows, so tasks make them again from its few
coefficients, also after an executor is lost.  Every new vector is made orthogonal to all
before it, on both sides.  The small bidiagonal matrix of the steps holds the singular values;
its SVD gives the components and their deviations.

The steps end when the components asked for are settled and no direction left could hold as
much variance as the last of them, at the latest after as many steps as there are dimensions.

Defined cases: vectors that are null or hold null, NaN or infinite entries are left out;
copies and rows that repeat an id are whitened each; components without variance are left out,
so a table of equal vectors, like an empty one, gives no rows.  Vectors of unequal length
stop the job.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.llm.words import list_buffer
from wxspark.session import scratch_path

GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
COMPONENTS = 16
#: Share of the largest singular value below which a direction counts as empty or settled.
TOLERANCE = 1e-13


def on_grid(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the integer vector ``x`` of every complete ``embedding``."""
    is_odd = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    to_grid = lambda c: F.floor(c.cast("double") * GRID_STEPS) + GRID_ORIGIN
    whole = vectors.filter(F.col("embedding").isNotNull() & ~F.exists("embedding", is_odd))
    return whole.select("vec_id", F.transform("embedding", to_grid).alias("x"))


def _rows(column: pa.Array) -> np.ndarray:
    """A list column as a matrix with a row per vector."""
    values, bounds = list_buffer(column)
    sizes = np.unique(np.diff(bounds))
    if len(sizes) > 1:
        raise ValueError(f"vectors have unequal lengths: {sizes.tolist()}")
    return values.reshape(len(column), -1)


@dataclass(frozen=True)
class Centre:
    """Number of distinct vectors and their exact sum in every dimension."""

    n: int
    sums: np.ndarray

    def deviations(self, column: pa.Array) -> np.ndarray:
        """``n`` times every vector's distance from the mean, exactly."""
        return self.n * _rows(column) - self.sums

    def rows(self, column: pa.Array) -> np.ndarray:
        return self.deviations(column) / self.n


def _sum_over(fitted: DataFrame, measure: Callable[[pa.Array], np.ndarray], kind: str = "double") -> np.ndarray:
    """``measure`` of all batches of the fit table, added up position by position."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(batch.column("x")) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = fitted.mapInArrow(partial, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(sums.collect())])


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def _bidiagonalise(fitted: DataFrame, centre: Centre, k: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``k`` leading right singular vectors of the centred rows, their values, and the total of squares."""
    size = len(centre.sums)
    rng = np.random.default_rng(0)
    right, left_of, back = np.zeros((size, 0)), np.zeros((size, 0)), np.zeros((size, 0))
    band = np.zeros((size, size + 1))
    vector, beta = rng.standard_normal(size), 0.0
    vector /= np.linalg.norm(vector)
    for j in range(size):
        combined = vector - beta * left_of[:, -1] if j else vector

        def products(column: pa.Array, combined=combined, left_of=left_of) -> np.ndarray:
            rows = centre.rows(column)
            left = rows @ combined
            return np.concatenate([[(rows * rows).sum(), left @ left], (rows @ left_of).T @ left, rows.T @ left])

        sums = _sum_over(fitted, products)
        total, overlap, image = sums[0], sums[2 : 2 + j], sums[2 + j :]
        alpha = max(sums[1] - overlap @ overlap, 0.0) ** 0.5
        small = TOLERANCE * total**0.5
        if alpha > small:
            combined, image = (combined - left_of @ overlap) / alpha, (image - back @ overlap) / alpha
        else:
            alpha, combined, image = 0.0, np.zeros(size), np.zeros(size)
        right, left_of, back = (np.column_stack(p) for p in ((right, vector), (left_of, combined), (back, image)))
        band[j, j] = alpha
        rest = _orthogonal(image - alpha * vector, right)
        beta = float(np.linalg.norm(rest))
        if beta <= small:
            beta, rest = 0.0, _orthogonal(rng.standard_normal(size), right)
        last, values, turned = np.linalg.svd(band[: j + 1, : j + 1])
        if j + 1 >= k:
            unseen = total - (band**2).sum()
            settled = beta * np.abs(last[-1, :k]).max() <= small
            if settled and unseen < values[k - 1] ** 2:
                break
        band[j, j + 1] = beta
        vector = rest / np.linalg.norm(rest)
    kept = values[:k] > small
    return right @ turned[:k][kept].T, values[:k][kept], total


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening; ``projection`` has one column per component."""

    centre: Centre
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, gridded: DataFrame) -> DataFrame:
        """One row per vector of :func:`on_grid` and component.

        ``deviation`` is the sum over dimensions of ``(n * x - sum) ** 2``; ``whitened`` the
        vector's value on the component; ``explained`` the component's share of all variance;
        ``identity_error`` how far the fitted values' covariance is from the identity.
        """
        centre, projection, n_parts = self.centre, self.projection, self.projection.shape[1]

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                away = centre.deviations(batch.column("x"))
                fits = (away.astype(float) ** 2).sum(axis=1).max(initial=0) < 2**62
                squares = ((away if fits else away.astype(object)) ** 2).sum(axis=1).tolist()
                values = away / centre.n @ projection
                every = np.repeat(np.arange(len(batch)), n_parts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id").take(pa.array(every)),
                        pa.array(np.tile(np.arange(1, n_parts + 1, dtype=np.int32), len(batch))),
                        pa.array(squares, pa.decimal128(38, 0)).take(pa.array(every)),
                        pa.array(values.ravel()),
                        pa.array(np.tile(self.explained, len(batch))),
                    ],
                    ["vec_id", "component", "deviation", "whitened", "explained"],
                )

        id_type = gridded.schema["vec_id"].dataType.simpleString()
        schema = f"vec_id {id_type}, component int, deviation decimal(38,0), whitened double, explained double"
        return gridded.mapInArrow(whiten, schema).select(
            "vec_id", "component", F.lit(centre.n).cast("bigint").alias("n"), "deviation", "whitened", "explained",
            F.lit(self.identity_error).alias("identity_error"),
        )


def fit(gridded: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Whitening of the distinct vectors of :func:`on_grid`, with up to ``components`` components."""
    spark = gridded.sparkSession
    path = scratch_path(spark, "whitening")
    gridded.select("x").distinct().write.parquet(path, compression="zstd")
    fitted = spark.read.parquet(path)
    n = fitted.count()
    if not n:
        return Whitening(Centre(0, np.zeros(0, np.int64)), np.zeros((0, 0)), np.zeros(0), 0.0)
    centre = Centre(n, _sum_over(fitted, lambda column: _rows(column).sum(axis=0), "bigint"))
    directions, values, total = _bidiagonalise(fitted, centre, min(components, len(centre.sums)))
    projection = directions * (n**0.5 / values)
    k = len(values)

    def moments(column: pa.Array) -> np.ndarray:
        whitened = centre.rows(column) @ projection
        return np.concatenate([whitened.sum(axis=0), (whitened.T @ whitened).ravel()])

    sums = _sum_over(fitted, moments) / n if k else np.zeros(0)
    covariance = sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k])
    error = float(np.abs(covariance - np.eye(k)).max(initial=0.0))
    return Whitening(centre, projection, values**2 / total if k else values, error)
