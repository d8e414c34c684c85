"""Whitening of embeddings: uncorrelated components of variance one, strongest first.

The centred vectors are reduced to one triangular matrix R by QR factorisations of blocks, whose results
are stacked and factorised again. R has the singular values and directions of the whole table and is as
small as one vector is long, so it is solved at once: Householder reflections make it bidiagonal, the qd
algorithm with shifts finds all singular values to high relative accuracy, and a twisted factorisation
gives the direction that belongs to each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.words import read_corpus_table

#: Entries are turned into whole numbers: so many steps for each unit, and an offset that keeps them positive.
STEPS, OFFSET = 64, 1_000_000
#: Components at most.
COMPONENTS = 32
#: Tasks that merge the triangular factors of all blocks before the last one does.
MERGERS = 64
#: Off-diagonal entries below this share of their neighbours (both squared) are zero.
NEGLIGIBLE = 1e-31
#: Directions whose eigenvalues are closer than this, in relation to their size, are made orthogonal explicitly.
CLOSE = 1e-3


def whole_vectors(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key`` and ``x``, the entries as whole numbers. Vectors that are null or have null or non-finite entries are left out."""
    usable = ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    entry = lambda c: F.floor(STEPS * c.cast("double")) + OFFSET
    return embeddings.where(F.col(vector).isNotNull() & usable).select(key, F.transform(vector, entry).alias("x"))


def totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and exact sum of each dimension, for the most frequent vector length (the longest in a tie)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            column = batch.column(0)
            sizes = column.value_lengths().to_numpy()
            for size in np.unique(sizes[sizes > 0]):
                own = _matrix(column.filter(pa.array(sizes == size)))
                sums[size] = sums.get(size, 0) + np.concatenate([[len(own)], own.sum(axis=0)])
        for size, values in sums.items():
            places = np.arange(len(values))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), size, np.int64)), pa.array(places), pa.array(values)], ["size", "place", "total"])

    parts = vectors.select("x").mapInArrow(add, "size long, place long, total long")
    summed = parts.groupBy("size", "place").agg(F.sum("total").alias("total"))
    longest = summed.where("place = 0").orderBy(F.desc("total"), F.desc("size")).select("size").limit(1)
    rows = summed.join(F.broadcast(longest), "size").orderBy("place").toArrow()["total"].to_numpy()  # one row for each dimension
    return (int(rows[0]), rows[1:]) if len(rows) else (0, rows)


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _factorised(rows: DataFrame, change: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """One triangular factor for each partition of ``rows``, whose only column holds vectors that ``change`` prepares."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = None
        for batch in batches:
            if len(batch):
                block = change(_matrix(batch.column(0)))
                factor = np.linalg.qr(block if factor is None else np.concatenate([factor, block]), mode="r")
        if factor is not None:
            yield pa.RecordBatch.from_arrays([pa.array(list(factor), pa.list_(pa.float64()))], ["x"])

    return rows.mapInArrow(reduce, "x array<double>")


def triangular_factor(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """R of the QR factorisation of all centred vectors ``x - sums / n``."""
    factors = _factorised(vectors.select("x"), lambda x: (n * x - sums) / n).withColumn("part", F.spark_partition_id())
    merged = _factorised(factors.repartition(MERGERS, "part").select("x"), lambda x: x)
    rows = _factorised(merged.repartition(1), lambda x: x).toArrow()["x"]
    factor = np.zeros((len(sums), len(sums)))
    if len(rows):
        found = _matrix(rows.combine_chunks())
        factor[: len(found)] = found
    return factor


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper off-diagonal and right factor V of ``matrix = U B V'`` by Householder reflections."""
    b, size = matrix.copy(), len(matrix)
    right = np.eye(size)
    for k in range(size):
        v = _reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(v, v @ b[k:, k:])
        if k + 2 <= size:
            v = _reflector(b[k, k + 1 :])
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(b).copy(), np.diag(b, 1).copy(), right


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector whose reflection turns ``x`` to the first axis; zero if ``x`` is."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix in falling order, by the differential qd algorithm with shifts."""
    blocks = [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)] if len(diagonal) else []
    values = []
    for _ in range(200 * len(diagonal) + 200):
        if not blocks:
            return np.sort(values)[::-1]
        q, e, shift = blocks.pop()
        cut = next((k for k in reversed(range(len(e))) if e[k] <= NEGLIGIBLE * (shift + min(q[k], q[k + 1]))), None)
        if not e:
            values.append(q[0] + shift)
        elif cut is not None:
            blocks += [(q[: cut + 1], e[:cut], shift), (q[cut + 1 :], e[cut + 1 :], shift)]
        else:
            still = _qd_step(q, e, 0.0)
            # The sum of 1/d is that of all inverse eigenvalues, so its inverse is below the smallest of them.
            least = 1 / sum(1 / d for d in still[2]) if min(still[2]) > 1e-300 else 0.0
            moved = _qd_step(q, e, least) if least > NEGLIGIBLE * shift else still
            good = moved is not still and min(moved[2]) >= 0
            blocks.append((*moved[:2], shift + least) if good else (*still[:2], shift))
    raise ArithmeticError("the singular values did not converge")


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    d = q[0] - shift
    new_q, new_e, ds = [], [], [d]
    for below, off in zip(q[1:], e):
        top = d + off
        new_q.append(top)
        new_e.append(off * below / top if top else 0.0)
        d = (d / top if top else 1.0) * below - shift
        ds.append(d)
    return [*new_q, d], new_e, ds


def right_directions(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The right singular vectors, as columns, of a bidiagonal matrix for some of its squared singular values in falling order."""
    found: list[np.ndarray] = []
    group = 0
    for k, value in enumerate(values):
        group = k if k and values[k - 1] - value > CLOSE * values[k - 1] else group
        twists, vector_at = _twisted(diagonal, upper, value)
        for place in np.argsort(twists, kind="stable"):
            vector = vector_at(place)
            for _ in range(2):
                for other in found[group:]:
                    vector = vector - (vector @ other) * other
            size = np.linalg.norm(vector)
            if size > 0.1:  # else another place of the twist gives a direction that is still missing
                found.append(vector / size)
                break
    return np.array(found).reshape(len(found), len(diagonal)).T


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, Callable[[int], np.ndarray]]:
    """For B'B - value: how far each twisted factorisation is from singular, and the unit vector that solves it."""
    size, tiny = len(diagonal), 1e-200
    a, b = diagonal**2, upper**2
    from_top, from_end = np.empty(size), np.empty(size)
    down, up = np.empty(size - 1), np.empty(size - 1)
    from_top[0], from_end[-1] = -value, a[-1] - value
    for i in range(size - 1):
        pivot = (from_top[i] + a[i]) or tiny
        down[i] = diagonal[i] * upper[i] / pivot
        from_top[i + 1] = b[i] * (from_top[i] / pivot) - value
    for i in reversed(range(size - 1)):
        pivot = (b[i] + from_end[i + 1]) or tiny
        up[i] = diagonal[i] * upper[i] / pivot
        from_end[i] = a[i] * (from_end[i + 1] / pivot if b[i] else 1.0) - value

    def vector_at(place: int) -> np.ndarray:
        z = np.zeros(size)
        z[place] = 1
        for i in reversed(range(place)):
            z[i] = -down[i] * z[i + 1]
        for i in range(place, size - 1):
            z[i + 1] = -up[i] * z[i]
        return z / np.linalg.norm(z)

    return np.abs(from_top + from_end + value), vector_at


def whitening(factor: np.ndarray, n: int, components: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Matrix that whitens centred vectors, one column for each component, and the share of the variance each explains.

    Directions without variance, as far as rounding can tell, make no component.
    """
    diagonal, upper, right = bidiagonal(factor)
    values = squared_singular_values(diagonal, upper)
    kept = values[values > values.max(initial=0) * (len(factor) * np.finfo(float).eps) ** 2][:components]
    directions = right @ right_directions(diagonal, upper, kept)
    return directions / np.sqrt(kept / n), kept / max(values.sum(), 1e-300)


def whiten(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``key``, ``deviation`` and ``whitened`` for each usable vector, and the same ``n``, ``explained`` and ``identity_error`` for all.

    ``whitened`` has up to ``components`` numbers, those of the table being uncorrelated and of variance one;
    ``explained`` their shares of the variance; ``identity_error`` the largest deviation of their covariance from that
    ideal; ``deviation`` the squared distance from the mean, times n squared, exactly. Left out are vectors that are null,
    have null or non-finite entries, or are not as long as most. Equal vectors, and rows that repeat a key, count each.
    If all vectors are equal, ``whitened`` is empty.
    """
    spark = embeddings.sparkSession
    vectors = whole_vectors(embeddings, key, vector)
    n, sums = totals(vectors)
    vectors = vectors.where(F.size("x") == len(sums)) if n else vectors.where("false")
    weights, explained = whitening(triangular_factor(vectors, n, sums), n, components)
    shared = spark.sparkContext.broadcast((n, sums, weights))  # as many numbers as a vector has, for each component

    def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, weights = shared.value
        total = np.zeros((weights.shape[1],) * 2)
        for batch in batches:
            own = (n * _matrix(batch.column(0)) - sums) / n @ weights if len(batch) else total[:0]
            total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    products = vectors.select("x").mapInArrow(covariance, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    products = products.orderBy("place").toArrow()["total"].to_numpy()  # one row for each pair of components
    error = float(np.abs(products / max(n, 1) - np.eye(weights.shape[1]).ravel()[: len(products)]).max(initial=0))

    @F.arrow_udf("array<double>")
    def project(x: pa.Array) -> pa.Array:
        n, sums, weights = shared.value
        own = (n * _matrix(x) - sums) / n @ weights if len(x) else []
        return pa.array(list(own), pa.list_(pa.float64()))

    apart = F.zip_with("x", F.lit(sums.tolist()).cast("array<long>"), lambda x, s: (x * n - s).cast("decimal(19,0)"))
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, y: (total + y * y).cast("decimal(38,0)"))
    return vectors.select(
        key, squares.alias("deviation"), project("x").alias("whitened"), F.lit(n).cast("long").alias("n"),
        F.lit(explained.tolist()).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each vector and component: the whitened value, and how well the component is known."""
    rows = whiten(read_corpus_table(spark, folder, "embeddings"))
    return rows.select("*", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
        F.col("value").alias("whitened"), F.get("explained", F.col("place")).alias("explained"), "identity_error",
    )
