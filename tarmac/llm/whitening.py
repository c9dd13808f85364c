"""Whitening of embeddings by incremental eigendecompositions.

Every task keeps the eigenpairs of its rows' centred scatter. Rows enter in blocks: a block is reduced to as
many vectors as it has dimensions, with the same scatter, and each vector is a rank-one update, whose new
eigenvalues are the roots of the secular equation. Spectra of different tasks are combined the same way, one
eigenvector after another, plus one update for the distance of their means. A last pass over the rows projects the
exact covariance on the combined basis (Rayleigh-Ritz), which removes the rounding that the updates gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import new_run_dir

#: Entries become whole numbers at this step, shifted to be mostly positive, so sums are exact.
STEPS, SHIFT = 1024, 100_000
#: Entries beyond this have no such number.
LARGEST = float(1 << 40)
SPECTRUM = "part long, n long, sums array<long>, values array<double>, vectors array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Differences ``root - pole`` (a row for each root) of the roots of 1 + sum(weights / (poles - x)).

    One root lies above each of the ascending, distinct poles. A root is sought by bisection as its distance from the nearer pole,
    so differences keep their relative precision.
    """
    k = len(poles)
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    width = ends - poles
    middle = 1 + (weights / (poles - (poles + width / 2)[:, None])).sum(1)
    right = (middle < 0) & (np.arange(k) < k - 1)
    origin = np.where(right, ends, poles)
    away = poles - origin[:, None]
    low, high = np.where(right, -width / 2, 0.0), np.where(right, 0.0, np.where(middle < 0, width, width / 2))
    for _ in range(110):
        at = (low + high) / 2
        with np.errstate(divide="ignore"):
            below = 1 + (weights / (away - at[:, None])).sum(1) < 0
        low, high = np.where(below, at, low), np.where(below, high, at)
    at = np.where(right, low, high)  # never the pole itself
    return at[:, None] - away


def rank_one_update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs of A + added addedᵀ from those of A; ``vectors`` holds them as columns."""
    order = np.argsort(values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    z = vectors.T @ added
    length = np.linalg.norm(z)
    largest = max(abs(values).max(), length**2)
    if not largest:
        return values, vectors
    small = 8 * np.finfo(float).eps * largest
    # Deflation: a pair that the update doesn't touch stays; of two with equal values, a rotation frees one.
    kept: list[int] = []
    for i in range(len(values)):
        if abs(z[i]) * length <= small:
            continue
        if kept and values[i] - values[kept[-1]] <= small:
            j = kept.pop()
            r = np.hypot(z[i], z[j])
            c, s = z[i] / r, z[j] / r
            vectors[:, [j, i]] = vectors[:, [j, i]] @ np.array([[c, s], [-s, c]])
            z[i], z[j] = r, 0.0
        kept.append(i)
    if not kept:
        return values, vectors
    poles = values[kept]
    gaps = secular_roots(poles, z[kept] ** 2)  # [root, pole]
    # Weights for which the found roots are exact, so that the new vectors are orthogonal.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1.0)
    ratio = gaps.T / np.where(np.eye(len(kept), dtype=bool), 1.0, -between)
    exact = np.sqrt(np.abs(np.prod(ratio, 1))) * np.sign(z[kept])
    inner = exact / -gaps
    inner /= np.linalg.norm(inner, axis=1)[:, None]
    values[kept] = poles + np.diag(gaps)
    vectors[:, kept] = vectors[:, kept] @ inner.T
    return values, vectors


class Spectrum:
    """Number, exact sums and eigenpairs of the centred scatter of some rows."""

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.sums, self.values, self.vectors = n, sums, values, vectors

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def _add(self, n: int, sums: np.ndarray, scatter: np.ndarray) -> None:
        """Take in ``n`` rows whose centred scatter is that of the rows of ``scatter``."""
        if self.n:
            distance = sums / n - self.sums / self.n
            scatter = np.vstack([scatter, distance * np.sqrt(self.n * n / (self.n + n))])
        for vector in scatter:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, vector)
        self.n, self.sums = self.n + n, self.sums + sums

    def add_rows(self, rows: np.ndarray) -> None:
        sums = rows.sum(0)
        self._add(len(rows), sums, np.linalg.qr(rows - sums / len(rows), "r"))

    def add_spectrum(self, other: Spectrum) -> None:
        self._add(other.n, other.sums, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)

    def row(self, part: int) -> dict:
        return {"part": part, "n": self.n, "sums": self.sums, "values": self.values, "vectors": self.vectors.ravel()}


def matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def combine_parts(parts: DataFrame, fold: Callable[[pa.Table], dict], schema: str, fan_in: int = 32) -> dict:
    """The fold of all rows of ``parts`` by their number ``part``, in levels of at most ``fan_in`` rows a group."""
    left = (parts.agg(F.max("part")).first()[0] or 0) + 1
    arrow = parts.limit(0).toArrow().schema

    def run(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py() // fan_in
        return pa.Table.from_pylist([fold(table) | {"part": part}], arrow)

    while left > 1:
        parts = parts.groupBy(F.floor(F.col("part") / fan_in)).applyInArrow(run, schema)
        left = -(-left // fan_in)
    return parts.first().asDict()


def usable_vectors(rows: DataFrame, vector: str, key: str) -> DataFrame:
    """``key`` and ``x``, the entries as whole numbers.

    Rows go whose vector is missing or empty, or holds a missing, non-finite or too large entry.
    """
    entries = F.col(vector)
    fits = lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)) & ~F.isnan(c)
    scaled = F.transform(entries, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)
    return rows.where(entries.isNotNull() & (F.size(entries) > 0) & F.forall(entries, fits)).select(F.col(key).alias("key"), scaled.alias("x"))


def fit_spectrum(rows: DataFrame, size: int, block_rows: int = 10_000) -> Spectrum:
    """The spectrum of all rows' ``x``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(size)
        for batch in batches:
            x = matrix(batch.column(0), size)
            for start in range(0, len(x), block_rows):
                own.add_rows(x[start : start + block_rows])
        if own.n:
            yield pa.RecordBatch.from_pylist([own.row(TaskContext.get().partitionId())])

    def fold(table: pa.Table) -> dict:
        first, *others = (Spectrum(r["n"], np.array(r["sums"]), np.array(r["values"]), np.array(r["vectors"]).reshape(size, size)) for r in table.to_pylist())
        for other in others:
            first.add_spectrum(other)
        return first.row(0)

    stored = new_run_dir(rows.sparkSession, "spectra")
    rows.select("x").mapInArrow(run, SPECTRUM).write.parquet(stored)
    found = combine_parts(rows.sparkSession.read.parquet(stored), fold, SPECTRUM)
    return Spectrum(found["n"], np.array(found["sums"]), np.array(found["values"]), np.array(found["vectors"]).reshape(size, size))


def projected_covariance(rows: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of all rows' ``x``, centred and then projected on the columns of ``basis``."""
    size, width = basis.shape
    schema = "part long, total array<double>, products array<double>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, products = np.zeros(width), np.zeros((width, width))
        for batch in batches:
            projected = centred(matrix(batch.column(0), size), n, sums) @ basis
            total += projected.sum(0)
            products += projected.T @ projected
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "total": total, "products": products.ravel()}])

    def fold(table: pa.Table) -> dict:
        return {"total": matrix(table["total"], width).sum(0), "products": matrix(table["products"], width * width).sum(0)}

    stored = new_run_dir(rows.sparkSession, "covariance")
    rows.select("x").mapInArrow(run, schema).write.parquet(stored)
    found = combine_parts(rows.sparkSession.read.parquet(stored), fold, schema)
    mean = np.array(found["total"]) / n
    return np.array(found["products"]).reshape(width, width) / n - np.outer(mean, mean)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n``; the difference is taken between whole numbers first, so nothing cancels."""
    whole = sums // n
    return (x - whole) - (sums - whole * n) / n


def deviation(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """For every row the exact sum of (n * x - sums)²; None where it exceeds 64 bits."""
    rough = ((n * centred(x, n, sums)) ** 2).sum(1)
    safe = rough < 2.0**62
    whole = sums // n
    near = n * np.where(safe[:, None], x - whole, 0) - (sums - whole * n)
    exact = np.where(safe, (near * near * safe[:, None]).sum(1), 0).tolist()
    for i in np.flatnonzero(~safe).tolist():
        value = sum((n * a - s) ** 2 for a, s in zip(x[i].tolist(), sums.tolist(), strict=True))
        exact[i] = value if value < 1 << 63 else None
    return exact


def whiten(rows: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = 8) -> DataFrame:
    """Every usable row's coordinates along the ``components`` directions of largest variance, each scaled to variance 1.

    A row per usable vector and component: ``key``, ``component`` (from 1), ``n`` (fitted vectors), ``deviation`` (exact squared distance
    from the mean, times n²; NULL beyond 64 bits), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened covariance is from the identity). Directions without variance are left out, so
    equal vectors alone give no rows; neither does an empty table. Of vectors of different lengths, those of the
    most common length count (the shortest of equally common ones). Repeated rows count each time.
    """
    spark = rows.sparkSession
    stored = new_run_dir(spark, "whitening")
    usable_vectors(rows, vector, key).write.parquet(stored)
    kept = spark.read.parquet(stored)
    schema = f"key {kept.schema['key'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    common = kept.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], schema).withColumnRenamed("key", key)
    size = common["size"]
    kept = kept.where(F.size("x") == size)
    fitted = fit_spectrum(kept, size)
    n, sums = fitted.n, fitted.sums
    basis = np.linalg.qr(fitted.vectors)[0]
    values, turned = np.linalg.eigh(projected_covariance(kept, n, sums, basis))
    order = np.argsort(values)[::-1]
    order = order[values[order] > 1e-12 * max(values.max(), 1e-300)][:components]
    scaled = basis @ turned[:, order] / np.sqrt(values[order])
    explained = values[order] / values.sum()
    width = len(order)
    if not width:
        return spark.createDataFrame([], schema).withColumnRenamed("key", key)
    error = float(abs(projected_covariance(kept, n, sums, scaled) - np.eye(width)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), size)
            each = np.repeat(np.arange(len(x)), width)
            columns = {
                "key": batch.column(0).take(pa.array(each)),
                "component": np.tile(np.arange(1, width + 1, dtype=np.int32), len(x)),
                "n": np.full(len(each), n),
                "deviation": pa.array(deviation(x, n, sums), pa.int64()).take(pa.array(each)),
                "whitened": (centred(x, n, sums) @ scaled).ravel(),
                "explained": np.tile(explained, len(x)),
                "identity_error": np.full(len(each), error),
            }
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], list(columns))

    return kept.select("key", "x").mapInArrow(run, schema).withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """All usable embeddings in eight uncorrelated coordinates of variance 1."""
    return whiten(spark.read.parquet(f"{input_dir}/embeddings.parquet"))
