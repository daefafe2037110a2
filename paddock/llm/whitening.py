"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors form a matrix A with one row for each vector. Each step is one pass over
A that multiplies it by a small vector and its transpose by the result. Both sides are
orthogonalised in full, so after a few steps the products describe A as a small bidiagonal
matrix, whose singular value decomposition gives the principal components and their deviations.

Left vectors are as long as the table, so they are never stored: each is A times a vector as
short as a row, and tasks form it where the rows lie. The driver only sees sums over all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.scratch import Scratch

COMPONENTS = 32
CONVERGED = 1e-14  # coupling to further steps, relative to the smallest component asked for
FLAT = 1e-12  # variance below this part of the largest is rounding
BLOCK_ROWS = 4096

WHITENED = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
            "identity_error double")


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``vector`` has entries, none of them null, NaN or infinite."""
    infinite = float("inf")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite)
    return vectors.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", bad))


def _matrix(column: pa.Array) -> np.ndarray:
    lengths = set(column.value_lengths().to_pylist())
    if len(lengths) > 1:
        raise ValueError(f"vectors differ in length: {sorted(lengths)}")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch["vector"]).astype(np.int64)
            low = x & 0xFFFFFFFF  # in two halves, so that no sum overflows
            for part, sums in enumerate((low.sum(0), (x >> 32).sum(0))):
                yield pa.RecordBatch.from_pydict({"at": np.arange(len(sums)), "part": np.full(len(sums), part),
                                                  "rows": np.full(len(sums), batch.num_rows), "value": sums})


class Centred:
    """The rows of a stored matrix less their mean, and sums over all of them."""

    def __init__(self, scratch: Scratch, vectors: DataFrame):
        vectors = scratch.keep("vectors", usable(vectors.select("vec_id", "vector")))
        parts = vectors.select("vector").mapInArrow(_sum_rows, "at long, part long, rows long, value long")
        totals = parts.groupBy("at", "part").agg(F.sum("rows").alias("rows"), F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
        self.n = max((x.rows for x in totals), default=0)
        if any(x.rows != self.n for x in totals):
            raise ValueError("vectors differ in length")
        sums = [0] * (len(totals) // 2)
        for x in totals:
            sums[x.at] += int(x.value) << 32 * x.part
        self.size = len(sums)
        if self.n:
            self.base = np.array([s // self.n for s in sums], dtype=np.int64)
            self.rest = np.array([s % self.n for s in sums], dtype=np.int64)
            self.blocks = scratch.keep("blocks", vectors.mapInArrow(self._pack(), "ids binary, data binary"))
            scratch.drop("vectors")

    def _pack(self) -> Callable:
        base = self.base

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK_ROWS):
                    part = batch.slice(at, BLOCK_ROWS)
                    data = _matrix(part["vector"]).astype(np.int64) - base
                    ids = part["vec_id"].to_numpy(zero_copy_only=False).astype(np.int64)
                    yield pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "data": [data.tobytes()]})
        return pack

    def rows(self) -> Callable:
        """A function that gives, for each stored block of a batch, its ids, its whole numbers and its centred rows."""
        size, shift = self.size, self.rest / self.n

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for batch in batches:
                for ids, data in zip(batch["ids"], batch["data"]):
                    whole = np.frombuffer(data.as_buffer(), dtype=np.int64).reshape(-1, size)
                    yield np.frombuffer(ids.as_buffer(), dtype=np.int64), whole, whole - shift
        return blocks

    def sum(self, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``of(rows)``, a vector of fixed length, over all blocks of centred rows."""
        blocks = self.rows()

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(of(rows) for _, _, rows in blocks(batches))
            if np.ndim(total):
                yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "value": total})
        found = self.blocks.mapInArrow(partial, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
        out = np.zeros(len(found))
        out[[x.at for x in found]] = [x.value for x in found]
        return out


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):  # the second time removes what rounding left over
        vector = vector - basis.T @ (basis @ vector)
    return vector


def bidiagonalise(matrix: Centred, components: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The largest singular values of ``matrix``, their right vectors (one to a row), and the sum of all squares.

    It ends when the components asked for no longer depend on further steps and all variance that no
    step has seen is less than the smallest of them, so none can be missing; at the latest, after as many steps as a
    row has entries. Where the products die out, it goes on from a new direction.
    """
    size, random = matrix.size, np.random.default_rng(7)
    right, short, products = (np.zeros((0, size)) for _ in range(3))  # v, w and A'u, where u = Aw
    small = np.zeros((size, size))
    total = matrix.sum(lambda rows: np.array([np.einsum("ij,ij->", rows, rows)]))[0]
    vector, beta, negligible = random.standard_normal(size), 0.0, np.sqrt(total * FLAT) * 1e-4
    vector /= np.linalg.norm(vector)
    for step in range(size):
        right = np.vstack([right, vector])
        start = vector - beta * short[-1] if step else vector

        def products_of(rows: np.ndarray, start=start, short=short) -> np.ndarray:
            u = rows @ start
            return np.concatenate([rows.T @ u, (rows @ short.T).T @ u, [u @ u]])
        sums = matrix.sum(products_of)
        back, overlap, norm = sums[:size], sums[size:-1], sums[-1]
        alpha = np.sqrt(max(norm - overlap @ overlap, 0.0))
        if alpha > negligible:
            short = np.vstack([short, (start - overlap @ short) / alpha])
            products = np.vstack([products, (back - overlap @ products) / alpha])
        else:
            alpha = 0.0
            short, products = np.vstack([short, np.zeros(size)]), np.vstack([products, np.zeros(size)])
        small[step, step] = alpha
        vector = _orthogonal(products[-1], right)
        beta = np.linalg.norm(vector)
        left, values, turned = np.linalg.svd(small[:step + 1, :step + 1])
        wanted = min(components, size) - 1
        if step >= wanted and (beta * np.abs(left[-1, :wanted + 1]).max() <= CONVERGED * values[wanted]
                               and total - values @ values < values[wanted] ** 2):
            break
        if beta > negligible:
            vector = vector / beta
        elif step + 1 < size:
            beta, vector = 0.0, _orthogonal(random.standard_normal(size), right)
            vector /= np.linalg.norm(vector)
        if step + 1 < size:
            small[step, step + 1] = beta
    return values[:components], turned[:components] @ right, total


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector in coordinates of unit variance without correlation, one row for each component.

    ``vectors`` has ``vec_id`` and ``vector``, whose entries are whole numbers below 2^53 (fixed-point values), so that
    sums are exact and reruns agree. Vectors that are null, empty, or hold a null or non-finite entry are left out.
    Components are numbered from 1 by falling variance; those without variance are left out, so equal vectors or
    an empty table give no rows. ``deviation`` is the squared distance from the mean times the square of ``n``, the
    number of vectors; ``explained`` is the component's part of all variance; ``identity_error`` is the largest
    difference between the covariances of the result and the identity matrix. Repeated rows count as often as they occur.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    matrix = Centred(scratch, vectors)
    nothing = vectors.sparkSession.createDataFrame([], WHITENED)
    if not matrix.n:
        return nothing
    values, axes, total = bidiagonalise(matrix, components)
    some = (values > 0) & (values ** 2 > FLAT * total)
    values, axes, n = values[some], axes[some], matrix.n
    if not len(values):
        return nothing
    project = (axes / (values / np.sqrt(n))[:, None]).T
    covariance = matrix.sum(lambda rows: ((rows @ project).T @ (rows @ project)).ravel()).reshape(len(values), -1) / n
    error = float(np.abs(covariance - np.eye(len(values))).max())
    explained, blocks, rest = values ** 2 / total, matrix.rows(), matrix.rest

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for ids, whole, rows in blocks(batches):
            exact = whole if n * (int(np.abs(whole).max()) + 1) < 2 ** 31 / np.sqrt(len(rest)) else whole.astype(object)
            deviation = pa.array([int(x) for x in ((n * exact - rest) ** 2).sum(1)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_pydict({
                "vec_id": np.repeat(ids, k), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(ids)),
                "n": np.full(len(ids) * k, n), "deviation": deviation.take(pa.array(np.repeat(np.arange(len(ids)), k))),
                "whitened": (rows @ project).ravel(), "explained": np.tile(explained, len(ids)),
                "identity_error": np.full(len(ids) * k, error)})
    return matrix.blocks.mapInArrow(coordinates, WHITENED)
