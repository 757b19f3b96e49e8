"""Whitening of embedding vectors by Golub-Kahan-Lanczos bidiagonalisation of the centred rows.

The matrix X of centred rows stays spread over the tasks.  Each step sends a few short vectors out and gets
sums over all rows back: a left vector ``u`` has an entry per row and is kept as the combination of columns
that yields it, so every task recomputes its part of all left vectors and makes the new one orthogonal
to them.  The singular value decomposition of the small bidiagonal matrix gives components and deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditreg.llm.components import stored

LARGEST = float(1 << 62)
BLOCK_ROWS = 8192
TASK_BYTES = 32 << 20  # of vectors that one task reads in every step
CONSTANT = 1e-9  # share of the whole deviation below which a direction counts as constant


def whole_vectors(table: DataFrame, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``x``: every vector in whole steps of ``1 / scale``, plus ``shift``.

    Whole numbers make sums and distances exact.  Vectors that are null or empty or hold null or non-finite
    entries are left out; so are those whose length is not the most common one (the greatest of several).
    """
    step = lambda c: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c * scale))) + shift
    rows = table.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(
        (F.size("v") > 0) & F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))))
    rows = stored(rows.select("vec_id", F.transform("v", step).alias("x")))
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("x") == (usual["size"] if usual else 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


@dataclass(frozen=True)
class Centre:
    """The mean of ``n`` whole-number vectors as ``whole + part / n``, and how far entries are from it at most."""

    n: int
    whole: np.ndarray
    part: np.ndarray
    reach: int

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.part / self.n

    def squared_distances(self, x: np.ndarray) -> list[Decimal | None]:
        """``n * n`` times the squared distance of each row from the mean, exactly; null beyond 38 digits."""
        fits = (self.n * (self.reach + 1)) ** 2 * x.shape[1] < 1 << 63
        d = (x - self.whole).astype(np.int64 if fits else object) * self.n - self.part
        return [Decimal(int(s)) if s < 10 ** 38 else None for s in (d * d).sum(1)]


@dataclass(frozen=True)
class Whitening:
    """Components (columns, by falling deviation), their deviations, and each one's share of all variance."""

    centre: Centre
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centre.centred(x) @ self.components / self.deviations


def _blocks(rows: DataFrame) -> DataFrame:
    """Each distinct vector once, thousands to a row, so that a step reads plain matrices."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                x = _matrix(batch.slice(at, BLOCK_ROWS))
                yield pa.record_batch([pa.array([x.tobytes()], pa.binary()), pa.array([x.shape[1]], pa.int32())],
                                      ["x", "size"])

    size = rows.agg(F.sum(F.size("x") * 8)).first()[0] or 0
    return stored(rows.select("x").distinct().coalesce(size // TASK_BYTES + 1).mapInArrow(pack, "x binary, size int"))


def _sum_over(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list:
    """Sum of ``part(matrix)``, a short vector, over all blocks: added up in each task, then between tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x, size in zip(batch.column("x"), batch.column("size")):
                values = part(np.frombuffer(x.as_buffer(), np.int64).reshape(-1, size.as_py()))
                total = values if total is None else total + values
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["at", "value"])

    rows = blocks.mapInArrow(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).collect()
    return [value for _, value in sorted(rows)]


def _centre(rows: DataFrame, blocks: DataFrame) -> Centre | None:
    # Upper and lower halves are added up apart, which no number of rows overflows.
    sums = _sum_over(blocks, lambda x: np.concatenate([[len(x)], (x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0)]), "long")
    if not sums:
        return None
    n, size = sums[0], len(sums) // 2
    totals = [(high << 32) + low for high, low in zip(sums[1:size + 1], sums[size + 1:])]
    lowest, highest = rows.agg(F.min(F.array_min("x")), F.max(F.array_max("x"))).first()
    return Centre(n, np.array([t // n for t in totals], np.int64), np.array([t % n for t in totals], np.int64),
                  highest - lowest)


def bidiagonalise(blocks: DataFrame, centre: Centre, steps: int, scale: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal ``V`` and upper bidiagonal ``B`` with ``X V = U B`` for orthonormal ``U``.

    A product ``Xv`` and the product ``X'u`` with its result are summed in one pass over the rows.  A direction in
    which the rows do not vary gets a zero in ``B``, and the search goes on from a new random direction.
    """
    random, size = np.random.default_rng(seed), len(centre.whole)
    right, left, back = np.zeros((size, 0)), np.zeros((size, 0)), np.zeros((size, 0))  # V, columns giving U, X'U
    small = np.zeros((steps, steps))

    def new_direction(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - right @ (right.T @ v)
        return v

    v = random.standard_normal(size)
    v, beta = v / np.linalg.norm(v), 0.0
    for k in range(steps):
        q = v - beta * left[:, -1] if k else v

        def products(x: np.ndarray) -> np.ndarray:
            rows = centre.centred(x)
            u = rows @ q
            return np.concatenate([[u @ u], u @ rows, u @ (rows @ left)])

        sums = np.array(_sum_over(blocks, products))
        back_u, along = sums[1:size + 1], sums[size + 1:]
        alpha = np.sqrt(max(sums[0] - along @ along, 0.0))
        right = np.column_stack([right, v])
        if alpha > CONSTANT * scale:
            u, back_u = (q - left @ along) / alpha, (back_u - back @ along) / alpha
        else:
            alpha, u, back_u = 0.0, np.zeros(size), np.zeros(size)
        small[k, k] = alpha
        left, back = np.column_stack([left, u]), np.column_stack([back, back_u])
        v = new_direction(back_u - alpha * right[:, -1])
        beta = np.linalg.norm(v)
        if beta <= CONSTANT * scale:
            v, beta = new_direction(random.standard_normal(size)), 0.0
        if k + 1 < steps:
            small[k, k + 1] = beta
            v = v / np.linalg.norm(v)
    return right, small


def fit(rows: DataFrame, components: int = 16, steps: int | None = None, seed: int = 3) -> Whitening | None:
    """Learn the whitening of ``rows.x`` from each distinct vector once; None for a table without vectors.

    By default there are as many ``steps``, each a pass over the data, as a vector has entries: the result is then
    exact to rounding, equal variances included.  Fewer steps suffice where the leading variances stand out.
    Directions in which the vectors do not vary are no components, so there can be fewer than asked for.
    """
    blocks = _blocks(rows)
    centre = _centre(rows, blocks)
    if centre is None:
        return None
    size, n = len(centre.whole), centre.n
    total = _sum_over(blocks, lambda x: np.array([(centre.centred(x) ** 2).sum()]))[0]
    right, small = bidiagonalise(blocks, centre, min(steps or size, size), np.sqrt(total), seed)
    _, sigma, turned = np.linalg.svd(small)
    kept = (sigma > CONSTANT * np.sqrt(total)) & (np.arange(len(sigma)) < components)
    model = Whitening(centre, right @ turned.T[:, kept], sigma[kept] / np.sqrt(n), sigma[kept] ** 2 / (total or 1))

    def moments(x: np.ndarray) -> np.ndarray:
        y = model.whitened(x)
        return np.concatenate([y.sum(0), (y.T @ y).ravel()])

    k = len(model.deviations)
    sums = np.array(_sum_over(blocks, moments)) / n if k else np.zeros(0)
    covariance = sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k])
    error = float(np.abs(covariance - np.eye(k)).max()) if k else 0.0
    return Whitening(centre, model.components, model.deviations, model.explained, error)


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """Each row of ``rows`` (from ``whole_vectors``) with ``whitened``, its coordinates on the components in units
    of their deviations, and ``distance``: its squared distance from the mean, times ``n * n``, as an exact number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                yield pa.record_batch([batch.column("vec_id"), pa.array(list(model.whitened(x)), pa.list_(pa.float64())),
                                       pa.array(model.centre.squared_distances(x), pa.decimal128(38, 0))],
                                      ["vec_id", "whitened", "distance"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id {kind}, whitened array<double>, distance decimal(38,0)")
