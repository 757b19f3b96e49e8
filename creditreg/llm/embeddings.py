"""Near-duplicate vectors by Euclidean p-stable hashing, confirmed by exact cosines.

Vectors are scaled to length 1, where a cosine is a distance.  Each of several tables
projects them on random directions and quantises the results; vectors in the same bucket
of a table are compared exactly.  Large buckets are cut into tiles that are compared pairwise in
tasks of bounded size, and only sums and one link per vector leave a task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditreg.llm.components import connected_components, stored

STEP = 2.0  # width of a quantisation step
UNRELATED = math.sqrt(2)  # distance of orthogonal unit vectors


def same_step(distance: float) -> float:
    """Chance that two points at ``distance`` fall into the same step on a random direction."""
    r = STEP / distance
    return 1 - 2 * NormalDist().cdf(-r) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


@dataclass(frozen=True)
class HashTables:
    """How many directions make a bucket, and how many tables there are."""

    directions: int
    tables: int
    seed: int = 7

    @classmethod
    def for_rows(cls, rows: int, cosine: float, recall: float, bucket_rows: int = 32) -> HashTables:
        """Unrelated vectors should share a bucket with ``bucket_rows`` others at most, however many
        ``rows`` there are; pairs right at the threshold should be found with chance ``recall``."""
        directions = max(4, round(math.log(max(rows, 1) / bucket_rows + 1) / -math.log(same_step(UNRELATED))))
        met = same_step(math.sqrt(2 - 2 * cosine)) ** directions
        return cls(directions, math.ceil(math.log(1 - recall) / math.log(1 - met)))

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """Bucket number of each unit vector (row) in each table (column)."""
        size = units.shape[1]
        random = np.random.default_rng([self.seed, size])
        lines = random.standard_normal((size, self.directions * self.tables))
        shifts = random.uniform(0, STEP, self.directions * self.tables)
        steps = np.floor((units @ lines + shifts) / STEP).astype(np.int64)
        factors = random.integers(1, 1 << 62, self.directions) * 2 + 1
        return (steps.reshape(len(units), self.tables, self.directions) * factors).sum(2) + size


def _units(vectors: list[bytes]) -> np.ndarray:
    v = np.frombuffer(b"".join(vectors)).reshape(len(vectors), -1)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _valid_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (its doubles as bytes); null where no cosine is defined.

    Vectors are divided by a power of two that brings their largest component below 1: squares of
    very large or very small doubles would overflow or vanish.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for values in batch.column("embedding"):
                v = np.array(values.as_py() or [], np.float64)  # null components become NaN
                valid = v.any() and np.isfinite(v).all()
                out.append((np.ldexp(v, -np.frexp(np.abs(v).max())[1]) + 0.0).tobytes() if valid else None)
            yield pa.record_batch([batch.column("vec_id"), pa.array(out, pa.binary())], ["vec_id", "vector"])

    return table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        run, "vec_id long, vector binary")


def _linked(cell: pd.DataFrame, hashing: HashTables, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each bucket tile pair in ``cell``: vector ids, links found there first, and a linked smaller id."""
    cell = cell.sort_values(["size", "tab", "bucket", "i", "j"], kind="stable")
    keys = cell[["size", "tab", "bucket", "i", "j"]].to_numpy()
    cuts = [0, *(np.nonzero((keys[1:] != keys[:-1]).any(1))[0] + 1), len(cell)]
    vectors, ids, copies, tile = (cell[c].to_numpy() for c in ("vector", "vec_id", "copies", "tile"))
    for a, b in zip(cuts, cuts[1:]):
        if b - a < 2:
            continue
        units = _units(vectors[a:b])
        near = np.triu(units @ units.T >= cosine, 1)
        _, table, _, i, j = keys[a]
        if i != j:
            near &= tile[a:b, None] != tile[None, a:b]
        r, c = np.nonzero(near)
        if not len(r):
            continue
        # A pair that met in an earlier table was counted there.
        buckets = hashing.buckets(units)
        new = np.ones(len(r), bool)
        for earlier in range(table):
            new &= buckets[r, earlier] != buckets[c, earlier]
        r, c = r[new], c[new]
        n, own = b - a, copies[a:b].astype(float)
        links = np.bincount(r, own[c], n) + np.bincount(c, own[r], n)
        root = ids[a:b].copy()
        before = None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, r, before[c])
            np.minimum.at(root, c, before[r])
        met = links > 0
        yield ids[a:b][met], links[met].astype(np.int64), root[met]


def near_duplicate_vectors(table: DataFrame, cosine: float = 0.9, recall: float = 0.98,
                           tile_rows: int = 1000) -> DataFrame:
    """Links and groups among vectors whose cosine is at least ``cosine``.

    ``table`` has ``vec_id`` and ``embedding`` (an array of numbers); other columns are not read.
    Returns a row per input row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest ``vec_id`` reachable) and ``kept`` (whether that is its own).  Vectors that are null,
    empty, zero or hold null or non-finite numbers link with nothing, nor do vectors of different lengths
    or rows without an id.  Links below the threshold are never returned; a pair right at it is found
    with chance ``recall``, closer ones almost surely, equal vectors always.
    """
    vectors = stored(_valid_vectors(table))
    # Equal vectors are compared once, as one vector with a number of copies.
    distinct = stored(vectors.where("vector is not null and vec_id is not null").groupBy("vector").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    hashing = HashTables.for_rows(distinct.count(), cosine, recall)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector = batch.column("vector").to_pylist()
            rows = np.empty((len(vector), hashing.tables), np.int64)
            sizes = np.array([len(v) for v in vector])
            for size in np.unique(sizes):
                same = np.nonzero(sizes == size)[0]
                rows[same] = hashing.buckets(_units([vector[k] for k in same]))
            yield pa.record_batch([batch.column("vec_id"), pa.array(list(rows), pa.list_(pa.int64()))],
                                  ["vec_id", "buckets"])

    placed = stored(distinct.select("vec_id", "vector").mapInArrow(hashed, "vec_id long, buckets array<long>")
                    .select("vec_id", F.posexplode("buckets").alias("tab", "bucket")))
    sizes = placed.groupBy("tab", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / tile_rows).cast("int")
    tiled = (placed.join(sizes, ["tab", "bucket"])
             .withColumn("tiles", tiles).withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("vec_id", "tab", "bucket", "tile", F.least("tile", "other").alias("i"),
                     F.greatest("tile", "other").alias("j")))
    cells = max(1, distinct.count() * hashing.tables // tile_rows)
    cell = F.pmod(F.xxhash64("tab", "bucket", "i", "j"), F.lit(cells))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        found = list(_linked(cell.assign(size=cell["vector"].map(len)), hashing, cosine))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(("vec_id", "links", "root"), columns)))

    found = stored(tiled.join(distinct, "vec_id").withColumn("cell", cell).groupBy("cell").applyInPandas(
        compare, "vec_id long, links long, root long"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("vec_id", "root"))
    classes = stored(distinct.join(links, "vec_id", "left").join(roots, F.col("vec_id") == F.col("node"), "left").select(
        "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        F.coalesce("root", "vec_id").alias("root")))
    linked = F.col("vec_id").isNotNull() & F.col("root").isNotNull()
    return (vectors.join(classes, "vector", "left")
            .select("vec_id", F.when(linked, F.col("links")).otherwise(0).alias("n_links"),
                    F.when(linked, F.col("root")).otherwise(F.col("vec_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
