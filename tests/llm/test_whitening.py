"""Whitening against a direct eigendecomposition, on small made-up vectors."""

import math

import numpy as np
import pytest

from creditreg.llm import jobs, whitening

ROW = "vec_id long, embedding array<double>, x string, size int"  # the last two clash with names the operator uses


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], ROW).repartition(3)


def made_up_vectors():
    random = np.random.default_rng(5)
    x = random.standard_normal((300, 8)) @ np.diag([5, 4, 3, 2, 1, 1, 0.5, 0]) @ random.standard_normal((8, 8))
    odd = [None, [], [math.nan] * 8, [math.inf] + [0.0] * 7, [None] + [1.0] * 7, [1.0, 2.0]]
    return [*x.tolist(), *x[:40].tolist(), *odd], np.vstack([x, x[:40]])


def test_whitening_equals_a_direct_decomposition(spark):
    vectors, valid = made_up_vectors()
    rows = whitening.whole_vectors(frame(spark, vectors))
    model = whitening.fit(rows, components=5)
    x = np.floor(64 * valid).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert model.centre.n == n and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[:5] / values.sum(), rtol=1e-9)
    got = {r.vec_id: r for r in whitening.whiten(rows, model).collect()}
    assert sorted(got) == list(range(len(valid)))
    assert [int(got[i].distance) for i in range(len(valid))] == ((n * x - sums) ** 2).sum(1).tolist()
    whitened = np.array([got[i].whitened for i in range(len(valid))])
    assert np.allclose(np.abs(whitened), np.abs((x - sums / n) @ axes[:, :5] / np.sqrt(values[:5])), atol=1e-8)


def test_equal_variances_and_constant_entries(spark):
    # Two directions of one variance, and a third without any.
    model = whitening.fit(whitening.whole_vectors(frame(spark, [[1.0, 0.0, 5.0], [-1.0, 0.0, 5.0], [0.0, 1.0, 5.0], [0.0, -1.0, 5.0]])))
    assert np.allclose(model.explained, [0.5, 0.5]) and model.identity_error < 1e-12


@pytest.mark.parametrize("entry", [1e300, -1e300, 2.0 ** 40])
def test_distances_of_huge_entries_are_exact_or_null(spark, entry):
    rows = whitening.whole_vectors(frame(spark, [[entry, 0.0], [0.0, 1.0], [1.0, 0.0]]))
    x = np.array([r.x for r in rows.orderBy("vec_id").collect()], object)
    exact = [int(d) for d in ((3 * x - x.sum(0)) ** 2).sum(1)]
    got = [r.distance for r in whitening.whiten(rows, whitening.fit(rows)).orderBy("vec_id").collect()]
    assert got == [d if d < 10 ** 38 else None for d in exact]


def test_whitened_embeddings_of_a_folder(spark, work_dir):
    frame(spark, made_up_vectors()[0]).write.parquet(f"{work_dir}/embeddings.parquet")
    rows = jobs.whitened_embeddings(spark, work_dir)
    assert dict(rows.dtypes) == dict(vec_id="bigint", component="int", n="bigint", deviation="bigint", whitened="double",
                                     explained="double", identity_error="double")
    assert rows.count() == 340 * 8
    frame(spark, [None]).write.parquet(f"{work_dir}/none/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, f"{work_dir}/none").count() == 0
