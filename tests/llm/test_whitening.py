import numpy as np
import pytest

from emporia.llm import jobs, whitening


@pytest.mark.parametrize("length, spread", [(5, 0.0), (64, 0.0), (200, 1.0)])
def test_largest_eigenpairs_match_a_dense_solver(length, spread):
    rng = np.random.default_rng(length)
    x = rng.normal(size=(1000, length)) / np.arange(1, length + 1) ** spread
    matrix = x.T @ x
    count = min(16, length)
    values, vectors = whitening.largest_eigenpairs(lambda columns: matrix @ columns, length, count)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * values[0]
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)


def test_whitened_vectors_match_numpy(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 20)) * np.linspace(3, 1, 20)
    odd = [(900, None), (901, [None] * 20), (902, [float("nan")] * 20), (903, [1.0]), (904, []), (905, [float("inf")] + [0.0] * 19)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300 + i, vectors[0].tolist()) for i in range(150)] + [(None, vectors[1].tolist())]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = jobs.whitened_vectors(spark, str(tmp_path)).toPandas()
    assert len(found) == 451 * 16 and set(found["n"]) == {300} and found["identity_error"].max() < 1e-10

    fixed = np.floor(64 * vectors).astype(int) + 1_000_000
    sums = fixed.sum(0)
    centred = fixed - sums / 300
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    whitened = centred @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    for component, own in found[found["vec_id"] < 300].groupby("component"):
        own = own.sort_values("vec_id")
        expected = whitened[:, component - 1]
        assert min(np.abs(own["whitened"] - sign * expected).max() for sign in (1, -1)) < 1e-8
        assert np.allclose(own["explained"], values[-component] / values.sum(), rtol=1e-10)
        assert own["deviation"].tolist() == ((300 * fixed - sums) ** 2).sum(1).tolist()


def test_whitening_of_few_vectors(spark):
    rows = spark.createDataFrame([([1, 2, 3], "a"), ([1, 2, 3], "b"), ([5, 2, 3], "c")], "x array<long>, whitened string")
    model = whitening.fit(rows, "x")
    found = [r.whitened for r in whitening.with_whitened(rows, model, "x").collect()]
    assert model.rows == 2 and np.allclose(np.abs(found), 1) and found[0] == found[1]
    alone = whitening.fit(rows.limit(1), "x")
    assert [r.whitened for r in whitening.with_whitened(rows.limit(1), alone, "x").collect()] == [[]]
    assert whitening.with_whitened(rows.limit(0), whitening.fit(rows.limit(0), "x"), "x").count() == 0
