import numpy as np

from footfall.llm.whitening import eigenvectors, whiten, whitened_components


def test_eigenvectors_of_clustered_values():
    rng = np.random.default_rng(1)
    q = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    for values in (np.geomspace(1, 1e-6, 40), np.r_[np.full(5, 2.0), 1 + 1e-9 * np.arange(5), np.linspace(0.9, 0.1, 30)]):
        matrix = (q * values) @ q.T
        matrix = (matrix + matrix.T) / 2
        found, x = eigenvectors(matrix)
        assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14
        assert np.abs(x.T @ x - np.eye(40)).max() < 1e-14 and np.abs(matrix @ x - x * found).max() < 1e-14


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 20 + 10 ** 6).astype(int)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900 + i, vectors[0].tolist()) for i in range(50)]
    rows += [(990, None), (991, []), (992, [1, None, 2, 3, 4, 5]), (993, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").selectExpr("*", "1 as whitened", "2 as n")
    result, facts = whiten(table, 4)
    found = {r.vec_id: r for r in result.collect()}
    assert set(found) == {*range(300), *range(900, 950)} and facts["n"] == len({tuple(v) for v in vectors.tolist()}) == 300
    centred = vectors - vectors.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    want = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([found[i].whitened for i in range(300)])
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-9 and found[900].whitened == found[0].whitened
    assert np.allclose(facts["explained"], values[::-1][:4] / values.sum()) and facts["identity_error"] < 1e-10
    assert found[7].deviation == sum((300 * int(x) - int(s)) ** 2 for x, s in zip(vectors[7], vectors.sum(axis=0)))


def test_tables_without_variance(spark):
    schema = "vec_id long, vector array<double>"
    assert whitened_components(spark.createDataFrame([], schema)).count() == 0
    assert whitened_components(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 5.0, 2.0 * i]) for i in range(5)], schema)
    assert {r.component for r in whitened_components(line).collect()} == {1}
