import numpy as np
import pytest

from tallyloom.llm import exact_spectrum, whitening


def brute(rows, most):
    kept = [(k, v) for k, v in rows if v and None not in v and np.isfinite(v).all()]
    x = np.floor(64 * np.array([v for _, v in kept], float)) + 1_000_000
    fitted = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    n, sums = len(fitted), fitted.sum(axis=0)
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    return kept, n, deviation, (x - fitted.mean(axis=0)) @ vectors / np.sqrt(values), values / np.cov(fitted.T, bias=True).trace()


def test_matches_floating_point_whitening(spark):
    draw = np.random.default_rng(3)
    plain = (draw.normal(size=(300, 20)) * np.linspace(0.1, 2, 20)).astype(np.float32).tolist()
    rows = [*enumerate(plain), *((i, plain[7]) for i in range(300, 500)), (None, plain[0]), (600, None), (601, []),
            (602, [None] * 20), (603, plain[1][:19] + [float("nan")]), (604, plain[1][:19] + [float("inf")])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, component int")
    got = whitening.whiten(vectors.repartition(5)).collect()
    kept, n, deviation, whitened, explained = brute(rows, 16)
    assert len(got) == 16 * len(kept)
    assert all(r.n == n == 300 and r.identity_error < 1e-9 for r in got)
    found = {(r.vec_id, r.component): r for r in got}
    signs = [np.sign(found[5, c + 1].whitened * whitened[5, c]) for c in range(16)]
    for i, (key, _) in enumerate(kept):
        for c in range(16):
            r = found[key, c + 1]
            assert r.deviation == deviation[i]
            assert r.whitened == pytest.approx(signs[c] * whitened[i, c], abs=1e-8)
            assert r.explained == pytest.approx(explained[c], rel=1e-9)


def test_few_dimensions_equal_vectors_and_none(spark):
    kind = "vec_id long, embedding array<double>"
    flat = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0]) for i in range(9)], kind)
    assert {(r.component, r.explained) for r in whitening.whiten(flat).collect()} == {(1, 1.0)}
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], kind)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], kind)).count() == 0
    huge = whitening.whiten(spark.createDataFrame([(1, [1e300, 2.0]), (2, [-5e9, 7.0]), (3, [0.0, 1.0])], kind)).collect()
    assert len(huge) == 6 and {r.deviation for r in huge if r.vec_id == 1} == {None}
    mixed = spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], kind)
    with pytest.raises(Exception, match="different lengths"):
        whitening.whiten(mixed).collect()


def test_products_are_exact():
    rows = np.array([[2**61 - 1, -(2**60) - 7, 3], [5, -(2**47), 2**17], [-1, 0, -(2**16)]])
    want = rows.astype(object).T @ rows.astype(object)
    assert (whitening.products(rows) == want).all()


def test_equal_and_close_eigenvalues(spark):
    draw = np.random.default_rng(5).integers(-3, 4, (6, 6)).astype(object)
    for diagonal in ([5, 5, 3, 0, 0, 7], [0] * 6, [1, 1, 1, 1, 1, 1], [10**9, 10**9 + 1, 10**9 - 1, 0, 1, 1]):
        own = np.diag(diagonal).astype(object)
        values, vectors = exact_spectrum.largest_components(spark, own, 4)
        want = sorted((x for x in diagonal if x), reverse=True)[:4]
        assert [float(v) for v in values] == pytest.approx(want, rel=1e-15)
        assert np.abs(own.astype(float) @ vectors - vectors * [float(v) for v in values]).max(initial=0) <= 1e-6
        assert np.abs(vectors.T @ vectors - np.eye(len(want))).max(initial=0) < 1e-14
    own = draw @ draw.T
    polynomial = exact_spectrum.characteristic_polynomial(spark, own)
    assert np.polyval([float(c) for c in reversed(polynomial)], 0) == pytest.approx(np.linalg.det(own.astype(float)), abs=1e-3)
    assert polynomial[-1] == 1 and polynomial[-2] == -np.trace(own)
