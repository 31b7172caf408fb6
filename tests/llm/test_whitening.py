"""Whitened vectors equal those from an eigendecomposition of the whole covariance matrix."""

import math

import numpy as np

from tallybayes.llm.whitening import whitened


def plain_whitening(rows, count=4):
    """Of ``(key, vector)`` rows: the scaled vectors, sums, components and variances, by definition."""
    usable = [(i, [math.floor(256 * c) for c in v]) for i, v in rows
              if v and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.array(sorted({tuple(x) for _, x in usable}))
    centred = fit - fit.mean(0)
    variances, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    order = np.argsort(-variances)[:count]
    return usable, fit, vectors[:, order], variances[order], variances.sum()


def check_whitening(found, rows, count=4):
    usable, fit, vectors, variances, total = plain_whitening(rows, count)
    n, sums = len(fit), fit.sum(0)
    by_row = {(r.vec_id, r.component): r for r in found}
    assert len(found) == len(usable) * count
    signs = {}
    for i, x in usable:
        deviation = sum((n * int(a) - int(s))**2 for a, s in zip(x, sums))
        for c in range(count):
            row = by_row[i, c + 1]
            expected = (np.array(x) - fit.mean(0)) @ vectors[:, c] / math.sqrt(variances[c])
            if abs(expected) > 1e-3:
                signs.setdefault(c, math.copysign(1, row.whitened * expected))
                assert abs(row.whitened * signs[c] - expected) < 1e-8
            assert (row.n, row.deviation) == (n, deviation)
            assert abs(row.explained / (variances[c] / total) - 1) < 1e-9 and row.identity_error < 1e-9


def _table(spark, rows):
    return spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<double>, n int").repartition(3)


def test_equals_eigendecomposition(spark):
    random = np.random.default_rng(3)
    mixed = random.standard_normal((400, 12)) * np.linspace(2, 0.3, 12) @ random.standard_normal((12, 12)) * 0.1
    rows = [(i, v) for i, v in enumerate(mixed.tolist())]
    rows += [(1000 + i, rows[3][1]) for i in range(200)]  # copies don't move the mean
    rows += [(2000, None), (2001, []), (2002, [None] * 12), (2003, [math.nan] * 12), (2004, [math.inf] + [0.1] * 11)]
    check_whitening(whitened(_table(spark, rows)).collect(), rows)


def test_directions_without_variance_and_equal_variances(spark):
    # Three directions, two of them of equal variance, in five dimensions.
    rows = [(i, [a, b, c, 1.0, 1.0]) for i, (a, b, c) in enumerate(
        [(2, 0, 0), (-2, 0, 0), (0, 1, 0), (0, -1, 0), (0, 0, 1), (0, 0, -1)])]
    rows = [(i, [float(c) for c in v]) for i, v in rows]
    found = whitened(_table(spark, rows)).collect()
    assert sorted({r.component for r in found}) == [1, 2, 3]
    assert max(r.identity_error for r in found) < 1e-9
    shares = {r.component: r.explained for r in found}
    assert np.allclose([shares[1], shares[2], shares[3]], [8 / 12, 2 / 12, 2 / 12])


def test_vectors_of_other_lengths_and_too_large_ones_are_left_out(spark):
    rows = [(i, [float(i), float(i % 3)]) for i in range(9)] + [(20, [1.0]), (21, [1e30, 0.0])]
    assert {r.vec_id for r in whitened(_table(spark, rows)).collect()} == set(range(9))


def test_large_deviations(spark):
    rows = [(i, [(-1.0)**i * 8e6, float(i)]) for i in range(40)]
    found = {r.vec_id: r.deviation for r in whitened(_table(spark, rows)).collect()}
    assert set(found.values()) == {None}
    smaller = [(i, [(-1.0)**i * 1e5, float(i)]) for i in range(40)]
    check_whitening(whitened(_table(spark, smaller), 2).collect(), smaller, 2)


def test_nothing_varies(spark):
    assert whitened(_table(spark, [])).collect() == []
    assert whitened(_table(spark, [(1, [0.5, 0.5]), (2, [0.5, 0.5])])).collect() == []
