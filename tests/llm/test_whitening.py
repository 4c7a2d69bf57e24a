"""Whitened embeddings against a plain computation with fractions and numpy."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from pluvia.llm import queries
from pluvia.llm.whitening import fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, embedding array<float>, squares string, n int"


def plain_whitening(vectors, components):
    """Coded vectors, exact deviations, variances and whitened values of a list of usable vectors."""
    coded = [[math.floor(64 * float(c)) + 1_000_000 for c in v] for v in vectors]
    n, sums = len(coded), [sum(column) for column in zip(*coded)]
    deviations = [sum((n * x - s) ** 2 for x, s in zip(row, sums)) for row in coded]
    centred = np.array([[float(Fraction(n * x - s, n)) for x, s in zip(row, sums)] for row in coded])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:components]
    return deviations, values[order], centred @ axes[:, order] / np.sqrt(values[order]), values.sum()


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    return (rng.standard_normal((300, 6)) * [9, 5, 3, 2, 1, 0.5] + 100).astype(np.float32).tolist()


def test_components_equal_the_plain_version(spark, vectors):
    unusable = [None, [], [1.0] * 5, [None] + [0.0] * 5, [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5]
    rows = [(i, v, "own", 1) for i, v in enumerate(vectors)] + [(None, v, "own", 1) for v in unusable]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    fitted = fit_whitening(df, components=4)
    deviations, values, white, total = plain_whitening(vectors, 4)
    assert fitted.n == len(vectors)
    np.testing.assert_allclose(fitted.variances, values, rtol=1e-12)
    np.testing.assert_allclose(fitted.explained, values / total, rtol=1e-12)
    got = sorted(whiten(df, fitted).collect())
    assert [int(r.deviation) for r in got] == deviations
    signs = np.sign(got[0].whitened) * np.sign(white[0])
    np.testing.assert_allclose(np.array([r.whitened for r in got]) * signs, white, atol=1e-10)
    assert identity_error(whiten(df, fitted), fitted) < 1e-12


def test_sums_beyond_64_bits_stay_exact(spark):
    vectors = [[3e12, 1.0], [-2e12, 2.0], [5e11, 7.0], [1.0, -4.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = sorted(whiten(df, fit_whitening(df)).collect())
    assert [int(r.deviation) for r in got] == plain_whitening(vectors, 2)[0]


def test_repeated_vectors_have_fewer_components(spark):
    one_line = spark.createDataFrame([(i % 3, [float(i % 3), 2.0 * (i % 3), 1.0]) for i in range(9)], "vec_id long, embedding array<double>")
    fitted = fit_whitening(one_line)
    assert len(fitted.variances) == 1 and whiten(one_line, fitted).count() == 9
    same = spark.createDataFrame([(1, [1.0, 2.0])] * 4, "vec_id long, embedding array<double>")
    fitted = fit_whitening(same)
    assert [(int(r.deviation), r.whitened) for r in whiten(same, fitted).collect()] == [(0, [])] * 4


def test_a_table_without_usable_vectors_gives_no_rows(spark):
    for rows in ([], [(1, None), (2, [None])]):
        df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        fitted = fit_whitening(df)
        assert whiten(df, fitted).count() == 0 and identity_error(whiten(df, fitted), fitted) == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_embedding_job_matches_the_plain_version(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    good = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding and all(c is not None and math.isfinite(c) for c in r.embedding)]
    deviations, values, white, total = plain_whitening([r.embedding for r in good], 32)
    rows = queries.whitened_embeddings(spark, folder).collect()
    assert len(rows) == 32 * len(good)
    place = {r.vec_id: i for i, r in enumerate(good)}
    for r in rows:
        i, k = place[r.vec_id], r.component - 1
        assert (r.n, r.deviation) == (len(good), deviations[i])
        assert abs(abs(r.whitened) - abs(white[i, k])) < 1e-9
        assert math.isclose(r.explained, values[k] / total, rel_tol=1e-9) and r.identity_error < 1e-9
