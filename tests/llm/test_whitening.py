"""Whitening against a singular value decomposition of the centred rows."""

from __future__ import annotations

import numpy as np
import pytest

from immoflow.llm import jobs
from immoflow.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id long, vec array<long>, n long, whitened string"


def made_rows(n: int = 400, length: int = 6) -> np.ndarray:
    """Made-up rows far from zero, whose variances differ by many powers of ten."""
    draw = np.random.default_rng(4)
    return np.floor(draw.standard_normal((n, length)) * 10.0 ** np.arange(length)).astype(np.int64) + 1_000_000


def table(spark, rows):
    return spark.createDataFrame([(i, row, None, None) for i, row in enumerate(rows)], SCHEMA).repartition(5)


def test_against_singular_values(spark):
    rows = made_rows()
    found = {r.vec_id: r for r in whiten(table(spark, rows.tolist()), 4).collect()}
    n, sums = len(rows), rows.sum(axis=0)
    away = (n * rows - sums).astype(object)
    spread, sides = np.linalg.svd(away.astype(float) / n, full_matrices=False)[1:]
    size = spread ** 2 / n
    white = away.astype(float) / n @ sides.T / np.sqrt(size)
    assert len(found) == n
    got = np.array([found[i].whitened for i in range(n)])
    signs = np.sign((got * white[:, :4]).sum(axis=0))
    np.testing.assert_allclose(got * signs, white[:, :4], atol=1e-7)
    np.testing.assert_allclose(found[0].explained, (size / size.sum())[:4], rtol=1e-10)
    assert [found[i].deviation for i in range(n)] == (away ** 2).sum(axis=1).tolist()
    assert found[0].identity_error < 1e-9 and found[0].n == n


def test_small_variances_are_exact(spark):
    rows = made_rows()
    model = fit_whitening(table(spark, rows.tolist()), 6, 6)
    assert len(model.variances) == 6 and model.identity_error(table(spark, rows.tolist())) < 1e-6


def test_odd_vectors(spark):
    rows = [row[:3] + [7] + [row[0] + row[1]] for row in made_rows(50).tolist()]  # two of five say nothing new
    odd = [None, [1, None, 3, 4, 5], [1, 2], [], rows[0], rows[0]]
    found = whiten(table(spark, rows + odd), 5).collect()
    assert len(found) == 52 and all(len(r.whitened) == 3 for r in found)
    assert found[0].identity_error < 1e-6
    assert [(r.n, r.whitened, r.deviation) for r in whiten(table(spark, [[1, 2]]), 2).collect()] == [(1, [], 0)]
    assert whiten(table(spark, []), 2).collect() == []
    assert [r.whitened for r in whiten(table(spark, [[], []]), 2).collect()] == [[], []]
    large = whiten(table(spark, [[0], [1 << 32]]), 1).collect()
    assert [r.deviation for r in large] == [None, None]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_job(spark, folder):
    from tests.conftest import data_dir

    found = jobs.whitened_vectors(spark, data_dir(folder)).toPandas()
    table = spark.read.parquet(f"{data_dir(folder)}/embeddings.parquet").toPandas()
    kept = table[[v is not None and np.isfinite(np.array(v, float)).all() for v in table["embedding"]]]
    assert len(found) == 32 * len(kept) and set(found["vec_id"]) == set(kept["vec_id"])
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9
    wide = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    assert wide.shape == (kept["vec_id"].nunique(), 32)
