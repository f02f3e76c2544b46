"""Vector search and near-duplicate vectors against all pairs, over made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockside.llm import lattice_dedup, vector_search
from dockside.llm.lattice_dedup import lattice_point, vector_components
from dockside.llm.vector_search import nearest_neighbours

ODD = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, [], [1.0, 2.0]]
SCHEMA = "vec_id long, embedding array<double>, list int, cell string"


def made_up(n, seed=0, copies=0):
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, 16))
    x[1:1 + copies] = x[0] + 0.04 * rng.standard_normal((copies, 16))
    return x / np.linalg.norm(x, axis=1)[:, None]


def frame(spark, x, more=()):
    rows = [(i, v.tolist(), 1, "c") for i, v in enumerate(x)]
    return spark.createDataFrame(rows + list(more), SCHEMA).repartition(3)


def odd_rows(start):
    return [(start + i, v, 1, "c") for i, v in enumerate(ODD)]


@pytest.mark.parametrize("block", [vector_search.BLOCK, 100])
def test_search_finds_nearly_all_neighbours(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    x = made_up(900, copies=30)
    x[5] = x[3]
    got = nearest_neighbours(frame(spark, x, odd_rows(2000)), F.col("vec_id") % 10 == 0, lists=16, probes=13).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert set(found) == {*range(0, 900, 10)}
    hits = 0
    for q, own in found.items():
        d = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        true = sorted((v, i) for i, v in enumerate(d) if i != q)[:10]
        assert len(own) == 10 and own == sorted(own)
        assert all(s == pytest.approx(d[i]) for s, i in own)
        hits += len({i for _, i in own} & {i for _, i in true})
    assert hits >= 0.9 * 10 * len(found)


def test_search_returns_all_of_few(spark):
    x = made_up(6)
    got = nearest_neighbours(frame(spark, x, [(0, x[0].tolist(), 1, "c"), (None, x[1].tolist(), 1, "c")]), F.col("vec_id") == 0)
    assert sorted(r.vec_id for r in got.collect()) == [1, 2, 3, 4, 5]
    assert nearest_neighbours(frame(spark, x[:0], odd_rows(0)[:4]), F.lit(True)).count() == 0


def test_lattice_point_is_the_nearest():
    x = np.random.default_rng(3).uniform(-3, 3, (300, 8))
    point = lattice_point(x)
    doubled = 2 * point
    assert (doubled == np.rint(doubled)).all() and (point.sum(axis=1) % 2 == 0).all()
    assert ((doubled % 2).sum(axis=1) % 8 == 0).all()
    near = ((x - point) ** 2).sum(axis=1)
    for step in lattice_dedup._steps():
        assert (near <= ((x - point - step) ** 2).sum(axis=1) + 1e-9).all()


@pytest.mark.parametrize("block", [lattice_dedup.BLOCK, 16])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(lattice_dedup, "BLOCK", block)
    x = made_up(400, seed=7, copies=60)
    x[200:220] = x[199]
    close = x @ x.T >= 0.95
    np.fill_diagonal(close, False)
    got = {r.vec_id: r for r in vector_components(frame(spark, x, odd_rows(2000))).collect()}
    assert len(got) == 400 + len(ODD)
    root = np.arange(400)
    for _ in range(50):
        root = np.minimum(root, np.where(close, root[None, :], 400).min(axis=1))
    assert [got[i].n_links for i in range(400)] == close.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(400)] == root.tolist()
    assert all(got[i].kept == (root[i] == i) for i in range(400))
    assert all((r.n_links, r.component_id, r.kept) == (0, i, True) for i, r in got.items() if i >= 2000)


def test_no_vectors(spark):
    assert vector_components(frame(spark, made_up(2)).limit(0)).count() == 0
