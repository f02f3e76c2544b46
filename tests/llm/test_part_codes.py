"""Vector codes against plain Lloyd rounds over all entries, with vectors made up for the test."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from dockside.llm import part_codes
from dockside.llm.part_codes import codebooks, with_codes
from dockside.llm.queries import embedding_codes

ODD = [None, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [None] + [1.0] * 7, [], [1.0, 2.0]]


def plain(x, parts, entries, rounds):
    """Books, codes and errors of the rows of ``x``."""
    rows = np.floor(256 * x).astype(int).reshape(len(x), parts, -1)
    books = rows[:entries].transpose(1, 0, 2).copy()
    for last in [*[False] * rounds, True]:
        far = ((rows[:, :, None] - books) ** 2).sum(axis=3)
        code = far.argmin(axis=2)
        if last:
            return books, code, far.min(axis=2).sum(axis=1)
        for p in range(parts):
            for e in np.unique(code[:, p]):
                own = rows[code[:, p] == e, p]
                books[p, e] = own.sum(axis=0) // len(own)


def vectors(kind, n):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((n, 8))
    if kind == "clustered":
        x = rng.standard_normal((5, 8))[rng.integers(0, 5, n)] * 9 + 0.01 * x
    if kind == "coarse":
        x = np.rint(x) / 256  # many equal distances
    x[1:n // 3] = x[0]
    return x


@pytest.mark.parametrize("kind", ["spread", "clustered", "coarse"])
@pytest.mark.parametrize("parts, entries", [(4, 16), (2, 7), (1, 1)])
@pytest.mark.parametrize("block", [part_codes.BLOCK, 64])
def test_equals_plain_rounds(spark, monkeypatch, kind, parts, entries, block):
    monkeypatch.setattr(part_codes, "BLOCK", block)
    x = vectors(kind, 700)
    rows = [(i, v.tolist(), "c", i) for i, v in enumerate(x)] + [(1000 + i, v, "c", 0) for i, v in enumerate(ODD)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string, slot int").repartition(3)
    books, code, error = plain(x, parts, entries, 2)
    got = codebooks(df, parts=parts, entries=entries)
    assert (got == books).all()
    coded = with_codes(df, got)
    assert coded.columns == ["vec_id", "embedding", "slot", "code", "error"]
    found = {r.vec_id: (list(r.code), r.error) for r in coded.collect()}
    assert found == {i: (code[i].tolist(), error[i]) for i in range(len(x))}


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 4.0])], "vec_id long, embedding array<float>")
    assert codebooks(df, parts=2).tolist() == [[[256], [256], [768]], [[512], [512], [1024]]]
    assert [r.error for r in with_codes(df, codebooks(df, parts=2)).collect()] == [0, 0, 0]
    assert with_codes(df.limit(0), codebooks(df.limit(0))).count() == 0
    with pytest.raises(ValueError):
        codebooks(df, entries=257)


def test_whole_table(spark, small_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "embeddings.parquet")).orderBy("vec_id").collect()
    rows = [r for r in rows if r.embedding is not None and all(v is not None and np.isfinite(v) for v in r.embedding)]
    books, code, error = plain(np.array([r.embedding for r in rows], float), 16, 64, 2)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    total = {}
    for r, e in zip(rows, error.tolist()):
        total[r.label] = total.get(r.label, 0) + e
    want = [(r.vec_id, bytes(c.astype(np.uint8)).hex(), e, total[r.label], digest) for r, c, e in zip(rows, code, error.tolist())]
    assert sorted(map(tuple, embedding_codes(spark, small_dir).collect())) == want
