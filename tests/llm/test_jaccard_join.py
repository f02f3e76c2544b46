"""The Jaccard join against all pairs, over texts made up for the test."""

from __future__ import annotations

import random

import pytest

from dockside.llm import jaccard_join
from dockside.llm.jaccard_join import jaccard_components


def shingle_set(text):
    words = [w.lower() for w in (text or "").split()]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingle_set(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted(((d, len(s), least.get(find(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


def texts(seed, groups, copies, length):
    """Groups of texts that differ in a few words, some sharing a passage."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(4))
    passage = [word() for _ in range(length)]
    out = []
    for g in range(groups):
        base = [word() for _ in range(length)] if g % 3 else passage + [word() for _ in range(rnd.randint(0, length // 3))]
        for _ in range(rnd.randint(1, copies)):
            own = list(base)
            for _ in range(rnd.randint(0, 3)):
                own[rnd.randrange(len(own))] = word()
            out.append(" ".join(own))
    return out


@pytest.mark.parametrize("few", [jaccard_join.FEW, 2])
def test_components_equal_all_pairs(spark, monkeypatch, few):
    monkeypatch.setattr(jaccard_join, "FEW", few)
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)
    rows = list(enumerate(texts(few, 40, 8, 60)))
    rows += [(1000, None), (1001, ""), (1002, " \t "), (1003, "one two"), (1004, "One TWO"), (1005, "two one"),
             (3, rows[3][1]), (2000, rows[0][1]), (None, rows[1][1]), (1006, "x " * 20_000)]
    docs = spark.createDataFrame([(d, t, "s") for d, t in rows], "doc_id long, text string, class string")
    got = jaccard_components(docs.repartition(3))
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_components(docs).collect() == []
