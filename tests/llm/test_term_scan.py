"""The ranked search against a plain loop over all documents, with texts made up for the test."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest

from dockside.llm import term_scan
from dockside.llm.queries import documents_for_items
from dockside.llm.term_scan import best_documents

WORDS = "the of and lava Crater VIOLIN cello barley é𝒳 42 x1 straße".split()


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k):
    counts = [(key, Counter(terms(text))) for key, text in docs]
    n, words = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    of_item = {}
    for item, text in items:
        of_item.setdefault(item, set()).update(terms(text))
    out = []
    for item, own in of_item.items():
        scored = []
        for key, c in counts:
            scale = 50 + 50 * sum(c.values()) * n // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * scale))
                        for t in own if c[t])
            if score > 0 and key is not None:
                scored.append((-score, key))
        out += [(item, i, key, -score) for i, (score, key) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def texts(seed, n, size):
    pick = random.Random(seed)
    return [pick.choice([" ", ", ", "\n", "--"]).join(pick.choices(WORDS, k=pick.randint(1, size))) for _ in range(n)]


@pytest.mark.parametrize("blocks", [{}, {"BLOCK_TERMS": 8, "BLOCK_SCORES": 50}])
def test_equals_a_plain_search(spark, monkeypatch, blocks):
    for name, value in blocks.items():
        monkeypatch.setattr(term_scan, name, value)
    docs = list(enumerate(texts(1, 300, 40)))
    docs += [(1000, None), (1001, ""), (1002, " ,.; "), (None, "violin cello"), (1003, "cello " * 30_000), (1004, "Violincello"), (5, docs[5][1])]
    items = [*enumerate(texts(2, 9, 12)), (100, None), (101, "..."), (102, "unseen"), (0, "cello"), (1, "lava"), (1, "lava"), (None, "barley")]
    rows = spark.createDataFrame([(k, t, "x", 7) for k, t in docs], "doc_id long, text string, item_id string, score int").repartition(3)
    asked = spark.createDataFrame([(k, t, 1) for k, t in items], "item_id long, text string, rank int").repartition(2)
    got = best_documents(rows, asked, k=20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, items, 20)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "lava")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "lava")], "item_id long, text string")
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0


def test_whole_tables(spark, small_dir):
    read = lambda name: [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).select(
        "doc_id" if name == "documents" else "item_id", "text").collect()]
    assert sorted(map(tuple, documents_for_items(spark, small_dir).collect()), key=str) == plain(read("documents"), read("benchmark"), 50)
