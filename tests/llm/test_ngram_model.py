"""Language-model scores over texts made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockside.llm.ngram_model import PRIOR, EliasFano, text_scores


@pytest.mark.parametrize("top", [50, 10**6, 2**60])
def test_sequences_answer_like_sorted_lists(top):
    values = np.sort(np.random.default_rng(top).integers(0, top, 5000).astype(np.uint64))
    sequence = EliasFano(values)
    index = np.arange(len(values))
    assert (sequence.at(index) == values).all()
    wanted = np.random.default_rng(1).integers(0, top + 9, 3000).astype(np.uint64)
    assert (sequence.successor(wanted) == np.searchsorted(values, wanted)).all()


def tokens(text):
    return (text or "").lower().split() + [None]


def expected(texts, learned, order):
    """Scores by plain counting, without quantised values."""
    seen = [Counter() for _ in range(order + 1)]
    for text, own in zip(texts, learned):
        t = tokens(text)
        if own:
            for n in range(1, order + 1):
                for i in range(n - 1, len(t)):
                    seen[n][tuple(t[i - n + 1:i + 1])] += 1
    after = Counter()
    for n in range(2, order + 1):
        for gram, c in seen[n].items():
            after[gram[:-1]] += c
    total, types = sum(seen[1].values()), len(seen[1])
    out = []
    for text in texts:
        t = tokens(text)
        base = score = 0.0
        for i, word in enumerate(t):
            p = (seen[1][(word,)] + 1) / (total + types + 1)
            base += math.log10(p)
            for n in range(2, min(order, i + 1) + 1):
                gram = tuple(t[i - n + 1:i + 1])
                p = (seen[n][gram] + PRIOR * p) / (after[gram[:-1]] + PRIOR)
            score += math.log10(p)
        out.append((len(t), sum(seen[1][(w,)] > 0 for w in t), total, base, score))
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_plain_counts(spark, order):
    rnd = random.Random(4)
    texts = [" ".join(rnd.choice("the of a cat DOG ran far".split()) for _ in range(rnd.randint(1, 40))) for _ in range(120)]
    texts += [None, "", " \n", texts[0], texts[0], "unseen words", "x " * 30_000]
    learned = [i % 7 != 2 for i in range(len(texts))]
    rows = [(i, t, s, 1) for i, (t, s) in enumerate(zip(texts, learned))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep boolean, block int").repartition(3)
    got = {r.doc_id: r for r in text_scores(docs, F.col("keep"), order=order).collect()}
    assert len(got) == len(texts)
    for i, (n, known, total, base, score) in enumerate(expected(texts, learned, order)):
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (not learned[i], n, known, total)
        assert r.base_score == pytest.approx(base)
        assert r.score == pytest.approx(score, abs=0.04 * n + 1e-6)


def test_no_rows_no_texts_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert text_scores(docs.limit(0), F.lit(True)).count() == 0
    assert {r.n_known for r in text_scores(docs, F.lit(False)).collect()} == {0}
