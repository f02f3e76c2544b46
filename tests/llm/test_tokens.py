"""The encoder against the library that the vocabulary file is made for, and packing."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockside.llm.bpe import Vocabulary, decoded, encoded
from dockside.llm.packing import packed
from dockside.llm.queries import word_vocabulary
from tests.conftest import data_root

ODD = [None, "", "  ", "İSTANBUL ΑΣ ΑΣ. ς", "<|endoftext|> a<|startoftext|>b", "éa b c\x1cd\x85e", "don't I'LL 'stop ''s .'s '9 'r e x'",
       "𝒳𝒴 😀😀x", "a" * 5000, "aaab" * 999, "ß ẞ ŉ ﬁ １２３ ½ ²", "à 가각 ͅ K", "x\x00y", "<|EndOfText|> <|endoftext"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(word_vocabulary())


def test_round_trip_equals_the_library(spark, library):
    texts = [r.text for r in spark.read.parquet(os.path.join(data_root(), "sf0.001", "documents.parquet")).collect()] + ODD
    vocabulary = Vocabulary(spark, word_vocabulary())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    got = docs.select("doc_id", encoded("text", vocabulary).alias("ids")).withColumn("back", decoded("ids", vocabulary)).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.back) == (ids, library.decode(ids, skip_special_tokens=False)), texts[r.doc_id]


@pytest.mark.parametrize("width", [64, 2048])
def test_packing_keeps_every_id_once(spark, library, width):
    folder = os.path.join(data_root(), "sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    rows = [r for r in rows if r[0] is not None] + [(10_000 + i, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    pieces = packed(docs, word_vocabulary(), width=width).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert 0 < p.length == len(p.token_ids) // 4
        of_doc[p.doc_id].append(p)
        of_sequence[p.sequence_id].append(p)
    for doc_id, text in rows:
        own = sorted(of_doc[doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.token_ids for p in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)]).tolist()[:-1]
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in of_sequence.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([0, *(p.length for p in own)]).tolist()
        assert [p.offset for p in own] == ends[:-1]
        assert ends[-1] == width or ends[-1] & (ends[-1] - 1) == 0
    assert packed(docs.filter(F.lit(False)), word_vocabulary()).count() == 0


@pytest.mark.parametrize("groups", [{}, {"group_tokens": 2000}])
def test_packing_brings_similar_texts_together_from_all_partitions(spark, groups):
    topics = ["volcano lava crater", "violin cello orchestra", "tractor harvest barley", "surgeon hospital nurse",
              "goalkeeper stadium referee", "submarine periscope torpedo", "pastry flour oven", "telescope galaxy comet"]
    common = "the of and to in is was for on with as at by from this that have are".split()
    # Text 8 i + t is about topic t; each partition holds one text of each topic.
    texts = [" ".join(common[(i * 5 + k * 7 + t) % 18] for k in range(58)) + f" {topics[t]}" for i in range(16) for t in range(8)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts)), 16), "doc_id long, text string")
    of_sequence = defaultdict(list)
    for p in packed(docs, word_vocabulary(), width=256, **groups).collect():
        of_sequence[p.sequence_id].append(p)
    beside = [a.doc_id % 8 == b.doc_id % 8 for own in of_sequence.values() for a in own for b in own if a.doc_id < b.doc_id]
    assert sum(beside) > 0.7 * len(beside) > 0
