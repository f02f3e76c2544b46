"""The piece encoder against the library that the model file is made for."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from dockside.llm import piece_bpe
from dockside.llm.piece_bpe import PieceBpe, PieceModel, piece_ids, text_of_pieces
from dockside.llm.queries import piece_model, piece_round_trip

ODD = [None, "", " ", "  a  b\n\tc é  ", "▁▁x▁", "<s></s><0x41> <unk>", "a" * 5000, "aaab" * 999, "therein" * 700, "ﬁ １２ 梦想 中文字符集",
       "😀😀x\x00", "abcabcabc" * 300, " ⁇ ", "x�y", " " * 999, "-" * 999 + "=" * 777, "İSTANBUL ΑΣ", "é 가각", "long words " * 50_000]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=piece_model())


@pytest.fixture(scope="module")
def bpe():
    with open(piece_model(), "rb") as file:
        return PieceBpe(file.read())


def test_round_trip_equals_the_library(spark, library):
    model = PieceModel(spark, piece_model())
    rows = [(i % 5 or None, t, i, "x") for i, t in enumerate(ODD + ODD[3:6])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, row int, ids string").repartition(3)
    got = docs.select("row", piece_ids("text", model).alias("ids")).withColumn("back", text_of_pieces("ids", model)).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = library.encode(rows[r.row][1] or "", add_eos=True)
        assert (r.ids, r.back) == (ids, library.decode(ids)), rows[r.row][1]
    assert docs.limit(0).select(piece_ids("text", model)).count() == 0


@pytest.mark.parametrize("long_word", [piece_bpe.LONG_WORD, 5])
def test_random_texts(monkeypatch, library, bpe, long_word):
    monkeypatch.setattr(piece_bpe, "LONG_WORD", long_word)
    monkeypatch.setattr(piece_bpe, "SLICE_CHARS", 10_000)
    pick = random.Random(3)
    letters = ["abcdefghij ▁ehtn.,\n", "aab ", "therein", "".join(map(chr, range(32, 700)))]
    texts = ["".join(pick.choices(pick.choice(letters), k=pick.randint(1, 300))) for _ in range(2000)]
    got = [ids[a:b].tolist() for ids, ends in bpe.encode(texts) for a, b in zip(ends[:-1], ends[1:])]
    assert got == library.encode(texts, add_eos=True)
    assert [ids[a:b].tolist() for ids, ends in bpe.encode(texts[:9], end=False) for a, b in zip(ends[:-1], ends[1:])] == library.encode(texts[:9])


def test_decoding_any_ids(library, bpe):
    pick = random.Random(4)
    for _ in range(2000):
        ids = [pick.randrange(300) if pick.random() < 0.7 else pick.randrange(bpe.size) for _ in range(pick.randint(0, 12))]
        assert bpe.decode(np.array(ids, int)) == library.decode(ids), ids


def test_whole_table(spark, small_dir, library):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect():
        ids = library.encode(r.text or "", add_eos=True)
        want[r.doc_id] = (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids)))
    got = piece_round_trip(spark, small_dir).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)
