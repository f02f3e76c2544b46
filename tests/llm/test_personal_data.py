"""Personal data in texts made up for the test; no person or number is real."""

from __future__ import annotations

import random
import re

from dockside.llm.personal_data import KINDS, with_personal_data

# Any length matches; what is not valid is dropped afterwards.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

TEXTS = [
    None, "", "plain text, 12 words", "mail é𝒳 a.b@mail.example.com. now", "a@b.c-x@y.org a@b.co_x@y.org a@b",
    "10.0.0.1 256.1.1.1 1.2.3.4.5 01.002.0003.4", "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 79927398713",
    "+1 (275) 555-5927 +12 +1234567890123456", "a@b.co" * 3, "9" * 40 + " 4111111111111111",
    "1 2-3 " * 20_000, "9" * 3_000, "a.b" * 30_000 + "@x" + ".y" * 30_000, "1.2.3.4 " * 500,
]


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def plain(text):
    out = []
    for i, kind in enumerate(KINDS):
        for m in re.finditer(PATTERNS[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((m.start(), i, kind, m.end(), m[0]))
    return sorted(out)


def test_addresses_equal_a_plain_search(spark):
    rows = [(i % 4 or None, t, i, "x") for i, t in enumerate(TEXTS + TEXTS[3:5])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, row int, found string").repartition(3)
    got = with_personal_data(docs, clean="text")
    assert got.columns == ["doc_id", "text", "row", "found", "personal_data"]
    got = {r.row: r for r in got.collect()}
    assert len(got) == len(rows)
    for _, text, i, _ in rows:
        assert [tuple(s) for s in got[i].personal_data] == plain(text)
        if not plain(text):
            assert got[i].text == text
    assert got[3].text == "mail é𝒳 [EMAIL]. now"
    assert got[7].text == "[PHONE] +12 +1234567890123456"


def test_terms_that_reveal_an_address_go(spark):
    filler = "alpha beta gamma delta epsilon zeta theta kappa sigma omega".split()
    word = lambda i: filler[i % 10]
    texts = [f"{word(i)} {word(i * 3 + 1)} Quillfeather wrote from q@mail.example.com {word(i * 7 + 2)}" for i in range(12)]
    texts += [f"{word(i)} {word(i + 1)} wrote from u{i}@mail.example.com {word(i + 2)}" for i in range(40)]
    texts += [f"{word(i)} Quillfeathers and {word(i + 5)}" for i in range(40)]
    # Copies of one text are no evidence against its words.
    texts += ["rareword stands by c@mail.example.com always"] * 30
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in with_personal_data(docs, clean="clean").collect()}
    assert got[0].clean == "alpha beta  wrote from [EMAIL] gamma"
    assert all("Quillfeather" not in got[i].clean for i in range(12))
    assert all(got[i].clean == texts[i].replace(f"u{i - 12}@mail.example.com", "[EMAIL]") for i in range(12, 52))
    assert all(got[i].clean == texts[i] for i in range(52, 92))
    assert got[100].clean == "rareword stands by [EMAIL] always"
    assert with_personal_data(docs.limit(0)).count() == 0


def test_revealing_terms_go_wherever_they_stand(spark):
    filler = "alpha beta gamma delta epsilon zeta theta kappa sigma omega".split()
    words = lambda i, n: " ".join(filler[(i * 3 + k * (i % 7 + 1)) % 10] for k in range(n))
    # The name never stands near the address, and some texts hold the name alone.
    texts = [f"Quillfeather {words(i, 40 + i)} q@mail.example.com {words(i, 20)} quillfeather" for i in range(12)]
    texts += [f"{words(i, 9 + i)} Quillfeather {words(i, 3)}" for i in range(2)]
    texts += [f"{words(i, 20 + i)} u{i}@mail.example.com" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.clean for r in with_personal_data(docs, clean="clean").collect()}
    for i, text in enumerate(texts):
        assert got[i] == re.sub(r"\S+@\S+", "[EMAIL]", re.sub("(?i)quillfeather", "", text))


def test_words_that_meet_an_address_by_chance_stay(spark):
    pick = random.Random(8)
    word = lambda: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=3))
    texts = []
    for i in range(6000):
        words = [word() for _ in range(40)]
        if i % 10 == 0:
            words.insert(pick.randint(0, 40), "office@mail.example.com")
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.clean for r in with_personal_data(docs, clean="clean").collect()}
    assert all(got[i] == t.replace("office@mail.example.com", "[EMAIL]") for i, t in enumerate(texts))


def test_words_of_a_copied_passage_stay(spark):
    pick = random.Random(9)
    word = lambda: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    passage = [word() for _ in range(50)]
    passage[25] = "desk@mail.example.com"
    texts = []
    for i in range(2000):
        words = [word() for _ in range(30)]
        if i % 20 == 0:
            # Some words of each copy differ.
            words += [word() if w != passage[25] and pick.random() < 0.05 else w for w in passage]
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.clean for r in with_personal_data(docs, clean="clean").collect()}
    assert all(got[i] == t.replace("desk@mail.example.com", "[EMAIL]") for i, t in enumerate(texts))
