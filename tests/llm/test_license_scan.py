"""License statements in texts made up for the test."""

from __future__ import annotations

import random
import re

from dockside.llm.license_scan import LICENSES, PHRASES, rules, with_licenses

TEXTS = {
    "": set(), "no such words, at all": set(),
    "Intro.\nReleased under the MIT License.": {"mit"},
    "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
    "This work is licensed under the GNU General Public License, version 3.": {"gpl-3.0"},
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
    "é All--Rights\nreserved. CC-BY cc by; CCBY all rights": {"cc-by"},
    "SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
    "see https://opensource.org/licenses/MIT": {"mit"},
    "cc by " * 2000: {"cc-by"},
    "Released under Apache 2.0.": {"apache-2.0"},
    "Available under BSD 3-Clause.": {"bsd-3-clause"},
    "https://www.mozilla.org/MPL/1.1/": {"mpl-1.1"},
}


def phrases(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                              if words[i:i + len(phrase.split())] == phrase.split())


def test_labels_and_phrases(spark):
    texts = [None, *TEXTS, "ccc by all rights reservedx", "General public license"]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id int, text string, words string").repartition(3)
    got = with_licenses(docs)
    assert got.columns == ["doc_id", "text", "words", "n_words", "phrases", "licenses", "license_score"]
    for r in got.collect():
        assert (r.n_words, [(p.word, p.label) for p in r.phrases]) == phrases(r.text), r.text
        assert {s.kind for s in r.licenses} == TEXTS.get(r.text, set()), r.text
        assert 0 <= r.license_score <= 1 and (r.license_score > 0) == bool(r.phrases or r.licenses)


def detections(text):
    """Every rule tried on the whole text, then detections within others dropped."""
    words = " " + " ".join(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text.lower())) + " "
    found = {(m.start(), rank, label, m.end()) for own in rules().values() for pattern, label, rank, _ in own for m in re.finditer(pattern, words)}
    kept = []
    for start, rank, label, end in sorted(found):
        if kept and end <= kept[-1][3]:  # within the last one: stays only with a higher priority
            if rank < kept[-1][1]:
                kept[-1] = (start, rank, label, end)
        elif kept and start == kept[-1][0]:  # around the last one: replaces it unless that has a higher priority
            if rank <= kept[-1][1]:
                kept[-1] = (start, rank, label, end)
        else:
            kept.append((start, rank, label, end))
    return kept


def test_detections_equal_a_search_without_keywords(spark):
    pick = random.Random(4)
    plain = lambda pattern: re.sub(r"\[(.).*?\]|\(\?:([^()|]*).*?\)\??|\(\?!.*?\)|[?]", r"\1\2", pattern)
    pieces = [f for _, _, name, tag, site in LICENSES for f in (plain(name), f"SPDX-License-Identifier: {plain(tag)}", plain(site))]
    pieces += ["Licensed under the terms of the", "released under", "FreeBSD license", "AGPLv3", "agpl v3", "GNU GPL v2.0", "GNU Lesser GPL v2.1", "and", "or"] * 8
    texts = [pick.choice([" ", ", ", "\n"]).join(pick.choices(pieces, k=pick.randint(1, 8))) for _ in range(1500)]
    # Repeated rows are searched one by one.
    docs = spark.createDataFrame([(i % 700, t) for i, t in enumerate(texts + texts[:5])], "doc_id int, text string").repartition(3)
    got = with_licenses(docs).collect()
    assert len(got) == 1505 and sum(len(r.licenses) for r in got) > 2000
    for r in got:
        assert [(s.start, s.order, s.kind, s.end) for s in r.licenses] == detections(r.text), r.text


def test_no_python_in_the_plan(spark, capsys):
    docs = spark.createDataFrame([(1, "a")], "doc_id int, text string")
    with_licenses(docs).explain()
    assert "Python" not in capsys.readouterr().out
    assert with_licenses(docs.limit(0)).count() == 0
