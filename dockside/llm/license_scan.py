"""Find licenses in texts by ordered signature rules.

Texts are reduced to lower-case words with one space between. Each license
has a name and an address; each way to state a license is a frame around
them. Every pair makes a rule: a regular expression with keywords and a
priority. A text's words are looked up among all keywords once, and only the
rules of those found are tried. Where one detection lies within another, the
one of higher priority stays, or else the longer one.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockside.llm.spans import found, no_spans

# Phrases that always count, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# How a license is stated, how sure that is, and its priority in this order.
FRAMES = (
    ("spdx license identifier {tag}", 1.0),
    ("(?:re)?(?:licensed|released|distributed|available|published|provided|covered) (?:under|by) (?:the )?(?:terms of (?:the )?)?{name}", 0.9),
    ("{site}", 0.8),
    ("{name}", 0.5),
)
PHRASE_SCORE = 0.4

# Label; keywords, one of which stands in each form of the name; name, with versions as words; identifier; web address. As words of a text.
LICENSES = (
    ("apache-2.0", "apache", "apache(?: software)?(?: license)?(?: version)? 2(?: 0)?", "apache 2 0", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1", "apache 1 1", "apache org licenses license 1 1"),
    ("mit", "mit", "mit license", "mit", "opensource org licenses mit"),
    ("mit-0", "mit", "mit no attribution(?: license)?", "mit 0", "opensource org licenses mit 0"),
    ("x11", "x11", "x11 license", "x11", "xfree86 org 3 3 6 copyright2"),
    ("isc", "isc", "isc license", "isc", "opensource org licenses isc"),
    ("0bsd", "bsd", "zero clause bsd(?: license)?", "0bsd", "opensource org licenses 0bsd"),
    ("bsd-2-clause", "bsd|freebsd", "(?:simplified bsd|freebsd|(?:2|two) clause bsd|bsd (?:2|two) clause)(?: license)?", "bsd 2 clause", "opensource org licenses bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(?:modified bsd|new bsd|(?:3|three) clause bsd|bsd (?:3|three) clause)(?: license)?", "bsd 3 clause", "opensource org licenses bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(?:original bsd|(?:4|four) clause bsd|bsd (?:4|four) clause)(?: license)?", "bsd 4 clause", "spdx org licenses bsd 4 clause"),
    ("bsd", "bsd", "bsd(?: style)? license", "bsd", "opensource org licenses bsd license"),
    ("gpl-1.0", "gnu", "gnu (?:general public license|gpl)(?: as published by the free software foundation)?(?: either)?(?: version)? v?1(?: 0)?", "gpl 1 0", "gnu org licenses gpl 1 0"),
    ("gpl-2.0", "gnu", "gnu (?:general public license|gpl)(?: as published by the free software foundation)?(?: either)?(?: version)? v?2(?: 0)?", "gpl 2 0", "gnu org licenses gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu (?:general public license|gpl)(?: as published by the free software foundation)?(?: either)?(?: version)? v?3(?: 0)?", "gpl 3 0", "gnu org licenses gpl 3 0"),
    ("gpl-2.0", "gplv2", "gplv2", "gplv2", "gnu org licenses old licenses gpl 2 0"),
    ("gpl-3.0", "gplv3", "gplv3", "gplv3", "gnu org licenses gplv3"),
    ("lgpl-2.0", "gnu", "gnu (?:library|lesser) (?:general public license|gpl)(?: version)? v?2(?: 0)?", "lgpl 2 0", "gnu org licenses lgpl 2 0"),
    ("lgpl-2.1", "gnu", "gnu lesser (?:general public license|gpl)(?: version)? v?2 1", "lgpl 2 1", "gnu org licenses lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu lesser (?:general public license|gpl)(?: version)? v?3(?: 0)?", "lgpl 3 0", "gnu org licenses lgpl 3 0"),
    ("lgpl", "lgpl", "lgpl(?: license)?", "lgpl", "gnu org licenses lgpl"),
    ("agpl-3.0", "affero", "(?:gnu )?affero (?:general public license|gpl)(?: version)?(?: v?3(?: 0)?)?", "agpl 3 0", "gnu org licenses agpl 3 0"),
    ("agpl-3.0", "agpl|agplv3|agpl3", "agpl(?: ?v?3)?(?: license)?", "agpl 3 0 (?:only|or later)", "gnu org licenses agpl"),
    ("gfdl", "gnu", "gnu free documentation license", "gfdl", "gnu org licenses fdl"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: version)? 1 1", "mpl 1 1", "mozilla org mpl 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license(?: version)?(?: v)? 2(?: 0)?", "mpl 2 0", "mozilla org mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse public license(?: version)?(?: v)? 1(?: 0)?", "epl 1 0", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse public license(?: version)?(?: v)? 2(?: 0)?", "epl 2 0", "eclipse org legal epl 2 0"),
    ("edl-1.0", "eclipse", "eclipse distribution license", "edl 1 0", "eclipse org org documents edl v10"),
    ("cddl-1.0", "common", "common development and distribution license", "cddl 1 0", "opensource org licenses cddl 1 0"),
    ("cpl-1.0", "common", "common public license", "cpl 1 0", "opensource org licenses cpl1 0"),
    ("cpal-1.0", "common", "common public attribution license", "cpal 1 0", "opensource org licenses cpal 1 0"),
    ("eupl-1.2", "european", "european union public licen[cs]e", "eupl 1 2", "joinup ec europa eu software page eupl"),
    ("artistic-1.0", "artistic", "artistic license(?: version)? 1(?: 0)?", "artistic 1 0", "opensource org licenses artistic license 1 0"),
    ("artistic-2.0", "artistic", "artistic license(?: version)? 2(?: 0)?", "artistic 2 0", "opensource org licenses artistic license 2 0"),
    ("bsl-1.0", "boost", "boost software license", "bsl 1 0", "boost org license 1 0"),
    ("busl-1.1", "business", "business source license", "busl 1 1", "mariadb com bsl11"),
    ("sspl-1.0", "server", "server side public license", "sspl 1 0", "mongodb com licensing server side public license"),
    ("elastic-2.0", "elastic", "elastic license", "elastic 2 0", "elastic co licensing elastic license"),
    ("unlicense", "unlicense", "(?:the )?unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl", "wtfpl net"),
    ("zlib", "zlib", "zlib license", "zlib", "opensource org licenses zlib"),
    ("libpng", "libpng", "libpng license", "libpng", "libpng org pub png src libpng license"),
    ("openssl", "openssl", "openssl license", "openssl", "openssl org source license"),
    ("curl", "curl", "curl license", "curl", "curl se docs copyright"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)? license", "ncsa", "opensource org licenses ncsa"),
    ("psf-2.0", "python", "python software foundation license", "psf 2 0", "docs python org 3 license"),
    ("php-3.01", "php", "php license(?: version)?", "php 3 01", "php net license 3 01"),
    ("ruby", "ruby", "ruby license", "ruby", "ruby lang org en about license"),
    ("postgresql", "postgresql", "postgresql licen[cs]e", "postgresql", "postgresql org about licence"),
    ("ofl-1.1", "sil", "sil open font license", "ofl 1 1", "scripts sil org ofl"),
    ("ms-pl", "microsoft", "microsoft public license", "ms pl", "opensource org licenses ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal license", "ms rl", "opensource org licenses ms rl"),
    ("osl-3.0", "open", "open software license", "osl 3 0", "opensource org licenses osl 3 0"),
    ("afl-3.0", "academic", "academic free license", "afl 3 0", "opensource org licenses afl 3 0"),
    ("qpl-1.0", "qpl", "q? ?public license qpl", "qpl 1 0", "opensource org licenses qpl 1 0"),
    ("ecl-2.0", "educational", "educational community license", "ecl 2 0", "opensource org licenses ecl 2 0"),
    ("cecill-2.1", "cecill", "cecill(?: free software)?(?: license)?", "cecill 2 1", "cecill info licences"),
    ("mulan-2.0", "mulan", "mulan (?:psl|permissive software license)", "mulanpsl 2 0", "license coscl org cn mulanpsl2"),
    ("odbl-1.0", "database", "open (?:data commons open )?database license", "odbl 1 0", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "commons", "open data commons attribution license", "odc by 1 0", "opendatacommons org licenses by"),
    ("pddl-1.0", "public", "public domain dedication and license", "pddl 1 0", "opendatacommons org licenses pddl"),
    ("cdla-permissive", "community", "community data license agreement permissive", "cdla permissive [12] 0", "cdla dev permissive"),
    ("cdla-sharing", "community", "community data license agreement sharing", "cdla sharing 1 0", "cdla dev sharing"),
    ("cc0-1.0", "cc0", "(?:creative commons )?cc0(?: 1 0)?(?: universal)?", "cc0 1 0", "creativecommons org publicdomain zero"),
    ("cc-by", "cc", "cc by(?: [1-4] [05])?(?! (?:nc|nd|sa))", "cc by [1-4] [05]", "creativecommons org licenses by [1-4]"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] [05])?", "cc by sa [1-4] [05]", "creativecommons org licenses by sa"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] [05])?", "cc by nd [1-4] [05]", "creativecommons org licenses by nd"),
    ("cc-by-nc", "cc", "cc by nc(?: [1-4] [05])?(?! (?:nd|sa))", "cc by nc [1-4] [05]", "creativecommons org licenses by nc [1-4]"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] [05])?", "cc by nc sa [1-4] [05]", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] [05])?", "cc by nc nd [1-4] [05]", "creativecommons org licenses by nc nd"),
    ("cc-by", "creative", "creative commons attribution(?! (?:non|no|share))(?: [1-4] [05])?", "cc by", "creativecommons org licenses by"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike", "cc by sa", "creativecommons org licenses by sa [1-4]"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial(?! (?:no|share))", "cc by nc", "creativecommons org licenses nc"),
    ("llama", "llama", "llama (?:2|3|4)? ?community license", "llama[234]", "llama com license"),
    ("openrail", "openrail", "(?:bigscience |creativeml )?openrail(?: m)?(?: license)?", "openrail", "bigscience huggingface co blog the bigscience rail license"),
)

# Characters that part words.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _plain_words(pattern: str) -> list[str]:
    """Words of a pattern that each match of it holds as they are."""
    return [w for w in pattern.split(" ") if re.fullmatch("[a-z0-9]{3,}", w)]


def rules() -> dict[str, list[tuple[str, str, int, float]]]:
    """For each keyword its rules: pattern, label, priority from 0 on, and score."""
    frequency = Counter(w for *_, site in LICENSES for w in set(_plain_words(site)))
    out: dict[str, list[tuple[str, str, int, float]]] = {}
    for i, (frame, score) in enumerate(FRAMES):
        for label, keywords, name, tag, site in LICENSES:
            if "{site}" in frame:
                # The word that tells the address from most others.
                keywords = min(_plain_words(site), key=lambda w: (frequency[w], -len(w)))
            elif "{tag}" in frame:
                keywords = next(iter(_plain_words(tag)), "spdx")
            pattern = "(?<= )" + frame.format(name=f"(?:{name})", tag=f"(?:{tag})", site=site) + "(?= )"
            for keyword in keywords.split("|"):
                out.setdefault(keyword, []).append((pattern, label, i, score))
    return out


def _outermost(spans: Column) -> Column:
    """Drop each span that lies within one of the same or a higher priority, and the reverse.

    Spans come sorted by start; one pass compares each with the last one kept.
    """
    def step(kept: Column, s: Column) -> Column:
        last = F.element_at(kept, -1)
        within = (F.size(kept) > 0) & (s["end"] <= last["end"])
        around = (F.size(kept) > 0) & (s["start"] == last["start"]) & (s["end"] >= last["end"])
        better = (within & (s["order"] < last["order"])) | (around & (s["order"] <= last["order"]))
        return (F.when(better, F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(s)))
                .when(within | around, kept).otherwise(F.concat(kept, F.array(s))))

    return F.when(F.size(spans) > 1, F.aggregate(spans, no_spans(), step)).otherwise(spans)


def with_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with what each text says about licenses.

    ``n_words`` counts its words. ``phrases`` holds the places of the fixed
    phrases as structs of label and word, counted from 0. ``licenses`` holds
    the spans that rules found in the reduced text, with the label as kind;
    ``license_score`` says how sure the surest statement is, 0 without any.
    Null and empty texts have no words. Rows and other columns are kept;
    columns named like a new one are replaced.
    """
    new = ("n_words", "phrases", "licenses", "license_score")
    reduced = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), BETWEEN, " ")
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in new]).alias("doc"),
                       F.concat(F.lit(" "), F.trim(reduced), F.lit(" ")).alias("words"))
    words = F.col("words")
    spaces = lambda part: F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))
    phrase = F.when(F.lit(False), no_spans())
    for p in PHRASES:
        phrase = phrase.when(F.contains(words, F.lit(f" {p} ")), found(words, "(?<= )(?:" + "|".join(PHRASES) + ")(?= )", "phrase", len(FRAMES)))
    labels = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    by_keyword = {k: F.array(*[F.struct(F.lit(p).alias("pattern"), F.lit(label).alias("label"), F.lit(i).alias("rank")) for p, label, i, _ in own])
                  for k, own in rules().items()}
    keywords = F.array_intersect(F.split(words, " "), F.array(*map(F.lit, by_keyword)))
    of_keyword = F.create_map(*[x for k, own in by_keyword.items() for x in (F.lit(k), own)])
    # The spans get a column of their own, as several expressions read them.
    rows = rows.select("doc", "words", F.when(F.trim(words) == "", 0).otherwise(spaces(words) - 1).cast("long").alias("n_words"),
                       phrase.alias("phrase"), F.transform(keywords, lambda k: of_keyword[k]).alias("rules"))
    rows = rows.select("doc", "words", "n_words", F.coalesce("phrase", no_spans()).alias("phrase"), F.array_sort(F.flatten(F.transform(
        F.flatten("rules"), lambda r: found(words, r["pattern"], r["label"], r["rank"])))).alias("spans"))
    rows = rows.select("doc", "n_words", F.transform("phrase", lambda s: F.struct(
        F.element_at(labels, s["hit"]).alias("label"),
        (spaces(F.substring(words, F.lit(1), s["start"])) - 1).cast("long").alias("word"))).alias("phrases"),
        _outermost(F.col("spans")).alias("licenses"))
    scores = F.create_map(*[F.lit(x) for i, (_, score) in enumerate(FRAMES) for x in (i, score)])
    score = F.coalesce(F.array_max(F.transform("licenses", lambda s: F.element_at(scores, s["order"]))),
                       F.when(F.size("phrases") > 0, PHRASE_SCORE), F.lit(0.0))
    return rows.select("doc.*", "n_words", "phrases", "licenses", score.alias("license_score"))
