"""Find secrets in texts with a trigram index.

Each rule is a regular expression. From its syntax follows a Boolean query of
trigrams that every match must hold. An inverted index lists, for each of
these trigrams, the rows whose text holds it; intersecting the lists gives the
rule's candidates, and only they are searched with the expression. Rules
without a mandatory trigram search every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockside.llm.spans import found, no_spans

# More literal strings than this behind one part of an expression are not told apart.
MAX_STRINGS = 256


@dataclass(frozen=True)
class Rule:
    """An expression, and the least length of its match or of one of its groups."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

# An answer to "which texts can match": any of these sets of trigrams, all of a set's.
Query = frozenset[frozenset[str]]
ANY_TEXT: Query = frozenset([frozenset()])


def _smallest(query: set[frozenset[str]]) -> Query:
    return frozenset(a for a in query if not any(b < a for b in query))


def _all_of(a: Query, b: Query) -> Query:
    both = {x | y for x, y in product(a, b)}
    return _smallest(both) if len(both) <= MAX_STRINGS else min(a, b, key=len)


def _holding(strings: set[str]) -> Query:
    return _smallest({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings})


def _strings(tree) -> set[str] | None:
    """All strings that a part of an expression matches, in lower case, or None for too many."""
    out = {""}
    for kind, arg in tree:
        if kind is op.LITERAL:
            own = {chr(arg).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in arg):
            own = {chr(c).lower() for _, c in arg}
        elif kind is op.SUBPATTERN:
            own = _strings(arg[3])
        elif kind is op.BRANCH:
            parts = [_strings(t) for t in arg[1]]
            own = None if None in parts else set().union(*parts)
        elif kind is op.MAX_REPEAT and arg[:2] == (0, 1):
            own = _strings(arg[2])
            own = own and own | {""}
        else:
            own = None
        if own is None or len(out) * len(own) > MAX_STRINGS:
            return None
        out = {a + b for a in out for b in own}
    return out


def trigram_query(pattern: str) -> Query:
    """What a text must hold, in lower case, to match ``pattern``."""
    query, strings = ANY_TEXT, {""}
    for part in _parser.parse(pattern):
        own = _strings([part])
        if own is not None and len(strings) * len(own) <= MAX_STRINGS:
            strings = {a + b for a in strings for b in own}
        else:
            query, strings = _all_of(query, _holding(strings)), {""}
    return _all_of(query, _holding(strings))


def candidate_rules(texts: DataFrame, rules: dict[str, Query]) -> DataFrame:
    """(row, rules) for the rows of ``texts`` (row, text) that some rules may match."""
    trigrams = sorted({t for query in rules.values() for some in query for t in some})
    asked = [(t, kind, i, len(some)) for kind, query in rules.items() for i, some in enumerate(sorted(query, key=sorted)) for t in some]
    low = texts.select("row", F.lower("text").alias("low"))
    postings = low.select("row", F.explode(F.array_compact(F.array(
        *[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))).alias("trigram"))
    # A trigram's list goes to every query that asks for it; a row in all lists of a query is a candidate.
    wanted = F.create_map(*[x for t in trigrams for x in (F.lit(t), F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(i).alias("part"), F.lit(n).alias("size")) for u, kind, i, n in asked if u == t]))])
    # Rows of equal content post the same trigrams, which count once.
    return (postings.repartition("row").distinct().select("row", F.inline(wanted[F.col("trigram")]))
            .groupBy("row", "kind", "part", "size").agg(F.count("*").alias("n")).filter("n = size")
            .groupBy("row").agg(F.collect_set("kind").alias("rules")))


def _matches(text: Column, rule: Rule, order: int) -> Column:
    spans = found(text, rule.pattern, rule.kind, order)
    if rule.group:
        return F.filter(spans, lambda s: F.length(F.regexp_extract(s["hit"], rule.pattern, rule.group)) >= rule.least)
    return F.filter(spans, lambda s: F.length(s["hit"]) >= rule.least)


def with_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id", rules: tuple[Rule, ...] = RULES,
                 spans: str = "secrets") -> DataFrame:
    """``docs`` with a column of the secrets in each text, sorted by start, then by rule.

    Matches of one rule don't overlap; those of different rules may. Null and
    empty texts have none. Rows and other columns stay as they are, but for
    columns named like the new one, which it replaces.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if q != ANY_TEXT}
    # Rows of equal content share a row number: they have the same candidates.
    row = F.xxhash64(F.col(key), F.col(text))
    whole = docs.select(F.struct(*[c for c in docs.columns if c != spans]).alias("doc"), row.alias("row"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    if indexed:
        whole = whole.join(candidate_rules(whole.select("row", "text"), indexed), "row", "left")
    each = [F.when(F.array_contains("rules", r.kind), _matches(F.col("text"), r, i)).otherwise(no_spans())
            if r.kind in indexed else _matches(F.col("text"), r, i) for i, r in enumerate(rules)]
    return whole.select("doc.*", F.array_sort(F.concat(*each)).alias(spans))
