"""Find personal data in texts, and the terms that give it away.

Addresses and numbers are found by their form. A name or another term that
shares texts with one of them may reveal it as well, though no pattern knows
it. How strongly it does is estimated from the corpus: the pointwise mutual
information of term and address, as a share of the information that the
address itself carries. A term above the lower threshold is generalised, one
above the upper threshold removed, wherever it stands in any text.

Only terms that chance can't explain count. And as a passage that is copied
brings all its words along, an address must meet a term in several different
surroundings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockside.llm.spans import found, no_spans, replaced
from dockside.session import run_folder

KINDS = ("email", "ip", "card", "phone")
# Matches start where a run of their characters starts, or where the last one
# ended, and repeated groups are possessive: long texts take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
UP_TO_255 = "^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})$"
TERM = r"\p{L}{3,}"

# Different surroundings in which an address and a term must occur together, and
# how many characters on each side of the address make its surroundings.
LEAST_TOGETHER, SURROUNDINGS = 3, 8

# How likely chance may add a single revealing term to the whole result.
BY_CHANCE = 0.01

# Shares of an address's information from which a term that carries them is changed.
GENERALISE, REMOVE = 0.7, 0.9

INSTEAD = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "general_term": "[TERM]", "removed_term": ""}


def addresses(text: Column) -> Column:
    """Spans of e-mail addresses, IP addresses, card numbers and phone numbers in a text."""
    digits = lambda s: F.regexp_replace(s["hit"], "[^0-9]", "")
    valid = {
        "email": None,
        "ip": lambda s: F.forall(F.split(s["hit"], r"\."), lambda part: part.rlike(UP_TO_255)),
        "card": lambda s: F.length(digits(s)).between(12, 19) & F.call_function("luhn_check", digits(s)),
        "phone": lambda s: F.length(digits(s)).between(9, 15),
    }
    each = []
    for i, kind in enumerate(KINDS):
        spans = found(text, PATTERNS[kind], kind, i)
        if kind == "email":
            spans = F.when(F.contains(text, F.lit("@")), spans).otherwise(no_spans())
        each.append(F.filter(spans, valid[kind]) if valid[kind] else spans)
    return F.array_sort(F.concat(*each))


def revealing_terms(texts: DataFrame) -> DataFrame:
    """(content, general_term, removed_term): the terms of a text that reveal an address of any text.

    ``texts`` has text and found, its addresses; ``content`` is the text's
    hash. The result is read from a table written for this run, so Spark knows
    its size when it joins it.
    """
    spark = texts.sparkSession
    folder = run_folder(spark, "revealing-terms")

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    apart = F.create_map(*[F.lit(x) for kind in KINDS for x in (kind, " ")])
    before = lambda s: F.substring("text", F.greatest(s["start"] - SURROUNDINGS, F.lit(0)) + 1, F.least(s["start"], F.lit(SURROUNDINGS)))
    address = lambda s: F.struct(F.xxhash64(s["kind"], F.lower(s["hit"])).alias("address"),
                                 F.xxhash64(before(s), F.substring("text", s["end"] + 1, F.lit(SURROUNDINGS))).alias("place"))
    # Equal texts count once, so copies are no evidence.
    texts = written("texts", texts.select(
        F.xxhash64("text").alias("content"),
        F.array_distinct(F.transform("found", address)).alias("addresses"),
        F.array_join(F.array_distinct(F.regexp_extract_all(
            F.lower(replaced(F.col("text"), F.col("found"), apart)), F.lit(TERM), F.lit(0))), " ").alias("terms"))
        # One string takes less room in the shuffle than an array.
        .dropDuplicates(["content"]).withColumn("terms", F.array_remove(F.split("terms", " "), "")))

    often = lambda rows, column, n: rows.groupBy(column).agg(F.count("*").alias(n)).filter(F.col(n) >= LEAST_TOGETHER)
    # An address counts once a text, with the first of its surroundings.
    addresses_of = texts.select("content", F.explode("addresses").alias("a")).groupBy("content", "a.address").agg(F.min("a.place").alias("place"))
    terms_of = lambda rows: rows.select("content", F.explode("terms").alias("term"))
    of_address = written("addresses", often(addresses_of, "address", "n_address"))
    n, n_addresses, most = texts.count(), *of_address.agg(F.count("*"), F.max("n_address")).first()
    # A term in more texts than this can't reach the lower threshold with an address in n_address texts.
    limit = lambda n_address: F.pow(F.lit(float(n)), 1 - GENERALISE) * F.pow(n_address, GENERALISE) + 1
    words = written("words", often(terms_of(texts), "term", "n_term").filter(F.col("n_term") <= limit(F.lit(float(most or 0)))))
    tested = max(1, n_addresses * words.count())
    # Each kind of surroundings counts by its share, so a copied passage with some changed words is still one.
    together = (addresses_of.join(of_address, "address")
                .join(terms_of(texts.filter(F.size("addresses") > 0)).join(words, "term"), "content")
                .filter(F.col("n_term") <= limit(F.col("n_address")))
                .groupBy("address", "term", "n_address", "n_term", "place").agg(F.count("*").cast("double").alias("own"))
                .groupBy("address", "term", "n_address", "n_term")
                .agg(F.sum("own").alias("together"), (F.pow(F.sum("own"), 2) / F.sum(F.col("own") * F.col("own"))).alias("places"))
                .filter(F.round("places") >= LEAST_TOGETHER))
    # Texts that would hold both if neither had to do with the other, and how unlikely so many are then (Chernoff's bound).
    expected = F.col("n_address") * F.col("n_term") / F.lit(n)
    surprise = F.col("places") * F.log(F.col("places") / expected) - F.col("places") + expected
    information = F.log(F.lit(n) / F.col("n_address"))
    shared = F.log(F.col("together") / expected)
    strong = written("strong", together.filter((F.col("places") > expected) & (surprise > F.log(F.lit(tested / BY_CHANCE))))
                     .withColumn("share", F.when(information > 0, shared / information)).filter(F.col("share") >= GENERALISE)
                     .groupBy("term").agg(F.max("share").alias("share")))
    return written("terms", terms_of(texts).join(strong, "term").groupBy("content").agg(
        F.collect_set(F.when(F.col("share") < REMOVE, F.col("term"))).alias("general_term"),
        F.collect_set(F.when(F.col("share") >= REMOVE, F.col("term"))).alias("removed_term")))


def _places(text: Column, terms: str, addresses: Column) -> Column:
    """Spans of all places of a column's terms outside of addresses."""
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(terms, "|"), F.lit(r")(?!\p{L})"))
    spans = F.filter(found(text, pattern, terms, len(KINDS)), lambda t: ~F.exists(
        addresses, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return F.when(F.size(terms) > 0, spans).otherwise(no_spans())


def with_personal_data(docs: DataFrame, text: str = "text", spans: str = "personal_data",
                       clean: str | None = None) -> DataFrame:
    """``docs`` with the spans of personal data in each text, sorted by start, then by kind.

    With ``clean``, that column gets the text with each span replaced by its
    kind; it may be the text column itself. Texts without personal data stay
    as they are. Null and empty texts have no spans, a null text stays null.
    Rows and other columns are kept; columns named like a new one are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    terms = revealing_terms(docs.select(whole.alias("text")).withColumn("found", addresses(F.col("text"))))
    own = docs.select(F.struct("*").alias("doc"), F.xxhash64(whole).alias("content"), whole.alias("text"))
    places = [_places(F.col("text"), kind, F.col("found")) for kind in ("general_term", "removed_term")]
    both = own.withColumn("found", addresses(F.col("text"))).join(terms, "content", "left").select(
        "doc", "text", F.when(F.col("general_term").isNull(), F.col("found"))
        .otherwise(F.array_sort(F.concat("found", *places))).alias("found"))
    new = {spans: F.col("found")}
    if clean:
        instead = F.create_map(*[F.lit(x) for pair in INSTEAD.items() for x in pair])
        new[clean] = F.when(F.col(f"doc.{text}").isNotNull(), replaced(F.col("text"), F.col("found"), instead))
    columns = [new.pop(c).alias(c) if c in new else F.col(f"doc.{c}") for c in docs.columns]
    return both.select(*columns, *[value.alias(name) for name, value in new.items()])
