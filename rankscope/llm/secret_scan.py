"""Find secrets in texts: known forms, and strings that look like random bytes written as text.

A long string of encoded characters goes through a battery of randomness tests in the encoding it
seems to use: are all characters equally common, do high and low ones alternate often enough, and
is a character unrelated to the one before it? Real keys pass; names, paths and joined words fail.
How strict the tests are is set for each class of lengths, so that at most a small share of the
strings rejected as ordinary text are random ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.llm.shared import settled
from rankscope.llm.sharding import let

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ENCODED = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ["assign", "access", "hex", "random"]

# Character order of each encoding; its size is the number of equally likely characters.
ALPHABETS = {
    r"^[0-9a-f]+$": "0123456789abcdef",
    r"^[0-9A-F]+$": "0123456789ABCDEF",
    r"^[A-Z2-7]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    r"^[A-Za-z0-9]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    r"^[A-Za-z0-9_-]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
    r"": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right as (start, end, value), in code points, end exclusive."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), values.alias("value"))
    none = F.expr("cast(array() as array<struct<start: int, end: int, value: string>>)")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), state["found"]).otherwise(F.concat(
            state["found"], F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))))).alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(found, start, add, lambda s: s["found"])).otherwise(none)


def known_forms(text: Column) -> list[Column]:
    """Assigned passwords and tokens, access key ids, and long hexadecimal strings."""
    assigned = F.filter(matches(text, ASSIGNED), lambda m: F.length(F.regexp_extract(m["value"], ASSIGNED, 2)) >= 6)
    return [assigned, matches(text, r"AKIA[A-Z0-9]{16,}"), matches(text, r"[0-9a-f]{24,}")]


def above(z: Column) -> Column:
    """Chance that a standard normal value exceeds z (a logistic fit, within 0.0002)."""
    return let(z, lambda z: 1 / (1 + F.exp(F.least(F.lit(600.0), 1.5976 * z + 0.07056598 * z * z * z))))


def randomness(value: Column) -> Column:
    """Chance that a random string in the value's encoding looks less random than it (null: no encoding).

    Strings of one character class only are words or numbers, not encodings.
    """
    alphabet = F.coalesce(*(F.when(value.rlike(p), F.lit(a)) for p, a in ALPHABETS.items()))
    classes = sum((value.rlike(c).cast("int") for c in ("[a-z]", "[A-Z]", "[0-9]")), F.lit(0))

    def battery(a: Column) -> Column:
        size = F.length(a).cast("double")
        codes = F.transform(F.split(value, ""), lambda c: F.instr(a, c).cast("double"))
        return let(codes, lambda x: combined(x, size))

    return F.when(classes >= 2, let(alphabet, battery))


def combined(codes: Column, size: Column) -> Column:
    """Fisher's combination of the three tests over character codes 1 to ``size``.

    What is used more than once goes through ``let``, so each pass over the characters is made once.
    """
    n = F.size(codes).cast("double")
    zero = F.lit(0.0)
    squares = F.aggregate(F.array_distinct(codes), zero, lambda s, c: s + F.pow(F.size(F.filter(codes, lambda x: x == c)), F.lit(2.0)))
    uneven = (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1))
    pairs = F.arrays_zip(F.slice(codes, F.lit(1), F.size(codes) - 1).alias("a"), F.slice(codes, F.lit(2), F.size(codes) - 1).alias("b"))
    changes = F.size(F.filter(pairs, lambda p: (p["a"] > size / 2) != (p["b"] > size / 2))) + 1.0

    def off(high: Column) -> Column:
        expected = 2 * high * (n - high) / n + 1
        return (changes - expected) / F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.05)))

    middle = (size + 1) / 2
    related = F.aggregate(pairs, zero, lambda s, p: s + (p["a"] - middle) * (p["b"] - middle)) / (
        (size * size - 1) / 12 * F.sqrt(n - 1))
    runs = let(F.size(F.filter(codes, lambda x: x > size / 2)).cast("double"), off)
    chances = [above(uneven), 2 * above(F.abs(runs)), 2 * above(F.abs(related))]
    half = -sum((F.log(F.greatest(F.least(p, F.lit(1.0)), F.lit(1e-30))) for p in chances), zero)
    return let(half, lambda half: F.exp(-half) * (1 + half + half * half / 2))


def rejection_levels(tested: DataFrame, share: float) -> dict[int, float]:
    """For each length class, the chance up to which strings are rejected as not random.

    Benjamini and Hochberg's rule on counts in steps of a tenth of a power of ten: the highest
    level at which random strings would make up at most ``share`` of all rejected ones.
    """
    level = F.least(F.lit(300), F.floor(-10 * F.log10(F.greatest("chance", F.lit(1e-30)))))
    counts = tested.groupBy("length_class", level.alias("level")).agg(F.count("*").alias("n"))
    of_class = Window.partitionBy("length_class")
    rejected = F.sum("n").over(of_class.orderBy(F.desc("level")))
    limit = F.pow(F.lit(10.0), -F.col("level") / 10)
    rows = counts.select("length_class", limit.alias("limit"), (limit * F.sum("n").over(of_class) <= share * rejected).alias("holds"))
    return {r.length_class: r.limit for r in rows.where("holds").groupBy("length_class").agg(F.max("limit").alias("limit")).collect()}


def as_spans(found: Column | str, kind: int) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def count_kind(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")


def find_secrets(docs: DataFrame, share: float = 0.05) -> DataFrame:
    """One row for every document: ``doc`` (its columns but the text) and ``spans``.

    Spans (start, kind, end) are ordered by start, then kind: 0 assigned value, 1 access key id,
    2 hexadecimal string, 3 random string outside all others. Null texts have none.
    """
    text = F.coalesce("doc.text", F.lit(""))
    scanned = docs.select(F.struct("*").alias("doc")).select(
        F.col("doc").dropFields("text").alias("doc"), *(m.alias(k) for m, k in zip(known_forms(text), KINDS)),
        F.transform(matches(text, ENCODED), lambda m: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), F.floor(F.log2(m["end"] - m["start"])).cast("int").alias("length_class"),
            randomness(m["value"]).alias("chance"))).alias("tested"))
    known = F.flatten(F.array(*(as_spans(k, i) for i, k in enumerate(KINDS[:3]))))
    scanned = settled(scanned.select("doc", known.alias("known"), F.filter("tested", lambda t: t["chance"].isNotNull()).alias("tested")))
    levels = rejection_levels(scanned.select(F.explode("tested").alias("t")).select("t.*"), share)
    limit = F.create_map(*(F.lit(x) for pair in ({-1: 0.0} | levels).items() for x in pair))
    new = F.filter("tested", lambda t: (t["chance"] > F.coalesce(F.try_element_at(limit, t["length_class"]), F.lit(0.0)))
                   & ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    return scanned.select("doc", F.array_sort(F.concat("known", as_spans(new, 3))).alias("spans"))


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row for every document: counts of known forms, their digest, and all spans as text."""
    names = F.array(*map(F.lit, KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["kind"] < 3)
    counts = [count_kind("spans", kind) for kind in range(4)]
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc.doc_id", *counts[:3], F.sha2(written(known).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"), counts[3])
