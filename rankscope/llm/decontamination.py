"""Find benchmark passages in training documents with a positional inverted index.

The index stores postings (term, document, position) of the training texts. A passage is looked up
by its rarest terms: their posting lists, shifted by each term's offset in the passage, must
contain the same place. Only such places are compared with the passage word by word. Reworded
passages are found where a passage's rarest terms lie near each other in any order: the postings of the
rarest one say where to look, and the words around them are read in the document. Common terms never
need a posting list.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankscope.llm.shared import settled, small_side

# ASCII letters and digits and everything beyond ASCII; listing what is wanted matches several times
# faster than excluding what is not.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
LISTS = 2


def lowered(text: Column | str) -> Column:
    """Lower-case A to Z only; text without other letters takes the fast way."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def written_words(text: Column | str) -> Column:
    """Words of a text as written; null: none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def words(text: Column | str) -> Column:
    """Lower-cased words (A to Z only) of a text; null: none."""
    return written_words(lowered(text))


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with the key (id, check) under which the index knows them; equal rows share it."""
    return docs.select(F.struct("*").alias("doc")).select(
        "doc", F.col("doc.doc_id").alias("id"), F.xxhash64("doc.text").alias("check"))


def passages(items: DataFrame, window: int) -> DataFrame:
    """Items as (item, item_id, words, length): a key, the words, and the length of their windows."""
    found = items.select("item_id", words("text").alias("words")).where(F.size("words") > 0).distinct()
    return found.select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words",
                        F.least(F.size("words"), F.lit(window)).alias("length"))


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of the given terms occurs in all documents; absent terms are left out."""
    return (docs.select(F.explode(written_words("text")).alias("word")).select(lowered("word").alias("term"))
            .join(small_side(terms), "term", "left_semi").groupBy("term").agg(F.count("*").alias("n")))


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The index rows (term, id, check, pos) of the given terms, one for each occurrence."""
    return (keyed(docs).select("id", "check", F.posexplode(written_words("doc.text")).alias("pos", "word"))
            .select("id", "check", "pos", lowered("word").alias("term"))
            .join(small_side(terms), "term", "left_semi"))


def window_terms(items: DataFrame) -> DataFrame:
    """The words of every window of the items: (item, length, begin, offset, term)."""
    terms = items.select("item", "length", F.size("words").alias("n_words"), F.posexplode("words").alias("offset", "term"))
    begins = F.sequence(F.greatest(F.lit(0), F.col("offset") - F.col("length") + 1),
                        F.least(F.col("offset"), F.col("n_words") - F.col("length")))
    return terms.withColumn("begin", F.explode(begins))


def rarest_terms(items: DataFrame, counts: DataFrame) -> DataFrame:
    """Windows (item, begin, anchors) that could occur, with their rarest terms (offset, term).

    A window with a term that no document has is left out.
    """
    counted = window_terms(items).join(small_side(counts), "term")
    ranked = F.slice(F.array_sort(F.collect_list(F.struct("n", "offset", "term"))), 1, LISTS)
    return (counted.groupBy("item", "begin").agg(ranked.alias("anchors"), F.count("*").alias("known"), F.first("length").alias("length"))
            .where("known = length").select("item", "begin", "anchors"))


def phrase_places(index: DataFrame, windows: DataFrame) -> DataFrame:
    """Places (id, check, item, shift) where the rarest terms of some window all fit.

    ``shift`` is the document position at which the item's first word would lie.
    """
    anchors = windows.select("item", F.explode("anchors").alias("a")).select("item", "a.offset", "a.term").distinct()
    lists = index.join(small_side(settled(anchors)), "term").groupBy(
        "id", "check", "item", (F.col("pos") - F.col("offset")).alias("shift")).agg(F.collect_set("offset").alias("met"))
    needed = windows.select("item", F.transform("anchors", lambda a: a["offset"]).alias("need")).groupBy("item").agg(
        F.collect_set("need").alias("needs"))
    return lists.join(small_side(settled(needed)), "item").where(F.exists(
        "needs", lambda need: F.size(F.array_except(need, "met")) == 0)).select("id", "check", "item", "shift")


def occurrences(text: Column, place: Column) -> Column:
    """The document positions covered by windows of a place's item that occur there in full."""
    length, shift, item = place["length"], place["shift"], place["words"]
    first = F.greatest(F.lit(0), -shift)
    last = F.least(F.size(item), F.size(text) - shift) - length
    begins = F.when(first <= last, F.sequence(first, last)).otherwise(F.expr("cast(array() as array<int>)"))
    whole = F.filter(begins, lambda b: F.slice(text, shift + b + 1, length) == F.slice(item, b + 1, length))
    return F.flatten(F.transform(whole, lambda b: F.sequence(shift + b, shift + b + length - 1)))


def near_terms(items: DataFrame, counts: DataFrame, terms: int = 3) -> DataFrame:
    """The ``terms`` rarest distinct terms of each window, as (item_id, rarest, others); equal sets stand once.

    Windows with fewer terms need all of them. Terms that no document has are passed over.
    """
    known = F.when(F.col("n").isNotNull(), F.struct("n", "term"))
    rare = (window_terms(items).join(small_side(counts), "term", "left").groupBy("item", "begin")
            .agg(F.slice(F.array_sort(F.collect_set(known)), 1, terms)["term"].alias("rare"), F.size(F.collect_set("term")).alias("n"))
            .where(F.size("rare") == F.least(F.lit(terms), F.col("n"))))
    return (rare.join(items.select("item", "item_id"), "item")
            .select("item_id", F.col("rare")[0].alias("rarest"), F.slice("rare", F.lit(2), F.size("rare")).alias("others")).distinct())


def lies_near(text: Column, place: Column, within: int) -> Column:
    """The other terms of a set lie with the rarest one, at ``pos``, inside ``within`` consecutive words."""
    pos, others = place["pos"], place["others"]

    def all_in(first: Column, end: Column) -> Column:
        first = F.greatest(first, F.lit(0))
        return F.size(F.array_except(others, F.slice(text, first + 1, end - first))) == 0

    around = all_in(pos - within + 1, pos + within)
    return around & F.exists(F.sequence(pos - within + 1, pos), lambda first: all_in(first, first + within))


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10, reworded: bool = False, terms: int = 3,
                            within: int = 20) -> DataFrame:
    """One row for every document: ``doc`` (its columns), n_words, ``hits``, ``items``, ``near`` and ``near_items``.

    ``hits`` holds the positions of words inside any window of ``window`` consecutive item words
    (the whole item if it is shorter), ``items`` the ids of the items with such windows. If
    ``reworded`` passages are wanted too, ``near`` tells whether the ``terms`` rarest terms of any window
    lie inside ``within`` consecutive words, as in a copy or a reworded passage, and ``near_items`` of
    which items. Items without an id count but are not listed. Null texts have no words.
    """
    items = settled(passages(items, window))
    counts = settled(term_counts(docs, settled(items.select(F.explode("words").alias("term")).distinct())))
    windows = settled(rarest_terms(items, counts))
    rare = windows.select(F.explode("anchors.term").alias("term"))
    if reworded:
        sets = settled(near_terms(items, counts, terms))
        rare = rare.union(sets.select("rarest"))
    index = postings(docs, settled(rare.distinct()))
    if reworded:
        index = settled(index)  # read twice
    places = phrase_places(index, windows).join(small_side(items), "item").select(
        "id", "check", F.struct("item_id", "words", "length", "shift").alias("place"))
    kind = f"struct<pos: int, item_id: {items.schema['item_id'].dataType.simpleString()}, others: array<string>>"
    places = places.withColumn("near", F.lit(None).cast(kind))
    if reworded:
        near = index.join(small_side(sets), F.col("term") == F.col("rarest")).select(
            "id", "check", F.struct("pos", "item_id", "others").alias("near"))
        places = places.unionByName(near, allowMissingColumns=True)
    by_doc = places.groupBy("id", "check").agg(F.collect_list("place").alias("places"), F.collect_list("near").alias("near"))
    by_doc = by_doc.withColumnsRenamed({"id": "of", "check": "of_check"})
    # Only documents with places to compare need their words in lower case.
    text = F.when(F.col("places").isNotNull(), words("doc.text")).otherwise(written_words("doc.text"))
    read = (keyed(docs).join(by_doc, F.col("id").eqNullSafe(F.col("of")) & (F.col("check") == F.col("of_check")), "left")
            .select("doc", text.alias("text"), "places", "near"))
    found = F.filter(F.transform("places", lambda p: F.struct(p["item_id"].alias("item_id"), occurrences(F.col("text"), p).alias("at"))),
                     lambda f: F.size(f["at"]) > 0)
    close = F.filter("near", lambda p: lies_near(F.col("text"), p, within))["item_id"]
    none = F.expr("cast(array() as array<int>)")

    def listed(ids: Column) -> Column:
        ids = F.coalesce(ids.cast("array<string>"), none.cast("array<string>"))
        return F.array_sort(F.array_distinct(F.filter(ids, lambda i: i.isNotNull())))

    return (read.select("doc", F.size("text").cast("long").alias("n_words"), F.when(F.col("places").isNotNull(), found).alias("found"),
                        F.when(F.col("places").isNotNull(), close).alias("close"))
            .select("doc", "n_words", F.coalesce(F.array_distinct(F.flatten("found.at")), none).alias("hits"),
                    listed(F.col("found.item_id")).alias("items"), (F.coalesce(F.size("close"), F.lit(0)) > 0).alias("near"),
                    listed(F.col("close")).alias("near_items")))


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """One row for every document: counts of words, hit words and items, a digest of the items, and near matches."""
    return find_benchmark_passages(docs, items, window, reworded=True).select(
        "doc.doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
        F.col("near").alias("near_match"), "near_items")
