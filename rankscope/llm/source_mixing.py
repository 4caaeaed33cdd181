"""Mix sources of documents to target weights.

Every source has a target number of words. Targets become whole blocks of equal length by
Sainte-Laguë apportionment: block after block goes to whoever has the highest quotient of weight
over (2 * blocks held + 1), first among sources, then among the shards of each source. A shard
lines its documents up in a seeded random order and gives its quota as one run of blocks from a
seeded start, so nearly all documents are taken whole; quotas above its size take all of it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.llm.shared import settled, small_side

WORD = r"[^\x20\x09-\x0D]+"
CELLS = 1 << 16  # most shards of one source; counts by cell are all that is gathered first


def apportion(parties: DataFrame, group: list[str], party: str, weight: str, seats: str) -> DataFrame:
    """Add ``quota``: each party's part of its group's ``seats`` by highest quotients.

    A party's quota is its exact share give or take its weight over twice the mean weight, and a
    half. Only quotients in that range compete, about two for each party.
    """
    all_of = Window.partitionBy(*group)
    share = F.col(weight) / F.greatest(F.sum(weight).over(all_of), F.lit(1e-300))
    slack = share * F.count(F.lit(1)).over(all_of) / 2 + 0.5
    ranged = parties.withColumn("sure", F.greatest(F.lit(0), F.floor(F.col(seats) * share - slack)).cast("long")) \
        .withColumn("most", F.ceil(F.col(seats) * share + slack).cast("long"))
    open_seats = F.col(seats) - F.sum("sure").over(all_of)
    tried = ranged.withColumn("open", open_seats).withColumn("held", F.explode(F.expr("sequence(sure, most)")))
    best_first = all_of.orderBy(F.desc(F.col(weight) / (2 * F.col("held") + 1)), party, "held")
    won = (F.row_number().over(best_first) <= F.col("open")) & (F.col(weight) > 0)
    kept = [F.first(c).alias(c) for c in parties.columns if c not in (*group, party)]
    return (tried.withColumn("won", won).groupBy(*group, party)
            .agg(*kept, (F.first("sure") + F.sum(F.col("won").cast("long"))).alias("quota")))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], repeats: int) -> DataFrame:
    """Add ``target`` to sources (source, source_size): shares by weight of all words.

    Sources get the weights in turn by code point, null last. No target exceeds ``repeats``
    times its source's size; what is over is shared again by weight. Sources are filled in the
    order in which they reach their limit, so one pass settles all of them.
    """
    everyone = Window.partitionBy()
    turn = (F.row_number().over(everyone.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    rows = sizes.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), turn + 1).alias("weight"),
                        (F.lit(repeats) * F.col("source_size")).alias("limit"))
    in_turn = everyone.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.sum("limit").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    rest = F.sum("weight").over(in_turn.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everyone)
    full = F.col("limit") / F.col("weight") <= (total - F.coalesce(before, F.lit(0))) / rest
    rows = rows.withColumn("full", full)
    spent = F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(everyone)
    sharing = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everyone)
    target = F.when(F.col("full"), F.col("limit").cast("double")).otherwise(F.col("weight") * (total - spent) / sharing)
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3,
                block_words: int = 32, shard_words: int = 1 << 18, seed: int = 17) -> DataFrame:
    """One row for every document: ``doc`` (its columns), size, source_size, target and ``parts``.

    ``parts`` lists the stretches of words [begin, end) that the mix takes, whole documents as
    often as they are taken; documents left out have none. Texts without words and null texts
    have size 0 and are never taken. Equal rows are lined up next to each other; reruns agree.
    """
    rows = docs.select(F.struct("*").alias("doc")).select(
        "doc", F.col("doc.source").alias("source"), F.coalesce(F.regexp_count("doc.text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text").alias("draw"))
    cell = F.pmod("draw", F.lit(CELLS))
    cells = settled(rows.groupBy("source", cell.alias("cell")).agg(F.sum("size").alias("words")))

    sources = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    sources = apportion(sources.withColumn("blocks", blocks).withColumn("all", F.lit(0)), ["all"], "source", "target", "blocks")
    sources = settled(sources.select("source", "source_size", "target", F.col("quota").alias("source_blocks"), F.greatest(
        F.lit(1), F.least(F.lit(CELLS), F.floor(F.col("source_size") / shard_words))).cast("long").alias("shards")))
    sources = small_side(sources).withColumnRenamed("source", "of")
    shard = F.pmod("cell", "shards").alias("shard")
    shards = (cells.join(sources, F.col("source").eqNullSafe(F.col("of"))).groupBy("source", shard)
              .agg(F.sum("words").alias("words"), F.first("source_blocks").alias("source_blocks")))
    shards = apportion(shards, ["source"], "shard", "words", "source_blocks")
    length = F.greatest(F.lit(1), F.ceil(F.col("words") / block_words)).cast("long")
    shards = settled(shards.select(
        F.col("source").alias("in"), F.col("shard").alias("part"), length.alias("length"),
        F.least(F.col("quota"), repeats * length).alias("quota"),
        F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), length).alias("first")))

    placed = rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "shard", F.pmod(F.pmod("draw", F.lit(CELLS)), "shards"))
    in_line = Window.partitionBy("source", "shard").orderBy("draw", "size")
    placed = placed.withColumn("end", F.sum("size").over(in_line.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(small_side(shards), F.col("source").eqNullSafe(F.col("in")) & (F.col("shard") == F.col("part")))
    begin = F.col("end") - F.col("size")
    run_end = F.col("first") + F.col("quota") % F.col("length")

    def taken(low: Column, high: Column) -> Column:
        low, high = low * block_words, high * block_words
        return F.struct((F.greatest(begin, low) - begin).alias("begin"), (F.least(F.col("end"), high) - begin).alias("end"))

    whole = F.struct(F.lit(0).cast("long").alias("begin"), F.col("size").alias("end"))
    parts = F.concat(F.array_repeat(whole, F.floor(F.col("quota") / F.col("length")).cast("int")),
                     F.array(taken(F.col("first"), F.least(run_end, F.col("length"))),
                             taken(F.lit(0), run_end - F.col("length"))))
    return placed.select("doc", "size", "source_size", "target",
                         F.filter(parts, lambda p: p["end"] > p["begin"]).alias("parts"))


def taken_words(mixed: DataFrame) -> DataFrame:
    """One row (doc_id, size, source_size, target, taken) for every document of a mix."""
    total = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["begin"])
    return mixed.select("doc.doc_id", "size", "source_size", "target", total.alias("taken"))


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """The documents of a mix with their columns: a row for every part, cut to its words."""
    rows = mixed.select("doc", "size", F.explode("parts").alias("part"))
    words = F.split(F.regexp_replace("doc.text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", -1)
    cut = F.array_join(F.slice(words, (F.col("part.begin") + 1).cast("int"), (F.col("part.end") - F.col("part.begin")).cast("int")), "")
    text = F.when(F.col("part.end") - F.col("part.begin") == F.col("size"), F.col("doc.text")).otherwise(cut)
    return rows.withColumn("doc", F.col("doc").withField("text", text)).select("doc.*")
