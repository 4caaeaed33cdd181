"""Uniform random shuffle of documents into shards of exact sizes.

Documents lie in many small partitions. How many documents of each partition go to each shard is
drawn first, as one random matrix with the right sums (a chain of hypergeometric draws). Then
every partition is permuted by itself and dealt out by its row of the matrix, and every shard is
permuted again. No step sorts or holds the whole table, and shard sizes differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.llm.shared import settled, small_side


def let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def fraction(*keys: Column | str) -> Column:
    """A number in [0, 1) drawn from the keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def hypergeometric(total: Column, marked: Column, drawn: Column, key: Column) -> Column:
    """How many of ``drawn`` places out of ``total`` are among the ``marked`` ones, at random.

    Walks through the counts within nine standard deviations of the mean, whose odds follow from
    one another, and keeps each with its share of the odds so far.
    """
    mean = drawn * marked / F.greatest(total, F.lit(1))
    reach = 9 * F.sqrt(mean * (total - marked) / F.greatest(total, F.lit(1))) + 9
    low = F.greatest(F.lit(0), drawn + marked - total, F.floor(mean - reach)).cast("long")
    high = F.greatest(low, F.least(drawn, marked, F.ceil(mean + reach))).cast("long")

    def step(state: Column, k: Column) -> Column:
        odds = state["odds"]
        onward = odds * (marked - k) * (drawn - k) / F.greatest((k + 1.0) * (total - marked - drawn + k + 1), F.lit(1.0))
        return F.struct(onward.alias("odds"), (state["sum"] + odds).alias("sum"),
                        F.when(fraction(key, k) * (state["sum"] + odds) <= odds, k).otherwise(state["pick"]).alias("pick"))

    start = F.struct(F.lit(1.0).alias("odds"), F.lit(0.0).alias("sum"), low.alias("pick"))
    return F.aggregate(F.sequence(low, high), start, step, lambda s: s["pick"])


def deal(places: Column, sizes: Column, key: Column) -> Column:
    """A random matrix: how many of each partition's rows take places in each shard.

    ``places`` are free places by shard and ``sizes`` rows by partition, with equal sums. Each
    partition draws shard after shard from the places that earlier ones left.
    """
    def row(free: Column, size: Column, at: Column) -> Column:
        def one(state: Column, shard: Column) -> Column:
            here = free[shard.cast("int")]
            return let(hypergeometric(state["total"], here, state["left"], F.xxhash64(key, at, shard)), lambda n: F.struct(
                (state["total"] - here).alias("total"), (state["left"] - n).alias("left"),
                F.concat(state["row"], F.array(n)).alias("row")))
        start = F.struct(F.aggregate(free, F.lit(0).cast("long"), lambda a, b: a + b).alias("total"),
                         size.alias("left"), F.expr("cast(array() as array<bigint>)").alias("row"))
        return F.aggregate(F.sequence(F.lit(0).cast("long"), (F.size(free) - 1).cast("long")), start, one, lambda s: s["row"])

    def partition(state: Column, size: Column) -> Column:
        return let(row(state["free"], size, F.size(state["rows"]).cast("long")), lambda r: F.struct(
            F.zip_with(state["free"], r, lambda a, b: a - b).alias("free"),
            F.concat(state["rows"], F.array(r)).alias("rows")))

    start = F.struct(places.alias("free"), F.expr("cast(array() as array<array<bigint>>)").alias("rows"))
    return F.aggregate(sizes, start, partition, lambda s: s["rows"])


def communication_matrix(sizes: DataFrame, shards: int, seed: int) -> DataFrame:
    """One row (bucket, upto) for each of the partitions (bucket, n).

    ``upto`` counts by shard the partition's rows that go to it or to an earlier one. Groups of
    partitions are dealt their places first and then each group's partitions among themselves,
    so no chain of draws is longer than about the square root of the number of partitions.
    """
    count, rows = sizes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    width = max(1, int(count ** 0.5))
    places = F.array(*(F.lit(rows // shards + (s < rows % shards)).cast("long") for s in range(shards)))
    grouped = (sizes.groupBy(F.floor(F.col("bucket") / width).alias("group"))
               .agg(F.array_sort(F.collect_list(F.struct("bucket", "n"))).alias("members"))
               .withColumn("n", F.aggregate("members", F.lit(0).cast("long"), lambda a, m: a + m["n"])))
    groups = grouped.groupBy().agg(F.array_sort(F.collect_list(F.struct("group", "n"))).alias("groups"))
    dealt = groups.select(F.explode(F.arrays_zip(
        F.col("groups.group").alias("group"), deal(places, F.col("groups.n"), F.lit(seed)).alias("free"))).alias("g"))
    inner = settled(dealt.select("g.group", "g.free")).join(grouped.select("group", "members"), "group").select(F.explode(F.arrays_zip(
        F.col("members.bucket").alias("bucket"),
        deal(F.col("free"), F.col("members.n"), F.xxhash64(F.lit(seed), "group")).alias("row"))).alias("m"))
    running = F.aggregate("m.row", F.expr("cast(array() as array<bigint>)"), lambda sums, n: F.concat(
        sums, F.array(n + F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)))))
    return inner.select("m.bucket", running.alias("upto"))


def shuffle_into_shards(docs: DataFrame, shards: int = 24, partition_rows: int = 1 << 15, seed: int = 29) -> DataFrame:
    """One row for every document: ``doc`` (its columns), ``shard`` and ``slot``.

    Shards are numbered from 0 and their sizes differ by one at most; slots of a shard run from 0
    without gaps. The seed fixes the outcome. Equal rows are told apart by a number only, so it
    does not matter which of them gets which place.
    """
    # Maps and variants have no hash, but their JSON text has.
    values = [F.to_json(F.struct(f"`{c}`")) if "map<" in kind or "variant" in kind else F.col(f"`{c}`") for c, kind in docs.dtypes]
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.lit(seed), *values).alias("draw"))
    total = docs.count()
    buckets = max(64, -(-total // partition_rows))
    rows = rows.withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    sizes = settled(rows.groupBy("bucket").agg(F.count("*").alias("n")))
    matrix = small_side(settled(communication_matrix(sizes, shards, seed)))

    numbered = rows.withColumn("number", F.row_number().over(Window.partitionBy("bucket").orderBy("draw")))
    again = F.xxhash64(F.lit(seed), "bucket", "number")
    permuted = numbered.withColumn("place", F.row_number().over(Window.partitionBy("bucket").orderBy(again, "number")))
    parts = max(4, -(-total // (shards * partition_rows)))
    sent = permuted.join(matrix, "bucket").select(
        "doc", F.size(F.filter("upto", lambda n: n < F.col("place"))).alias("shard"),
        F.xxhash64(F.lit(seed + 1), "bucket", "number").alias("order")).withColumn(
        "part", F.floor(fraction("order") * parts))

    # A shard's second permutation: parts in turn, each in random order.
    filled = sent.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = settled(filled.select(F.col("shard").alias("of"), F.col("part").alias("nth"),
                                    F.coalesce(before, F.lit(0)).alias("before")))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("order"))
    return (sent.withColumn("inside", inside)
            .join(small_side(offsets), (F.col("shard") == F.col("of")) & (F.col("part") == F.col("nth")))
            .select("doc", "shard", (F.col("before") + F.col("inside") - 1).alias("slot")))


def shard_sizes_and_slots(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row for every document with its size, checksum, shard and slot.

    Size is the text's UTF-8 bytes plus 8 (null texts: 8). Shards follow the law ``rows``:
    their row counts are at most one apart. Another number of shards deals all documents anew,
    so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    measured = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(measured, shards).select(
        "doc.*", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
