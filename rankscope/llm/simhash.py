"""Near-duplicate documents by 64-bit SimHash fingerprints within a few differing bits.

Fingerprints are cut into so few segments that two linked ones agree on some segment but for one
bit at most. Every fingerprint is indexed under each segment with each of its bits left out, so
linked fingerprints meet under an equal key; what meets is then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.llm.shared import linked_groups, settled, small_side, with_least
from rankscope.llm.texts import measure_texts

SPACE = ord(" ")
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """SimHash of one UTF-8 text: bits set in over half of its shingles' hashes (no words: 0)."""
    words = b" ".join(text.lower().split())
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == SPACE)
    over = max(0, len(gaps) + 2 - shingle_words)
    if over <= 1:
        return xxhash.xxh64_intdigest(words, HASH_SEED)
    begins = [0, *(gaps[:over - 1] + 1).tolist()]
    ends = [*gaps[shingle_words - 1:].tolist(), len(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(words[a:b], HASH_SEED) for a, b in zip(begins, ends)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255):
        ones += np.unpackbits(hashes[at:at + 255].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = 4, keep: list[str] | None = None) -> DataFrame:
    """Add the fingerprint of every whole text as a long column ``simhash``."""
    def measure(data: np.ndarray, starts: np.ndarray):
        raw = data.tobytes()
        found = [fingerprint(raw[a:b], shingle_words) for a, b in zip(starts[:-1], starts[1:])]
        return [np.array(found, np.uint64).view(np.int64)]

    return measure_texts(docs, lambda: measure, "simhash long", keep)


def variant_keys(bits: str, distance: int):
    """Array of a fingerprint's 64 keys: its segments, each with one of their bits left out."""
    edges = np.linspace(0, 64, distance // 2 + 2).round().astype(int).tolist()
    keys = []
    for low, high in zip(edges, edges[1:]):
        for bit in range(low, high):
            value = F.shiftrightunsigned(F.col(bits), low).bitwiseAND((1 << high - low) - 1 & ~(1 << bit - low))
            keys.append(value.bitwiseXOR(F.lit(bit << 48)))
    return F.array(*keys)


def spanning_links(values: np.ndarray, distance: int) -> np.ndarray:
    """Links that connect whatever near values (uint64) connect, as rows of two values.

    A walk from value to value: what it reaches is never looked at again, so a dense group of
    near copies takes few comparisons and yields no list of all its pairs.
    """
    links, left = [np.zeros((0, 2), np.uint64)], values
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= distance
            if near.any():
                found, left = left[near], left[~near]
                links.append(np.column_stack([np.full(len(found), at), found]))
                queue += list(found)
    return np.concatenate(links)


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) between the distinct fingerprints of ``simhash`` that connect all near ones.

    Every two fingerprints that differ in at most ``distance`` bits end up connected, directly
    or through others. Only the fingerprints that share a key are in one task's memory at a time,
    8 bytes each.
    """
    keyed = (prints.select("simhash").distinct()
             .select("simhash", F.explode(variant_keys("simhash", distance)).alias("key"))
             .repartition("key").sortWithinPartitions("key"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is not None:
                values = np.concatenate([values, batch.column(0).to_numpy().view(np.uint64)])
                keys = np.concatenate([keys, batch.column(1).to_numpy()])
            if not len(keys):
                continue
            first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
            until = len(keys) if batch is None else first[-1]  # the last key may go on in the next batch
            first = first[first < until]
            sizes = np.diff(first, append=until)
            pair = first[sizes == 2]
            pair = pair[np.bitwise_count(values[pair] ^ values[pair + 1]) <= distance]
            links = [np.column_stack([values[pair], values[pair + 1]])]
            for at, size in zip(first[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                links.append(spanning_links(values[at:at + size], distance))
            keys, values = keys[until:], values[until:]
            found = np.concatenate(links).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return keyed.mapInArrow(link, "a long, b long")


def with_groups(docs: DataFrame, keep: list[str], shingle_words: int = 4, distance: int = 4, many: int = 1000) -> DataFrame:
    """The columns ``keep`` (doc_id among them) of every row with its simhash, ``root`` and component_id.

    The root is the smallest fingerprint of the component, which has one even if no row has an id.
    Fingerprints of over ``many`` rows are joined apart from the others, so that their rows stay spread.
    """
    prints = settled(with_fingerprints(docs, shingle_words, keep))
    least = settled(prints.groupBy("simhash").agg(F.min("doc_id").alias("least"), F.count("*").alias("rows")))
    groups = linked_groups(near_links(prints, distance))
    linked = with_least(least.join(groups.withColumnRenamed("member", "simhash"), "simhash"), "root", "least", "reached")
    named = settled(least.join(linked.select("simhash", "root", "reached"), "simhash", "left").select(
        "simhash", F.coalesce("root", "simhash").alias("root"), F.coalesce("reached", "least").alias("component_id"), "rows"))
    common = small_side(settled(named.where(F.col("rows") > many)))
    rare = prints.join(common, "simhash", "left_anti").join(named.where(F.col("rows") <= many), "simhash")
    return prints.join(common, "simhash").unionByName(rare).drop("rows")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) for every document.

    Documents are linked when their fingerprints differ in at most ``distance`` bits; the
    component is named by the smallest doc_id that such links reach. Texts without words share
    the fingerprint zero. Repeated rows give repeated results; rows without a doc_id take part
    but never name a component.
    """
    return with_groups(docs, ["doc_id"], shingle_words, distance).select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each component of near duplicates: the smallest doc_id, rows without one last.

    Rows are known by id and text. Only where the chosen row is repeated are its copies brought
    together, merged before they are sent; where they differ in other columns, a checksum chooses.
    All columns are returned as they are, whatever their names and types.
    """
    check = F.xxhash64("text")
    keys = settled(with_groups(docs.select("doc_id", "text", check.alias("check")), ["doc_id", "check"])
                   .groupBy("root", "doc_id", "check").agg(F.count("*").alias("n")))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "check")
    several = settled(keys.groupBy("root").agg(F.min(order).alias("best"), F.sum("n").alias("rows")).where("rows > 1").select("root", "best"))
    chosen = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("check") == F.col("best.check"))
    touched = settled(keys.join(small_side(several), "root").withColumn("chosen", chosen).where("not chosen or n > 1")
                      .select(F.col("doc_id").alias("of"), F.col("check").alias("of_check"), "chosen"))
    rows = docs.select(F.struct("*").alias("doc")).withColumns({"id": F.col("doc.doc_id"), "check": F.xxhash64("doc.text")})
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("check") == F.col("of_check"))
    repeated = settled(touched.where("chosen"))
    merged = (rows.join(small_side(repeated), same, "left_semi").groupBy("id", "check")
              .agg(F.min_by("doc", F.xxhash64(F.to_json("doc"))).alias("doc")))
    return rows.join(small_side(touched), same, "left_anti").select("doc.*").unionByName(merged.select("doc.*"))
