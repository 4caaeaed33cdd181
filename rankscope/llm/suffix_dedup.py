"""Remove long byte strings that occur more than once in a corpus, by sorting suffixes.

Equal strings of ``size`` bytes contain the same least-hashed gram at the same offset, so it is
enough to sort the suffixes that begin at such anchors, and of these only those whose gram occurs
again somewhere. Every task sorts its suffixes into runs, front-coded: each entry stores how many
bytes it shares with the one before and the rest. Runs are exchanged by key range and merged by a
loser tree that remembers shared prefixes and compares only what lies behind them. Suffixes that
agree on the whole gram come out side by side; within such a group the strings around the anchor
are matched exactly.

A line that very many documents share would make one huge group of different surroundings. The
strings across such a common anchor are cut into slices by how far they begin before it. All
strings of a slice contain the same stretch around the anchor, so slices are sent by that stretch
and the group spreads over all tasks.

The number of key ranges is bounded. In a large corpus each range is cut further by a hash of the
gram, and a task merges one such bin after the other, so its memory does not grow with the corpus.
"""

from __future__ import annotations

import pickle
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.llm.repetition import Hashes
from rankscope.llm.shared import settled, small_side
from rankscope.llm.texts import slices

GRAM = 40
RUN_ENTRIES = 100_000
MOST_RANGES = 4096
GROUP_BYTES = 4 << 20
COMMON = 10_000  # occurrences from which the strings across an anchor are cut into slices
SLICES = 4


def anchors(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``size`` bytes inside rows: (anchor, first, last, gram hash).

    The strings that begin from ``first`` to ``last`` have this anchor, the leftmost gram with
    the least hash (by 32 bits) in them.
    """
    ends = np.repeat(starts[1:], np.diff(starts))
    begins = np.flatnonzero(np.arange(len(data)) + size <= ends)
    if not len(begins):
        return begins, begins, begins, np.zeros(0, np.int64)
    places = np.arange(len(data) - GRAM + 1)
    grams = Hashes(data).of(places, places + GRAM)
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    width = size - GRAM + 1
    blocks = np.append(ranked, np.full(-len(ranked) % width, 2**64 - 1, np.uint64)).reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    at = (np.minimum(onward[begins], upto[begins + width - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(at, prepend=-1))
    return at[new], begins[new], begins[np.append(new[1:], len(at)) - 1], grams[at[new]].view(np.int64)


def shared_bytes(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of a and b, which agree on ``known`` bytes."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (differ.bit_length() + 7) // 8


def front_coded(entries: list[tuple]) -> bytes:
    """A sorted run of (suffix, before, copies, origin) with suffixes cut to what is new in them."""
    coded, last = [], b""
    for suffix, *rest in entries:
        shared = shared_bytes(last, suffix, 0)
        coded.append((shared, suffix[shared:], *rest))
        last = suffix
    return pickle.dumps(coded)


def decoded(run: bytes) -> Iterator[tuple]:
    """Entries (shared, suffix, rest) of a run; ``shared`` counts bytes equal to the last suffix."""
    last = b""
    for shared, tail, *rest in pickle.loads(run):
        last = last[:shared] + tail
        yield shared, last, rest


def merged(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree into one sorted stream of (shared, suffix, rest).

    ``shared[r]`` says how far run r's next suffix agrees with the last one sent out. The longer
    of two such prefixes is the smaller suffix; equal ones are compared from there on only.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[tuple | None] = [next(r, None) for r in runs] + [None] * (leaves - len(runs))
    shared = [0] * leaves

    def loses(a: int, b: int) -> bool:
        """Whether run a's suffix comes after run b's; notes how far the later one agrees."""
        if heads[a] is None or heads[b] is None:
            return heads[a] is None
        if shared[a] != shared[b]:
            return shared[a] < shared[b]
        x, y = heads[a][1], heads[b][1]
        same = shared_bytes(x, y, shared[a])
        later = x[same:same + 1] > y[same:same + 1]
        shared[a if later else b] = same
        return later

    losers, winners = [0] * leaves, list(range(leaves))
    level = leaves
    while level > 1:
        level //= 2
        for i in range(level):
            a, b = winners[2 * i], winners[2 * i + 1]
            winners[i], losers[level + i] = (b, a) if loses(a, b) else (a, b)
    top = winners[0]
    while heads[top] is not None:
        yield shared[top], heads[top][1], heads[top][2]
        heads[top] = next(runs[top], None)
        shared[top] = heads[top][0] if heads[top] else 0
        node = (top + leaves) // 2
        while node:
            if loses(top, losers[node]):
                top, losers[node] = losers[node], top
            node //= 2


def repeated_stretches(entries: list[tuple], size: int) -> Iterator[tuple]:
    """Stretches (id, check, begin, end) of repeated strings around the anchors of whole groups.

    Entries are (suffix, before, copies, origin). Each string of ``size`` bytes across an anchor
    is counted, once for every copy; those with two or more are repeated.
    """
    sizes = np.array([len(before) + len(suffix) for suffix, before, *_ in entries])
    data = np.frombuffer(b"".join(x for suffix, before, *_ in entries for x in (before, suffix)), np.uint8)
    counts = sizes - size + 1
    first = np.cumsum(counts) - counts
    inside = np.arange(counts.sum()) - np.repeat(first, counts)
    begins = np.repeat(np.cumsum(sizes) - sizes, counts) + inside
    _, which, found = np.unique(Hashes(data).of(begins, begins + size), return_inverse=True, return_counts=True)
    copies = np.repeat([c for _, _, c, _ in entries], counts)
    again = (found[which] > 1) | (copies > 1)
    edges = np.flatnonzero(np.diff(again, prepend=False) | (inside == 0))
    stops = np.append(edges[1:], len(again))
    owner = np.searchsorted(first, edges, "right") - 1
    for edge, stop, entry in zip(edges[again[edges]].tolist(), stops[again[edges]].tolist(), owner[again[edges]].tolist()):
        _, before, _, origin = entries[entry]
        if origin:
            key, check, at = origin
            begin = at - len(before) + int(inside[edge])
            yield key, check, begin, begin + stop - edge - 1 + size


def slices_across(at: int, first: int, last: int, size: int) -> Iterator[tuple[int, int, int, int]]:
    """Cut the strings that begin from ``first`` to ``last`` by their distance before ``at``.

    Yields (first, last, core begin, core end) of each slice. The cut depends on the distance
    only, so equal strings fall into the same slice; all strings of a slice contain its core.
    """
    width = -(-(size - GRAM + 1) // SLICES)
    for near in range(0, size - GRAM + 1, width):
        far = min(near + width - 1, size - GRAM)
        low, high = max(first, at - far), min(last, at - near)
        if low <= high:
            yield low, high, at - near, at - far + size


def sorted_runs(batches: Iterator[pa.RecordBatch], size: int, splits: list[int], parts: int,
                bins: int) -> Iterator[pa.RecordBatch]:
    """Runs of the suffixes at the anchors named by ``places``, cut by key range and bin.

    Slices across anchors that ``common`` marks go to the part and bin that their core's hash names.
    Suffixes with equal surroundings in one run repeat for sure: their stretches are returned at
    once, and one of them goes on for all.
    """
    found: dict[tuple[int, int, bytes, bytes], list[tuple]] = {}

    def flush() -> pa.RecordBatch:
        entries, sure = [], []
        for (part, place, suffix, before), origins in sorted(found.items(), key=lambda e: e[0]):
            if len(origins) > 1:
                sure += [(key, check, at - len(before), at + len(suffix)) for key, check, at in origins]
            entries.append(((part, place), suffix, before, len(origins), origins[0] if len(origins) == 1 else None))
        found.clear()
        rows = [(*where, front_coded([e[1:] for e in run]), None, None, None, None)
                for where, run in groupby(entries, lambda e: e[0])]
        rows += [(i % parts, 0, None, *stretch) for i, stretch in enumerate(sure)]
        kinds = [pa.int32(), pa.int32(), pa.binary(), *[pa.int64()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 7, kinds)],
                                          ["part", "bin", "run", "id", "check", "begin", "end"])

    for rows, data, starts in slices(batches):
        at, first, last, _ = anchors(data, starts, size)
        wanted = rows.column(3)
        sizes = np.array([len(p) for p in wanted], np.int64)
        places = np.repeat(starts[:-1], sizes) + wanted.flatten().to_numpy()
        chosen = np.isin(at, places)
        at, first, last = at[chosen], first[chosen], last[chosen]
        common = np.isin(at, places[rows.column(4).flatten().to_numpy(zero_copy_only=False)])
        row = np.searchsorted(starts, at, "right") - 1
        keys, checks, raw = rows.column(0).to_pylist(), rows.column(1).to_pylist(), data.tobytes()
        for a, b, c, r, place, often in zip(at.tolist(), first.tolist(), last.tolist(), row.tolist(),
                                            (at - starts[row]).tolist(), common.tolist()):
            origin = keys[r], checks[r], place
            if often:
                for low, high, begin, end in slices_across(a, b, c, size):
                    place, part = divmod(xxhash.xxh64_intdigest(raw[begin:end]), parts)
                    found.setdefault((part, place % bins, raw[a:high + size], raw[low:a]), []).append(origin)
            else:
                part = bisect_right(splits, int.from_bytes(raw[a:a + 7]))
                place = xxhash.xxh64_intdigest(raw[a:a + GRAM]) % bins if bins > 1 else 0
                found.setdefault((part, place, raw[a:c + size], raw[b:a]), []).append(origin)
        if len(found) > RUN_ENTRIES:
            yield flush()
    yield flush()


def merge_runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one key range, bin by bin, and return the repeated stretches of its suffixes."""
    def out(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*found)) or [[]] * 4],
                                          ["id", "check", "begin", "end"])

    def merge(runs: list[bytes]) -> Iterator[pa.RecordBatch]:
        entries, held = [], 0
        for shared, suffix, rest in merged([decoded(run) for run in runs]):
            if shared < GRAM and held > GROUP_BYTES:
                yield out(list(repeated_stretches(entries, size)))
                entries, held = [], 0
            entries.append((suffix, *rest))
            held += len(suffix) + len(rest[0])
        if entries:
            yield out(list(repeated_stretches(entries, size)))

    runs, current = [], 0
    for batch in batches:
        yield batch.filter(batch.column(1).is_null()).select(["id", "check", "begin", "end"])
        for place, run in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if place != current:
                yield from merge(runs)
                runs, current = [], place
            if run is not None:
                runs.append(run)
    yield from merge(runs)


def repeated_anchors(found: DataFrame, common: int) -> DataFrame:
    """Anchors (id, check, gram, head, pos) whose gram occurs again, with a flag ``common``.

    Grams with over a thousandth of all anchors are fewer than a thousand, so these are broadcast;
    their anchors then take a random key in the join with all others.
    """
    again = settled(found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1"))
    total = again.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(again.where(F.col("n") * 1000 > total).withColumnRenamed("n", "hot"))
    again = small_side(again.withColumnRenamed("gram", "key"))
    key = F.when(F.col("hot").isNull(), F.col("gram")).otherwise(F.xxhash64("id", "check", "pos"))
    n = F.coalesce("hot", "n")
    return (found.join(hot, "gram", "left").withColumn("key", key).join(again, "key", "left")
            .where(n.isNotNull()).select("id", "check", "head", "pos", (n > common).alias("common")))


def repeated_strings(docs: DataFrame, size: int, common: int = COMMON, most_ranges: int = MOST_RANGES,
                     bin_entries: int = RUN_ENTRIES // 2) -> DataFrame:
    """Stretches (id, check, begin, end) that repeated strings cover in documents (id, check, text).

    About ``bin_entries`` suffixes are merged at a time, in at most ``most_ranges`` tasks.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in slices(batches):
            at, _, _, grams = anchors(data, starts, size)
            row = np.searchsorted(starts, at, "right") - 1
            head = np.zeros(len(at), np.int64)
            for k in range(7):
                head = head << 8 | data[at + k]
            yield pa.RecordBatch.from_arrays([*(rows.column(c).take(pa.array(row)) for c in (0, 1)),
                                              *map(pa.array, (grams, head, at - starts[row]))],
                                             ["id", "check", "gram", "head", "pos"])

    found = docs.mapInArrow(find, "id long, check long, gram long, head long, pos long")
    by_doc = settled(repeated_anchors(found, common).groupBy("id", "check").agg(
        F.collect_set(F.struct("pos", "head", "common")).alias("places")))
    total = by_doc.agg(F.sum(F.aggregate("places", F.lit(0).cast("long"), lambda n, p: n + F.when(
        p["common"], SLICES).otherwise(1)))).first()[0] or 0
    parts = max(12, min(most_ranges, total // bin_entries))
    bins = -(-total // (parts * bin_entries)) or 1
    shares = [i / parts for i in range(1, parts)]
    splits = by_doc.select(F.explode("places").alias("p")).where("not p.common").agg(
        F.percentile_approx("p.head", shares, 10 * parts)).first()[0] or []

    places = by_doc.select(F.col("id").alias("of"), F.col("check").alias("of_check"),
                           F.col("places.pos").alias("places"), F.col("places.common").alias("common"))
    runs = (docs.join(places, F.col("id").eqNullSafe(F.col("of")) & (F.col("check") == F.col("of_check")))
            .select("id", "check", "text", "places", "common")
            .mapInArrow(lambda b: sorted_runs(b, size, splits, parts, bins),
                        "part int, bin int, run binary, id long, check long, begin long, end long")
            .repartition(parts, "part").drop("part"))
    return (runs.sortWithinPartitions("bin") if bins > 1 else runs).mapInArrow(
        lambda b: merge_runs(b, size), "id long, check long, begin long, end long")


def cut(raw: bytes, stretches: list[dict]) -> tuple[bytes, int]:
    """The bytes outside all stretches, and how many separate runs were removed."""
    kept, at, removed = [], 0, 0
    for begin, end in sorted((s["begin"], s["end"]) for s in stretches):
        if begin > at or not removed:
            kept.append(raw[at:begin])
            removed += 1
        at = max(at, end)
    return b"".join([*kept, raw[at:]]), removed


def without_repeated_strings(docs: DataFrame, size: int = 200, common: int = COMMON) -> DataFrame:
    """One row (doc_id, n_bytes, kept, n_spans) for every document (doc_id, text).

    ``kept`` has the text's UTF-8 bytes but those inside any string of ``size`` bytes that begins
    at another place too, in this or another document; ``n_spans`` counts the removed runs. It
    may cut characters in two. Equal rows repeat each other; null texts are empty. ``common`` only
    says from how many occurrences on an anchor's strings are spread over tasks.
    """
    keyed = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("check"), "text")
    stretches = repeated_strings(keyed, size, common).distinct().groupBy("id", "check").agg(
        F.collect_list(F.struct("begin", "end")).alias("stretches")).withColumnsRenamed({"id": "of", "check": "of_check"})
    joined = keyed.join(stretches, F.col("id").eqNullSafe(F.col("of")) & (F.col("check") == F.col("of_check")), "left")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in slices(batches):
            raw = data.tobytes()
            kept = [cut(raw[a:b], s or []) for a, b, s in zip(starts[:-1], starts[1:], rows.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.diff(starts)), pa.array([k for k, _ in kept], pa.binary()),
                                              pa.array([n for _, n in kept], pa.int64())], ["doc_id", "n_bytes", "kept", "n_spans"])

    return joined.select("id", "text", "stretches").mapInArrow(
        clean, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, kept binary, n_spans long")


def removed_bytes(docs: DataFrame, size: int = 200, common: int = COMMON) -> DataFrame:
    """One row for every document: bytes, removed bytes and runs, and a digest of what is left."""
    return without_repeated_strings(docs, size, common).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
