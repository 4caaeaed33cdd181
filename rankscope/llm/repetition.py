"""Rule-based text quality with repeated passages found by suffix arrays.

Every text is a sequence of words. Its suffix array brings suffixes that begin alike next to each
other; the common prefix of neighbours is the longest passage that starts at a place and occurs
elsewhere in the text. The union of such passages and the longest one decide over a text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.llm.texts import measure_texts

IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
BYTE_KEYS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_passage_words long, longest_passage long")


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Hashes:
    """64-bit hashes of any stretches of a byte buffer, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64),
                                    np.cumsum(BYTE_KEYS[data] * powers(BASE, len(data)), dtype=np.uint64)])
        self.back = powers(pow(BASE, -1, 2**64), len(data) + 1)

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return ((self.sums[ends] - self.sums[begins]) * self.back[begins]
                + (ends - begins).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def by_row(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many flags are set in each row's stretch."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return np.diff(total[starts])


def suffix_levels(words: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Sort all suffixes by prefix doubling; level k ranks them by their first 2**k words.

    ``ends`` says where each word's text ends; equal words of different texts must differ. Equal
    ranks mean equal prefixes; only suffixes not yet told apart are sorted again.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    heads = np.diff(words[order], prepend=words[order[:1]] - 1) != 0
    rank = np.empty(n, np.int64)
    rank[order] = np.flatnonzero(heads)[np.cumsum(heads) - 1]
    levels, step = [rank], 1
    sizes = np.bincount(rank, minlength=n)
    active = np.flatnonzero(sizes[rank] > 1)
    while len(active):
        ahead = active + step
        ahead = np.where(ahead < ends[active], rank[np.minimum(ahead, n - 1)] + 1, 0)
        key = rank[active] * (n + 1) + ahead
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        old = rank[active]
        place = np.arange(len(active))
        new_heads = np.diff(key, prepend=key[0] - 1) != 0
        old_heads = np.diff(old, prepend=old[0] - 1) != 0
        groups = np.cumsum(new_heads) - 1
        rank = rank.copy()
        rank[active] = old + place[new_heads][groups] - place[old_heads][np.cumsum(old_heads) - 1]
        levels.append(rank)
        active = active[np.bincount(groups)[groups] > 1]
        step *= 2
    return levels


def repeated_prefixes(levels: list[np.ndarray], ends: np.ndarray, least: int) -> np.ndarray:
    """For every word, the length of the longest passage that starts there and occurs elsewhere.

    0 where it is shorter than ``least`` words.
    """
    n, found = len(ends), np.zeros(len(ends), np.int64)
    if len(levels) <= (first := least.bit_length() - 1):
        return found
    order = np.empty(n, np.int64)
    order[levels[-1]] = np.arange(n)
    near = np.flatnonzero(levels[first][order[:-1]] == levels[first][order[1:]])
    a, b = order[near], order[near + 1]
    common = np.zeros(len(near), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        same = (x < ends[a]) & (y < ends[b])
        same[same] = levels[k][x[same]] == levels[k][y[same]]
        common += same << k
    common[common < least] = 0
    np.maximum.at(found, a, common)
    np.maximum.at(found, b, common)
    return found


def covered(begins: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in at least one of the stretches."""
    edges = np.bincount(begins, minlength=n + 1) - np.bincount(begins + lengths, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def measure(data: np.ndarray, starts: np.ndarray, least: int) -> list[np.ndarray]:
    """The columns of FIELDS for every text of a byte buffer."""
    rows = len(starts) - 1
    space = IS_SPACE[data]
    ink = ~space
    brk = np.zeros(len(data) + 1, bool)
    brk[starts] = True
    before = np.concatenate([[True], space])
    word_begins = np.flatnonzero(ink & (before[:-1] | brk[:-1]))
    word_ends = np.flatnonzero(ink & (np.concatenate([space[1:], [True]]) | brk[1:])) + 1
    hashes = Hashes(data)
    text_keys = np.random.default_rng(11).integers(1, 2**63, rows, dtype=np.uint64)

    row = np.searchsorted(starts, word_begins, "right") - 1
    n_words = np.bincount(row, minlength=rows)
    ends = np.cumsum(n_words)[row]
    n = len(word_begins)

    line_begins = np.union1d(starts[:-1], np.flatnonzero(data == ord("\n")) + 1).astype(np.int64)
    line_begins = line_begins[line_begins < len(data)]
    line_ends = np.append(line_begins[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == ord("\n"))
    has_word = np.diff(np.concatenate([[0], np.cumsum(ink)])[np.column_stack([line_begins, line_ends])])[:, 0] > 0
    line_begins, line_ends = line_begins[has_word], line_ends[has_word]
    line_row = np.searchsorted(starts, line_begins, "right") - 1
    _, first_lines = np.unique(hashes.of(line_begins, line_ends) ^ text_keys[line_row], return_index=True)
    dup_lines = np.bincount(line_row, minlength=rows) - np.bincount(line_row[first_lines], minlength=rows)

    stats = [n_words, by_row(ink & ((data & 0xC0) != 0x80), starts), by_row(IS_SYMBOL[data], starts), dup_lines]
    if not n:
        return [*stats, *[np.zeros(rows, np.int64)] * 3]
    words = hashes.of(word_begins, word_ends) * np.uint64(BASE) ^ text_keys[row]
    at = np.flatnonzero(np.arange(n) + 3 <= ends)
    threes = words[at] * np.uint64(3) + words[np.minimum(at + 1, n - 1)] * np.uint64(0xC2B2AE3D27D4EB4F) \
        + words[np.minimum(at + 2, n - 1)] * np.uint64(0x165667B19E3779F9)
    order = np.argsort(threes)
    same = np.diff(threes[order]) == 0
    again = at[order[np.append(same, False) | np.insert(same, 0, False)]] if len(at) else at
    repeated = covered(again, np.full(len(again), 3), n)

    length = repeated_prefixes(suffix_levels(words, ends), ends, least)
    places = np.flatnonzero(length)
    longest = np.zeros(rows, np.int64)
    np.maximum.at(longest, row[places], length[places])
    return [*stats, np.bincount(row[repeated], minlength=rows),
            np.bincount(row[covered(places, length[places], n)], minlength=rows), longest]


def with_quality_rules(docs: DataFrame, passage_words: int = 8, max_passage_percent: int = 30,
                       max_passage: int = 200, keep: list[str] | None = None) -> DataFrame:
    """Add word, symbol, line and repetition counts and the verdict ``kept`` to every document.

    A document fails at once (base_failed) with under 50 words, or when over half of its words
    lie in three-word windows that occur twice or more. Else it is kept unless passages of
    ``passage_words`` words or more that repeat inside it cover over ``max_passage_percent``
    percent of its words or one of them exceeds ``max_passage`` words. Null texts have no words.
    """
    found = measure_texts(docs, lambda: lambda data, starts: measure(data, starts, passage_words), FIELDS, keep)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    repetitive = ((100 * F.col("n_passage_words") > max_passage_percent * F.col("n_words"))
                  | (F.col("longest_passage") > max_passage))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & ~repetitive)
