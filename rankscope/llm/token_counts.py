"""Token counts of a lower-casing byte-pair vocabulary, merged in NumPy.

The vocabulary file is a ``tokenizers`` JSON of the kind that marks word ends: special strings
are cut out first, the rest is NFC-normalised and lower-cased, split into pre-tokens by the
file's pattern, and every pre-token's bytes are merged by rank.

All pre-tokens of a batch lie in one flat array of symbols. Each round merges, in every
pre-token at once, its lowest-ranked adjacent pair; a pre-token without a known pair is done and
its surviving symbols are its tokens.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.llm.texts import measure_texts

NO_PAIR = np.int32(2**31 - 1)
CACHED_WORDS = 400_000


def byte_letters() -> dict[str, int]:
    """The printable letters that byte-level vocabularies write for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    rest = [b for b in range(256) if b not in set(plain)]
    return letters | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeTable:
    """Ranks and results of all merges, looked up by pairs of symbol ids.

    Ids 0 to 255 are bytes inside a word, 256 to 511 bytes that end it, higher ones merges in
    rank order.
    """

    def __init__(self, merges: list[tuple[str, str]], word_end: str):
        letters = byte_letters()
        ids = letters | {c + word_end: b + 256 for c, b in letters.items()}
        left, right, made = [], [], []
        for rank, (a, b) in enumerate(merges):
            left.append(ids[a])
            right.append(ids[b])
            made.append(ids.setdefault(a + b, 512 + rank))
        self.width = 512 + len(merges)
        keys = np.array(left, np.int64) * self.width + np.array(right, np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), np.array(made, np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def count(self, text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Number of tokens of each non-empty word; ``text`` holds their bytes end to end."""
        if not len(sizes):
            return sizes
        symbols = text.astype(np.int32)
        starts = np.cumsum(sizes) - sizes
        symbols[starts + sizes - 1] += 256
        tokens, word = np.ones(len(sizes), np.int64), np.arange(len(sizes))
        ranks = np.full(len(symbols), NO_PAIR, np.int32)
        ranks[:-1] = self.rank(symbols[:-1], symbols[1:])
        ranks[starts + sizes - 1] = NO_PAIR
        while len(word):
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NO_PAIR
            tokens[word[done]] = sizes[done]
            if done.any():
                stay = np.repeat(~done, sizes)
                symbols, ranks = symbols[stay], ranks[stay]
                word, sizes, lowest = word[~done], sizes[~done], lowest[~done]
                starts = np.cumsum(sizes) - sizes
                if not len(word):
                    break
            merge = ranks == np.repeat(lowest, sizes)
            at = np.flatnonzero(merge)
            # Of overlapping equal pairs (aaa) every second one merges, from the left.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            symbols[at] = self.made[ranks[at]]
            gone = np.zeros(len(symbols), bool)
            gone[at + 1] = True
            sizes = sizes - np.add.reduceat(gone, starts)
            kept = np.flatnonzero(~gone)
            new = np.searchsorted(kept, at)
            symbols, ranks = symbols[kept], ranks[kept]
            starts = np.cumsum(sizes) - sizes
            ends = np.zeros(len(symbols), bool)
            ends[starts + sizes - 1] = True
            touched = np.zeros(len(symbols), bool)
            touched[new] = touched[new[new > 0] - 1] = True
            ranks[touched] = NO_PAIR
            inner = np.flatnonzero(touched & ~ends)
            ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        return tokens


class Vocabulary:
    """What a vocabulary file says about splitting and merging text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.table = MergeTable(merges, model["end_of_word_suffix"] or "")
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                          if p["type"] == "Split")


def counter(vocabulary: Vocabulary):
    """``measure(data, starts)`` for ``measure_texts``: bytes and tokens of every text.

    No pre-token holds white space, so texts are cut at ASCII white space first and each distinct
    chunk is counted once; the cache only saves work and is emptied when it is full.
    """
    special = regex.compile("|".join(map(regex.escape, vocabulary.specials)) or r"(?!)")
    pattern = regex.compile(rf"{vocabulary.split}|\n")
    known: dict[bytes, int] = {}

    def learn(chunks: list[bytes]) -> None:
        """Split the chunks, one a line, into pre-tokens divided by NUL, and count by line."""
        lines = b"\n".join([*chunks, b""]).decode("utf-8", "replace")
        plain = unicodedata.normalize("NFC", lines).replace("Σ", "σ").lower()
        found = np.frombuffer("\0".join([*pattern.findall(plain), ""]).encode(), np.uint8)
        ends = np.flatnonzero(found == 0)
        sizes = np.diff(ends, prepend=-1) - 1
        is_end = found[ends - sizes] == ord("\n")
        word = np.repeat(~is_end, sizes + 1)
        word[ends] = False
        tokens = np.zeros(len(ends), np.int64)
        tokens[~is_end] = vocabulary.table.count(found[word], sizes[~is_end])
        known.update(zip(chunks, np.diff(np.cumsum(tokens)[is_end], prepend=0).tolist()))

    def learn_special(chunk: bytes) -> None:
        """A chunk that may hold special strings, which are found before anything is lower-cased."""
        text = chunk.replace(b"\0", b"\x01").decode("utf-8", "replace")
        parts = [p.encode() for p in special.split(text) if p]
        if new := [p for p in dict.fromkeys(parts) if p not in known]:
            learn(new)
        known[chunk] = len(special.findall(text)) + sum(map(known.__getitem__, parts))

    def measure(data: np.ndarray, starts: np.ndarray):
        raw = data.tobytes()
        texts = [raw[a:b].split() for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
        if len(known) > CACHED_WORDS:
            known.clear()
        if new := set().union(*texts).difference(known):
            odd = [c for c in new if b"<|" in c or b"\0" in c]
            if plain := list(new.difference(odd)):
                learn(plain)
            for chunk in odd:
                learn_special(chunk)
        counts = [sum(map(known.__getitem__, words)) for words in texts]
        return np.diff(starts), np.array(counts, np.int64)

    return measure


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 2048,
                 keep: list[str] | None = None) -> DataFrame:
    """Add n_bytes, n_tokens and over_limit (more than ``limit`` tokens) to every document.

    Special strings inside a text count as one token each; nothing is added around texts and
    nothing is cut off. Null and empty texts have no tokens. The vocabulary file is read where
    this is called; tasks get its merge table, whose size is that of the file.
    """
    vocabulary = Vocabulary(vocabulary_file)
    counted = measure_texts(docs, lambda: counter(vocabulary), "n_bytes long, n_tokens long", keep)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
