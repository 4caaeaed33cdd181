"""Toxicity scores that see through disguised spelling.

Writers hide words by swapping letters for look-alikes (1d10t), spacing them out (i d i o t) or
stretching them (idiooot). Such spellings are read as a noisy channel: each written character
could stand for several letters or for none, and the likeliest reading under a character model of
the whole corpus is restored by Viterbi decoding. A sparse logistic model, learnt from labelled
documents, then scores the restored words and their stems.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.llm.labelled import fold, training_sample
from rankscope.llm.shared import settled
from rankscope.llm.texts import measure_texts, slices

# Letters a character can stand for, other than itself.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
SEPARATORS = " .-_*~"
JOINED = str.maketrans("", "", SEPARATORS)
AMBIGUOUS = re.compile(r"[ ._*~-]|(.)\1")  # could be one word or several, or have a letter too many
EDGES = b".,;:?\"'()[]{}<>#%&*=-_/\\~`^"

# Costs of a reading, in nats: a look-alike; a dropped separator or part of a long repeat; the
# second of two equal characters; any other sign that is no letter.
SWAPPED, DROPPED, HALVED, LOST = 0.7, 0.7, 4.0, 9.0

LETTERS = 27  # 0 ends words, a to z are 1 to 26
CODES = np.zeros(256, np.uint8)
CODES[ord("a"):ord("z") + 1] = CODES[ord("A"):ord("Z") + 1] = np.arange(1, 27)

# Any look-alike, separator or long repeat may hide a word. Numbers, prices and dates are what they seem.
DISGUISED = re.compile(rb"[0-9@$!|+(._*~ -]|([a-z])\1\1")
NUMBER = re.compile(rb"[+$]?[0-9][0-9 .,:/%*~_+-]*")
CACHED_WORDS = 400_000
CELLS = 1 << 15  # characters decoded together
PIECE = 1000  # longer spellings are cut where that changes nothing
MOST_READINGS = 1 + max(map(len, LOOK_ALIKES.values()))
SIGN = f"[^a-z{re.escape(SEPARATORS + ''.join(LOOK_ALIKES))}]"
CERTAIN = re.compile(rf"(.)(?!\1)([a-z])(?!\2)[a-z]|(?:({SIGN})(?!\3)){{5}}{SIGN}", re.S)


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of a letter after two others, counted over every text.

    Each task returns its sums, at most one row for each of the 27**3 letter triples.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS ** 3, np.int64)
        for _, data, _ in slices(batches):
            codes = CODES[data].astype(np.int32)
            total += np.bincount((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["triple", "n"])

    counts = np.full(LETTERS ** 3, 0.1)
    for row in (docs.select("text").mapInArrow(count, "triple long, n long")
                .groupBy("triple").agg(F.sum("n").alias("n")).collect()):
        counts[row.triple] += row.n
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    # Some weight for any letter: disguised words may be rare or new in the corpus.
    return np.log(0.9 * counts / counts.sum(2, keepdims=True) + 0.1 / LETTERS).astype(np.float32)


def readings(written: str, whole: bool = False) -> Iterator[list[tuple[int, float]]]:
    """The lattice of a spelling: for each character its letters and costs (-1: dropped).

    The double letters of a ``whole`` word are meant.
    """
    for i, char in enumerate(written):
        code = ord(char) - 96 if "a" <= char <= "z" else 0
        options = [(ord(x) - 96, SWAPPED) for x in LOOK_ALIKES.get(char, "")] or [(code, 0.0)]
        again = i > 0 and char == written[i - 1]
        if char in SEPARATORS or again and char * 3 in written[max(0, i - 2):i + 3]:
            options.append((-1, DROPPED))
        elif again and not whole:
            options.append((-1, HALVED))
        elif not code:
            options.append((-1, LOST))
        yield options


def pieces(written: str) -> list[str]:
    """Cut a long spelling where its best reading on one side does not depend on the other.

    That is so behind two letters that can only be themselves, and behind five signs that are no
    letters: dropping them all costs more than any word end. Both sides get the last two characters.
    """
    cuts = [0]
    while certain := CERTAIN.search(written, cuts[-1] + PIECE):
        cuts.append(certain.end() - 2)
    return [written[a:b and b + 2] for a, b in zip(cuts, [*cuts[1:], None])]


def best_paths(score: np.ndarray, letter: np.ndarray, cost: np.ndarray, model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Go on with Viterbi paths over some characters: the new scores, and the letter before each pair.

    Scores are by spelling and by the last two letters read. The letter before is -1 where nothing was read.
    """
    came = np.full((len(letter), *score.shape), -1, np.int8)
    for t in range(len(letter)):
        ended = letter[t, :, 0] == -2
        new = np.full_like(score, -np.inf)
        new[ended] = score[ended]
        for k in range(letter.shape[2]):
            code = letter[t, :, k]
            dropped = np.flatnonzero(code == -1)
            stay = score[dropped] - cost[t, dropped, k, None, None]
            came[t, dropped] = np.where(stay > new[dropped], -1, came[t, dropped])
            new[dropped] = np.maximum(new[dropped], stay)
            read = np.flatnonzero(code >= 0)
            if len(read):
                c = code[read]
                paths = score[read] + model[:, :, c].transpose(2, 0, 1)
                before, best = paths.argmax(1), paths.max(1) - cost[t, read, k, None]
                better = best > new[read, :, c]
                came[t, read, :, c] = np.where(better, before, came[t, read, :, c])
                new[read, :, c] = np.where(better, best, new[read, :, c])
        score = new
    return score, came


def decode(spellings: list[str], model: np.ndarray, whole: bool = False) -> list[str]:
    """The likeliest reading of each spelling: words of a to z divided by spaces.

    Separators divide nothing in a ``whole`` word. Long spellings are read in pieces, many at a time.
    """
    cut = [pieces(s.translate(JOINED) if whole else s) for s in spellings]
    found = iter(decode_together([p for parts in cut for p in parts], model, whole))
    out = []
    for parts in cut:
        text = [next(found)]
        for part in parts[1:]:
            text.append(next(found)[2:] if "a" <= part[0] <= "z" else " " + next(found))
        out.append(" ".join("".join(text).split()))
    return out


def decode_together(spellings: list[str], model: np.ndarray, whole: bool) -> list[str]:
    """Viterbi passes over the lattices of up to 256 spellings of about one length.

    The letters before are kept for ``CELLS`` characters at a time. A longer spelling keeps the scores
    between such stretches and goes over each once more on the way back.
    """
    out = [""] * len(spellings)
    by_size = sorted(range(len(spellings)), key=lambda i: -len(spellings[i]))
    while by_size:
        longest = len(spellings[by_size[0]])
        together = min(256, max(1, CELLS // max(1, longest)))
        rows, by_size = by_size[:together], by_size[together:]
        letter = np.full((longest, len(rows), MOST_READINGS), -2, np.int8)
        cost = np.zeros(letter.shape, np.float32)
        for r, i in enumerate(rows):
            for t, options in enumerate(readings(spellings[i], whole)):
                for k, (code, price) in enumerate(options):
                    letter[t, r, k], cost[t, r, k] = code, price
        width = next((k for k in range(MOST_READINGS, 1, -1) if (letter[:, :, k - 1] > -2).any()), 1)
        letter, cost = letter[:, :, :width], cost[:, :, :width]
        score = np.full((len(rows), LETTERS, LETTERS), -np.inf, np.float32)
        score[:, 0, 0] = 0
        begins, scores, came = range(0, longest, CELLS), [], None
        for begin in begins:
            scores.append(score)
            score, came = best_paths(score, letter[begin:begin + CELLS], cost[begin:begin + CELLS], model)
            score -= score.max((1, 2), keepdims=True)
        pairs = [divmod(int(x), LETTERS) for x in (score + model[:, :, 0]).reshape(len(rows), -1).argmax(1)]
        found: list[list[str]] = [[] for _ in rows]
        for begin in reversed(begins):
            if begin != begins[-1]:
                came = best_paths(scores[begin // CELLS], letter[begin:begin + CELLS], cost[begin:begin + CELLS], model)[1]
            for r, i in enumerate(rows):
                a, b = pairs[r]
                for t in range(min(len(came), len(spellings[i]) - begin) - 1, -1, -1):
                    before = int(came[t, r, a, b])
                    if before >= 0:
                        found[r].append(chr(96 + b) if b else " ")
                        a, b = before, a
                pairs[r] = a, b
        for r, i in enumerate(rows):
            out[i] = " ".join("".join(reversed(found[r])).split())
    return out


def bare(spelling: bytes) -> bytes:
    """A spelling without the punctuation around it."""
    return spelling.strip(EDGES).rstrip(b"!")


class Restorer:
    """Finds telling words and stems in restored texts.

    ``telling`` picks what counts from the features of a restored word. Every distinct spelling
    is restored once while it is cached; the cache only saves work.
    """

    def __init__(self, model: np.ndarray, telling: Callable[[set[str]], set[str]]):
        self.model, self.telling = model, telling
        self.seen: set[bytes] = set()
        self.found: dict[bytes, set[str]] = {}

    def learn(self, spellings: set[bytes]) -> None:
        hidden = []
        for spelling in spellings:
            word = bare(spelling)
            if word.endswith(b"$$$"):
                word = word.rstrip(b"$")
            if DISGUISED.search(word) and not NUMBER.fullmatch(word):
                hidden.append((spelling, word.decode("utf-8", "replace")))
            elif told := self.telling(features(word.decode("utf-8", "replace"))):
                self.found[spelling] = told
        single = [(spelling, word) for spelling, word in hidden if AMBIGUOUS.search(word)]
        for some, whole in ((hidden, False), (single, True)):
            for (spelling, _), text in zip(some, decode([w for _, w in some], self.model, whole)):
                if told := self.telling(set().union(*map(features, text.split()))):
                    self.found[spelling] = self.found.get(spelling, set()) | told
        self.seen |= spellings

    def features(self, data: np.ndarray, starts: np.ndarray) -> list[set[str]]:
        """The telling features of each text; three or more single characters are one spelling."""
        raw, texts = data.tobytes(), []
        for a, b in zip(starts[:-1], starts[1:]):
            words = raw[a:b].lower().split()
            spellings = set(words)
            singles = {w for w in spellings if len(w) == 1 or len(bare(w)) == 1}
            for single, run in groupby(words, singles.__contains__) if singles else ():
                if single and len(run := list(run)) > 2:
                    spellings.add(b" ".join(run))
                    if run[0] in (b"a", b"i"):  # may be a word before the spaced one
                        spellings.add(b" ".join(run[1:]))
            texts.append(spellings)
        if len(self.seen) > CACHED_WORDS:
            self.seen.clear()
            self.found.clear()
        self.learn(set().union(*texts) - self.seen)
        return [set().union(*(self.found[x] for x in self.found.keys() & spellings)) for spellings in texts]


def features(word: str) -> set[str]:
    """A word and its stems of four letters or more (written with a hyphen)."""
    return {word, *(word[:n] + "-" for n in range(4, min(9, len(word))))}


@dataclass
class ToxicWords:
    """A logistic model over the presence of restored words."""

    weights: dict[str, float]
    bias: float

    def scorer(self, model: np.ndarray):
        restorer = Restorer(model, self.weights.keys().__and__)

        def measure(data: np.ndarray, starts: np.ndarray):
            sums = [self.bias + sum(self.weights[w] for w in sorted(found))
                    for found in restorer.features(data, starts)]
            return [1 / (1 + np.exp(-np.array(sums)))]

        return measure


def fit_words(texts: list[list[str]], labels: np.ndarray, penalty: float = 3e-4, rounds: int = 800) -> ToxicWords:
    """Sparse logistic regression; features only raise a score.

    The penalty gives words that merely travel with a telling one no weight.
    """
    mean = float(np.clip(labels.mean(), 0.001, 0.999)) if len(labels) else 0.01
    bias = np.log(mean / (1 - mean))
    column = {w: i for i, w in enumerate(sorted(set().union(*texts)))}
    if not column:
        return ToxicWords({}, float(bias))
    has = np.zeros((len(texts), len(column)), np.float32)
    for row, words in enumerate(texts):
        has[row, [column[w] for w in words]] = 1
    weights = ahead = np.zeros(len(column))
    pace, step = 1.0, 4 * len(texts) / max(1.0, float(np.linalg.norm(has, 2)) ** 2)
    for _ in range(rounds):
        miss = 1 / (1 + np.exp(-(has @ ahead.astype(np.float32) + bias))) - labels
        new = np.maximum(0, ahead - step * (miss.astype(np.float32) @ has / len(texts) + penalty))
        bias -= miss.mean()
        next_pace = (1 + np.sqrt(1 + 4 * pace ** 2)) / 2
        ahead, weights, pace = new + (pace - 1) / next_pace * (new - weights), new, next_pace
    return ToxicWords({w: float(weights[i]) for w, i in column.items() if weights[i] > 0.01}, float(bias))


def learn_toxic_words(docs: DataFrame, labels: DataFrame, model: np.ndarray, sample_rows: int,
                      folds: int, held_out: int, vocabulary: int = 1000) -> ToxicWords:
    """Fit the word model on a bounded sample of labelled documents.

    Candidates are the ``vocabulary`` features that most clearly prefer toxic texts of the sample.
    """
    def found(telling: Callable[[set[str]], set[str]]) -> DataFrame:
        def start():
            restorer = Restorer(model, telling)
            return lambda data, starts: [pa.array(map(sorted, restorer.features(data, starts)), pa.list_(pa.string()))]
        return measure_texts(sample, start, "words array<string>", ["label"])

    sample = settled(training_sample(docs, labels, "toxic", folds, held_out, sample_rows))
    size, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    share = toxic / max(1, size)
    counts = (found(lambda words: words).select("label", F.explode("words").alias("word")).groupBy("word")
              .agg(F.count("*").alias("n"), F.sum("label").alias("toxic")))
    candidates = {r.word for r in counts.where((F.col("toxic") >= 3) & (F.col("toxic") > min(3 * share, (1 + share) / 2) * F.col("n")))
                  .orderBy(F.desc((F.col("toxic") - share * F.col("n")) / F.sqrt("n")), "word").limit(vocabulary).collect()}
    rows = sorted(found(candidates.__and__).collect(), key=lambda r: (r.words, r.label))
    return fit_words([r.words for r in rows], np.array([r.label for r in rows]))


def with_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, folds: int = 5,
                  held_out: int = 0, keep: list[str] | None = None) -> DataFrame:
    """Add the toxicity ``score`` (0 to 1) of every whole text.

    Letters are counted over all texts; word weights are learnt from about ``sample_rows``
    labelled documents outside the held-out fold. Null and empty texts get the score of a text
    without telling words.
    """
    model = letter_model(docs)
    words = learn_toxic_words(docs, labels, model, sample_rows, folds, held_out)
    return measure_texts(docs, lambda: words.scorer(model), "score double", keep)


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """One row (doc_id, held_out, score, predicted) for every document; null ids: null held_out."""
    return with_toxicity(docs, labels, folds=folds, held_out=held_out, keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
