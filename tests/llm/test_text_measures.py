"""Per-document measures against plain Python versions."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus import documents, texts
from rankscope.llm import quality, repetition, token_counts, toxicity

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs the vocabulary files in TOKENIZER_DIR")
def test_token_counts_equal_the_tokenizers_library(spark):
    rows = texts() + ["it's <|endoftext|>x<|ENDOFTEXT|>", "ΑΣ we'll 123 ½\x1c\x00!?", "aaaa aaaaa", "é　z"]
    found = {r.doc_id: r for r in token_counts.count_tokens(documents(spark, rows), VOCABULARY).collect()}
    expected = Tokenizer.from_file(VOCABULARY).encode_batch([t or "" for t in rows], add_special_tokens=False)
    assert [found[i].n_tokens for i in range(len(rows))] == [len(e.ids) for e in expected]
    assert [found[i].n_bytes for i in range(len(rows))] == [len((t or "").encode()) for t in rows]


def windows(words, size):
    """Positions inside windows of ``size`` words that occur twice or more."""
    counts = Counter(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return {j for i in range(len(words) - size + 1) if counts[tuple(words[i:i + size])] > 1 for j in range(i, i + size)}


def test_quality_rules_equal_a_plain_count(spark):
    rows = [*texts(), "one two three four five six seven eight nine ten " * 2 + "x # $", "q\n\nq\r\nq"]
    found = {r.doc_id: r for r in repetition.with_quality_rules(documents(spark, rows)).collect()}
    for i, text in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.n_passage_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(windows(words, 3)), len(windows(words, 8)))
        assert not r.kept or not r.base_failed
    assert found[71].longest_passage == 1999 and found[73].longest_passage == 10


def test_suffix_levels_sort_suffixes():
    words = np.array([3, 1, 3, 1, 3, 2, 3, 1], np.uint64)
    order = np.argsort(repetition.suffix_levels(words, np.full(8, 8))[-1])
    assert order.tolist() == sorted(range(8), key=lambda i: words[i:].tolist())


def test_disguised_words_are_restored(spark):
    # Made-up disguises of one mildly rude word.
    model = toxicity.letter_model(documents(spark, ["an idiot is idle", "the tidy idol", "radio studio"] * 20))
    spellings = ["idiot", "1d10t", "i d i o t", "i.d.i.o.t", "idiooot", "!d!0t"]
    assert toxicity.decode(spellings, model) == ["idiot"] * len(spellings)


def letter_chances():
    """A made-up character model."""
    chances = np.random.default_rng(1).gamma(0.3, size=(27, 27, 27)) + 1e-3
    return np.log(0.9 * chances / chances.sum(2, keepdims=True) + 0.1 / 27).astype(np.float32)


@pytest.mark.parametrize("whole", [False, True])
def test_decoding_equals_trying_all_readings(whole):
    model, rng = letter_chances(), random.Random(3)

    def worth(path):
        a = b = total = 0
        for letter, cost in path:
            total -= cost
            if letter >= 0:
                total, a, b = total + float(model[a, b, letter]), b, letter
        return total + float(model[a, b, 0])

    spellings = ["".join(rng.choices("aab01|!. -éx", k=rng.randint(0, 7))) for _ in range(200)]
    for spelling, found in zip(spellings, toxicity.decode(spellings, model, whole)):
        lattice = toxicity.readings(spelling.translate(toxicity.JOINED) if whole else spelling, whole)
        best = max(itertools.product(*lattice), key=worth)
        assert found == " ".join("".join(chr(96 + x) if x else " " for x, _ in best if x >= 0).split())


@pytest.mark.parametrize("whole", [False, True])
@pytest.mark.parametrize("signs", ["abcdefg01|!. -éxü", "语言模型数据1aé"])
def test_long_spellings_are_read_piece_by_piece(monkeypatch, signs, whole):
    model, rng = letter_chances(), random.Random(4)
    spellings = ["".join(rng.choices(signs, k=rng.randint(50, 300))) for _ in range(50)]
    expected = toxicity.decode(spellings, model, whole)
    monkeypatch.setattr(toxicity, "CELLS", 32)
    assert toxicity.decode(spellings, model, whole) == expected
    monkeypatch.setattr(toxicity, "PIECE", 10)
    assert sum(len(toxicity.pieces(s)) for s in spellings) > 2 * len(spellings)
    assert toxicity.decode(spellings, model, whole) == expected


def test_disguised_texts_score_as_toxic(spark):
    # Made-up texts: mildly rude words, plain where labelled and disguised elsewhere.
    rude = ["idiot", "moron", "ass", "poop"]
    plain = [f"{t} {rude[i // 4 % 4] if i % 4 == 1 else ''}" for i, t in enumerate((texts(4, 400) * 2)[:400])]
    hidden = ["You i d i o t.", "ta (i d i o t) re", "a s s", "p o o p", "m-0-r-0-n", "mo.ron", "i-diot", "@$$", "a m o r o n!"]
    clean = ["You idle.", "a b c", "455 sun, $455 or 4.55", "mo-li", ""]
    labels = spark.createDataFrame([(i, int(i % 4 == 1)) for i in range(400)], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(documents(spark, plain + hidden + clean), labels).collect()}
    assert [t for i, t in enumerate(hidden + clean, 400) if found[i]] == hidden


@pytest.fixture(scope="module")
def labelled(spark):
    """Clean, rude and badly written texts, all made up, with their labels."""
    rows = (texts(2, 400) * 2)[:800]
    bad = [i % 4 == 1 for i in range(800)]
    rude = [i % 5 == 2 for i in range(800)]
    made = [(t or "") + " gronk ta" * r if not b else "%% " + " %%&& ".join((t or "x").split()) + " gronk" * r
            for t, b, r in zip(rows, bad, rude)]
    labels = spark.createDataFrame([(i, int(not b), int(r)) for i, (b, r) in enumerate(zip(bad, rude))],
                                   "doc_id long, quality int, toxic int")
    return documents(spark, made), labels


def test_held_out_toxicity(labelled):
    docs, labels = labelled
    truth = {r.doc_id: r.toxic for r in labels.collect()}
    found = toxicity.score_toxicity(docs, labels).collect()
    assert len(found) == 801 and all(0 <= r.score <= 1 for r in found)
    tested = [r.predicted == truth[r.doc_id] for r in found if r.held_out]
    assert len(tested) > 100 and np.mean(tested) > 0.97


def test_held_out_quality(labelled):
    docs, labels = labelled
    truth = {r.doc_id: r.quality for r in labels.collect()}
    found = quality.score_quality(docs, labels).collect()
    assert len(found) == 801 and all(0 <= r.score <= 1 for r in found)
    tested = [r.predicted == truth[r.doc_id] for r in found if r.held_out]
    assert len(tested) > 100 and np.mean(tested) > 0.95


def test_scores_without_labels_or_documents(labelled):
    docs, labels = labelled
    assert quality.score_quality(docs, labels.limit(0)).count() == 801
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
