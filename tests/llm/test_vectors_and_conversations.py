"""Vectors, rearranged texts and conversation beginnings against brute-force versions."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from corpus import documents, texts
from rankscope.llm import embedding_dedup, fill_in_middle, prefix_trie


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("cell, block", [(1000, 2048), (10, 16)])
def test_near_vectors_equal_all_pairs(spark, cell, block):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 16))
    x[100:200] = x[7] + rng.normal(size=(100, 16)) * 0.25  # a dense group
    x[200:220] = x[50] * np.linspace(1e-30, 1e30, 20)[:, None]  # one direction, any length
    rows = [(i, v.tolist()) for i, v in enumerate(x.astype(np.float32))]
    rows += [(300 + i, rows[20][1]) for i in range(30)]  # copies
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [float("nan")], [1.0] * 15 + [float("-inf")], [1.0] * 3]
    rows += [(400 + i, v) for i, v in enumerate(odd)] + [(None, rows[20][1])]
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<float>, vec int, copies int")
    found = embedding_dedup.near_duplicate_vectors(frame, recall=0.999999, cell=cell, block=block).collect()
    good = [(i, v) for i, v in rows if len(v or []) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([v for _, v in good])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    label = np.array([1 << 40 if i is None else i for i, _ in good])
    for _ in good:
        label = np.array([label[n].min() for n in near])
    want = {i: (n - 1, c) for (i, _), n, c in zip(good, near.sum(1).tolist(), label.tolist())}
    assert len(found) == len(rows)
    for r in found:
        links, component = want.get(r.vec_id, (0, r.vec_id))
        assert (r.n_links, r.component_id, r.kept) == (links, component, r.vec_id == component)
    assert embedding_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_texts_are_rearranged_and_restored(spark):
    rows = [*texts(), "a<S>b", "<", "<P", "<P>", "<S<P<M", *["<<S<<M<<P" + "<" * i for i in range(40)], "\0x\x7f\U0001F600é"]
    docs = documents(spark, rows)
    found = {r.doc_id: r for r in fill_in_middle.digests(fill_in_middle.fill_in_middle(docs)).collect()}
    assert len(found) == len(rows) + 1
    forms = set()
    for i, text in [*enumerate(rows), (None, "no id")]:
        text = text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        number = sha(f"1:{'' if i is None else i}")
        h = [int(number[k:k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(k % (len(units) + 1) for k in h[:2])
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        sizes = (None, None) if form == "plain" else (len(p), len(m))
        assert tuple(found[i]) == (i, len(units), form, *sizes, sha(output), sha(text))
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shard_turns", [prefix_trie.SHARD_TURNS, 7])
def test_beginnings_equal_all_prefixes(spark, shard_turns):
    # Made-up chat turns.
    rng = np.random.default_rng(4)
    rows = [(c, t, ["user", "bot"][t % 2], ["hi", "né", "b", ""][rng.integers(4)])
            for c in range(-3, 60) for t in range(rng.integers(1, 6))]
    rows += [(70, t, "user", "hi") for t in range(40)] + [(71, None, None, None), (71, 1, "", "x"), (71, 1, "", "x"), (None, 0, "user", "hi")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, depth int")
    conversations = prefix_trie.turn_lists(frame).unionByName(
        spark.createDataFrame([(80, None), (81, [])], "conv_id long, turns array<struct<key: binary, size: bigint>>"))
    found = {tuple(r) for r in prefix_trie.prefix_nodes(conversations, shard_turns).collect()}
    turns = {80: [], 81: []}
    for c, t, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns.setdefault(c, []).append((role or "", text or ""))
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        for d in range(len(turns[c]) + 1):
            members[tuple(turns[c][:d])].append(c)
    for node in members:
        children[node[:-1] if node else None].append(node)

    def below(node):
        return [node] + [n for child in children.get(node, []) for n in below(child)]

    want = set()
    for node, ids in members.items():
        under = below(node)
        want.add((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children.get(node, [])),
                  sum(n not in children for n in under), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n),
                  sha(",".join(str(c) for c in ids if len(turns[c]) == len(node)))))
    assert found == want
    assert prefix_trie.prefix_nodes(conversations.limit(0)).count() == 0
