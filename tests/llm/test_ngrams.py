"""Groups of nearly equal n-gram sets against brute force."""

from __future__ import annotations

import random

import numpy as np

from revlens.llm import ngrams

SCHEMA = "doc_id bigint, text string, node string, n string"
WORDS = [f"w{i}" for i in range(400)]


def plain_set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def linked(a, b):
    return bool(a and b) and 100 * len(a & b) >= 90 * len(a | b)


def plain_groups(rows):
    sets, label = [plain_set(r[1]) for r in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if label[i] != label[j] and linked(sets[i], sets[j]):
                label = [label[i] if x == label[j] else x for x in label]
    lowest = {x: min((r[0] for r, y in zip(rows, label) if x == y and r[0] is not None), default=None) for x in set(label)}
    return sorted((str(r[0]), len(s), lowest[x]) for r, s, x in zip(rows, sets, label))


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def made_up_texts(rng):
    """Chains and stars of near copies in many lengths, beside unrelated texts."""
    texts = []
    for size in (1, 2, 3, 4, 12, 25, 31, 60, 61, 100, 170, 400):
        base = " ".join(rng.choices(WORDS, k=size))
        texts += [base, base.upper(), base + " w1", edited(rng, base, 1), " ".join(rng.choices(WORDS, k=size))]
        for _ in range(6):
            base = edited(rng, base, max(1, size // 60)) + " w2" * (size > 40)
            texts += [base, edited(rng, base, size // 50)]
    return texts


def test_groups_match_brute_force_at_every_piece_size(spark):
    rng = random.Random(3)
    texts = made_up_texts(rng) + [None, "", " \t\n", "Été É x", "été é x", "a b c", "x " * 5000]
    rows = [(None if i == 40 else i, t, "x", "y") for i, t in enumerate(texts)] + [(7, texts[7], "x", "y")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for max_points in (ngrams.MAX_POINTS, 3):
        found = sorted((str(r[0]), r[1], r[2]) for r in ngrams.near_equal_documents(docs, max_points=max_points).collect())
        assert found == plain_groups(rows)


def test_linked_sets_share_a_box_and_pass_the_tree():
    rng = random.Random(5)
    texts = made_up_texts(rng)
    sets = [ngrams.shingle_set(t.encode()) for t in texts]
    counts = np.array([np.bincount(s >> np.uint64(57), minlength=128) for s in sets])
    tree, plain, pairs = ngrams.CountTree(counts, counts.sum(axis=1)), [plain_set(t) for t in texts], 0
    for i, one in enumerate(plain):
        near = set(tree.search(counts[i], len(sets[i])).tolist())
        assert len(sets[i]) == len(one) and len(near) < len(texts) / 2
        for j, other in enumerate(plain):
            if one != other and linked(one, other):
                assert j in near and set(ngrams.boxes(sets[i])) & set(ngrams.boxes(sets[j]))
                pairs += 1
    assert pairs > 100


def test_words_are_the_same_across_chunks(monkeypatch):
    text = " ".join(random.Random(1).choices(WORDS, k=500)).encode()
    whole = ngrams.shingle_set(text)
    monkeypatch.setattr(ngrams, "TEXT_CHUNK", 10)
    assert (ngrams.shingle_set(text) == whole).all()


def test_no_documents(spark):
    assert ngrams.near_equal_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_tokens_are_written_only_for_texts_that_may_link(spark, monkeypatch):
    plain, tables, rng = ngrams.stored, [], random.Random(8)
    monkeypatch.setattr(ngrams, "stored", lambda df, name: tables.append(plain(df, name)) or tables[-1])
    texts = [" ".join(rng.choices(WORDS, k=200)) for _ in range(40)]
    rows = [(i, t, "x", "y") for i, t in enumerate([*texts, texts[0] + " w1", texts[5]])]
    found = ngrams.near_equal_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id != r.component_id} == {40: 0, 41: 5}
    assert sum(t.count() for t in tables if "tokens" in t.columns) == 2
