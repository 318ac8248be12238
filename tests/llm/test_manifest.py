"""The manifest against a plain tree built in order."""

from __future__ import annotations

from hashlib import sha256

import pytest

from revlens.llm import manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, tree string, place string"


def sha(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars, *_ = row
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def plain_tree(digests):
    """The root of a list of digests, and for each of them the steps (before, after) up to it."""
    paths, nodes = [[] for _ in digests], list(range(len(digests)))
    level = list(digests)
    while len(level) > 1:
        for i, at in enumerate(nodes):
            run = level[at // 8 * 8:at // 8 * 8 + 8]
            paths[i].append(("".join(run[:at % 8]), "".join(run[at % 8 + 1:])))
            nodes[i] = at // 8
        level = [sha("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
    return level[0], paths


def plain_manifest(rows):
    """By row: its leaf, subroot, root and the digest of its proof."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs}
    built = {lang: plain_tree([leaf(r) for r in trees[lang]]) for lang in langs}
    root, tops = plain_tree([built[lang][0] for lang in langs])
    found = {}
    for lang, top in zip(langs, tops):
        for r, path in zip(trees[lang], built[lang][1]):
            found[r[0]] = leaf(r), built[lang][0], root, sha("".join(a + b for a, b in path + top))
    return found


@pytest.fixture
def rows():
    sizes = {"en": 600, "de": 65, None: 9, "é": 8, "z": 1} | {f"l{i}": 2 for i in range(7)}
    made, doc_id = [], -40
    for k in range(600):
        for lang, size in sizes.items():
            if k < size:
                text = None if doc_id % 11 == 0 else f"Text {doc_id} É" * (doc_id % 4)
                made.append((doc_id, text, lang, None if k % 5 == 0 else "web", k, "x", "y"))
                doc_id += 1 if k % 9 else 1_000_003
    return made


def test_every_row_gets_its_place_and_proof(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = {r["doc_id"]: r for r in manifest.verify(docs, manifest.build(docs)).collect()}
    expected = plain_manifest(rows)
    assert {i: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for i, r in found.items()} == expected
    assert all(r["verified"] and r["folded_root"] == r["root"] and r["received_leaf"] == r["leaf"] for r in found.values())


def test_changed_foreign_and_repeated_rows(spark):
    rows = [(i, f"text {i}", "en", "web", 6, "x", "y") for i in range(20)] + [(None, "no id", "en", "web", 5, "x", "y")]
    copy = list(rows)
    copy[3] = (3, "text three", "en", "web", 6, "x", "y")
    copy += [(4, "text 4", "en", "web", 6, "x", "y"), (99, "new", "en", "web", 3, "x", "y"), (5, "new", "fr", "web", 3, "x", "y")]
    built = manifest.build(spark.createDataFrame(rows + rows[7:8], SCHEMA))
    found = manifest.verify(spark.createDataFrame(copy, SCHEMA), built).collect()
    assert len(found) == len(copy)
    bad = sorted((r["doc_id"], r["leaf"] is None, r["root"] is None) for r in found if not r["verified"])
    assert bad == [(3, False, False), (5, True, True), (99, True, False)]


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(7, None, None, None, None, None, None)], SCHEMA)
    (row,) = manifest.verify(one, manifest.build(one)).collect()
    assert row["verified"] and row["root"] == row["subroot"] == row["leaf"] == sha("1:7----") and row["proof_sha256"] == sha("")
    none = one.where("false")
    assert manifest.verify(none, manifest.build(none)).collect() == []
    assert [r["verified"] for r in manifest.verify(one, manifest.build(none)).collect()] == [False]
