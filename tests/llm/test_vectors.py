"""Vector codes against a plain search and a plain rebuild of the codebooks."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from revlens.llm import vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """Codes, errors and the digest, with every entry compared by Python integers."""
    cut = {}
    for vec_id, embedding, *_ in rows:
        if embedding and all(x is not None and math.isfinite(x) for x in embedding):
            whole, width = [math.floor(256 * float(np.float32(x))) for x in embedding], len(embedding) // parts
            cut[vec_id] = [whole[i * width:(i + 1) * width] for i in range(parts)]
    books = [[cut[i][part] for i in sorted(cut)[:entries]] for part in range(parts)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for part, book in enumerate(books):
            chosen = {}
            for own in cut.values():
                chosen.setdefault(nearest(own[part], book)[1], []).append(own[part])
            books[part] = [[sum(xs) // len(xs) for xs in zip(*chosen[i])] if i in chosen else e for i, e in enumerate(book)]
    found = {i: [nearest(own[p], books[p]) for p in range(parts)] for i, own in cut.items()}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, digest


def test_search_finds_the_nearest_entry_with_ties_to_the_lower_index():
    rng = np.random.default_rng(0)
    for width, spread in ((1, 3), (4, 2), (4, 300), (7, 40)):
        points, entries = rng.integers(-spread, spread + 1, (400, width)), rng.integers(-spread, spread + 1, (64, width))
        every = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        chosen, distance = vectors.nearest_entries(points, entries)
        assert (chosen == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_codes_match_a_plain_rebuild_with_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i * 3, [float(x) for x in rng.normal(0, 0.1, 32)], None if i % 7 == 0 else i % 4, "x") for i in range(150)]
    rows[5] = (15, [1.0] * 32, 1, "x")
    rows += [(-1, None, 1, "x"), (-2, [math.nan] + [0.0] * 31, 1, "x"), (-3, [None] + [0.0] * 31, None, "x"),
             (-4, [math.inf] * 32, 2, "x"), (-5, [], 2, "x"), (-6, [0.5] * 7, 2, "x")]
    found = vectors.compress(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    expected, digest = plain_codes([r for r in rows if r[0] >= 0])
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == expected
    assert {r["codebooks_sha256"] for r in found} == {digest}
    labels = {r[0]: r[2] for r in rows}
    for r in found:
        assert r["label_error"] == sum(e for i, (_, e) in expected.items() if labels[i] == labels[r["vec_id"]])


def test_few_repeated_and_no_vectors(spark):
    rows = [(None, [0.25] * 16, None, "x"), (4, [0.5] * 16, None, "x"), (4, [0.5] * 16, None, "x")]
    found = vectors.compress(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["vec_id"] or 0, r["error"], r["label_error"]) for r in found) == [(0, 0, 0), (4, 0, 0), (4, 0, 0)]
    assert vectors.compress(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_code_restores_its_vector_to_within_its_error(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(0, 0.1, 32)], 0, "x") for i in range(200)]
    numbers = vectors.whole_numbers(spark.createDataFrame(rows, SCHEMA))
    books = vectors.learn_codebooks(numbers)
    whole = {r["vec_id"]: np.array(r["numbers"]) for r in numbers.collect()}
    for r in vectors.encode(numbers, books).collect():
        assert ((vectors.decode(r["code"], books) * 256 - whole[r["vec_id"]]) ** 2).sum() == r["error"]
