"""SimHash groups, line classes and repeated passages against brute-force versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from revlens.llm import lines, sentences, simhash
from revlens.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, pos string, row string"


def words(rng, n):
    return " ".join(rng.choice("red blue green stone river cloud apple chair lamp seven north".split()) for _ in range(n))


def components(nodes, near):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and near(a, b):
                    label[a], changed = label[b], True
    return label


def buckets(line, *args):
    return {(key >> 1, key & 1) for key in lines.segment_keys(line, *args)}


def meet(a, b, *args):
    """Whether two lines share a bucket that one of them enters with its own segment."""
    a, b = buckets(a, *args), buckets(b, *args)
    return any((key, 1 - own) in b or own and (key, own) in b for key, own in a)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(1, 20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(connected_components(spark.createDataFrame(edges, "u bigint, v bigint")).collect())
    assert found == {**{i: 1 for i in range(1, 21)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}


def test_every_four_positions_are_missed_by_some_mask():
    rng = random.Random(1)
    for level in (0, 1):
        masks = simhash.covering_masks(4, level)
        assert len(masks) == 31
        for _ in range(3000):
            difference = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(not m & difference for m in masks)


def test_fingerprint_counts_shingles_by_bit():
    import xxhash
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c d", b"b c d e", b"c d e a")]
    expected = sum(1 << j for j in range(64) if sum(h >> j & 1 for h in hashes) > 1.5)
    assert simhash.text_fingerprint("A b\tC d\n e  a".encode()) == expected
    assert simhash.text_fingerprint(b"one two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.text_fingerprint(None) == simhash.text_fingerprint(b" \n") == 0


@pytest.mark.parametrize("max_bucket", [4096, 14])
def test_simhash_links_equal_brute_force(spark, max_bucket):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(15)})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")
    links = simhash.fingerprint_links(frame, 4, max_bucket).collect()
    linked = {frozenset(x) for x in links}
    bits = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert all(bits(*x) <= 4 for x in linked)
    assert components(signed, lambda a, b: frozenset((a, b)) in linked) == components(signed, lambda a, b: bits(a, b) <= 4)


def test_simhash_groups_of_odd_rows(spark):
    text = "the quick brown fox jumps over the lazy dog"
    rows = [(3, text, "x", "y"), (2, text, None, None), (2, text, None, None), (9, None, None, None), (8, "", None, None), (None, " ", None, None)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in found) == [(-1, 8), (2, 2), (2, 2), (3, 2), (8, 8), (9, 8)]
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_edit_check_and_segment_keys_agree_with_edit_distance():
    rng = random.Random(3)
    for _ in range(4000):
        limit = rng.randint(1, 3)
        a = bytes(rng.choice(b"ab c") for _ in range(rng.randint(0, 14)))
        b = bytearray(a)
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(b))
            b[at:at + rng.randint(0, 1)] = bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 1)))
        near = edit_distance(a, bytes(b)) <= limit
        assert lines.within_edits(a, bytes(b), limit) == near
        if near and min(len(a), len(b)) > limit:
            assert meet(a, bytes(b), limit, 0)


@pytest.mark.parametrize("max_bucket", [4096, 4])
def test_lines_kept_equal_brute_force(spark, max_bucket):
    rng = random.Random(4)
    base = [words(rng, 8) for _ in range(6)]
    def variant():
        line = list(rng.choice(base))
        for _ in range(rng.choice((0, 0, 1, 2, 6))):
            line[rng.randrange(len(line))] = rng.choice("xyz")
        return "".join(line)
    docs = [(i, "\n".join([variant() for _ in range(4)] + ["short", "", "short", "shirt", rng.choice(["a short line", "a shirt line", "a shirt lime"])])) for i in range(15)]
    found = {r.doc_id: r.text for r in lines.deduplicate_lines(spark.createDataFrame(docs, "doc_id bigint, text string"), max_bucket=max_bucket).collect()}
    every = sorted({line for _, t in docs for line in t.split("\n") if line})
    near = lambda a, b: edit_distance(a, b) <= min(2, min(len(a), len(b)) // 10)
    label, seen, expected = components(every, near), set(), {}
    for i, text in docs:
        kept = []
        for line in text.split("\n"):
            if label.get(line) is None or label[line] not in seen:
                kept.append(line)
                seen.add(label.get(line))
            seen.discard(None)
        expected[i] = "\n".join(kept)
    assert found == expected


def test_lines_with_a_common_opening_meet_in_small_groups(spark, monkeypatch):
    rng, sizes = random.Random(8), []
    every = {f"Posted by the editors on {rng.getrandbits(60):015x} in news" for _ in range(120)}
    every |= {line[:30] + "#" + line[31:] for line in sorted(every)[:30]} | {line[:35] + line[36:] for line in sorted(every)[20:40]}
    every = sorted(every)
    split = lines._split

    def watched(*args):
        members = split(*args)
        sizes.extend(r["count"] for r in members.groupBy("key").count().collect())
        return members

    monkeypatch.setattr(lines, "_split", watched)
    frame = spark.createDataFrame(list(enumerate(every)), "line_hash bigint, line string")
    linked = {frozenset(x) for x in lines.line_links(frame, max_bucket=16).collect()}
    near = lambda a, b: edit_distance(every[a], every[b]) <= 2
    assert all(near(*x) for x in linked)
    assert components(range(len(every)), lambda a, b: frozenset((a, b)) in linked) == components(range(len(every)), near)
    assert sorted(sizes)[len(sizes) // 2] < 16


def test_a_long_text_has_the_same_fingerprint_in_blocks():
    rng = random.Random(9)
    for n in (0, 1, 3, 4, 5, 60):
        text = words(rng, n).encode()
        assert len({simhash.text_fingerprint(text, 4, size) for size in (1, 9, 50, 1 << 20)}) == 1


def test_edits_are_counted_in_characters(spark):
    chinese, accents = "河边的石头和云朵下面有一把椅子还有一盏灯和七个苹果", "un été passé près de la rivière"
    docs = [(1, chinese), (2, f"{chinese[:9]}新{chinese[9:-1]}"), (3, accents), (4, accents.replace("é", "e", 2)), (5, accents.replace("é", "e"))]
    found = {r.doc_id: r.text for r in lines.deduplicate_lines(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    assert found == {1: chinese, 2: "", 3: accents, 4: "", 5: ""}
    rng = random.Random(7)
    for _ in range(2000):
        a = "".join(rng.choice("aé河😀") for _ in range(rng.randint(3, 14)))
        b = list(a)
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(b))
            b[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "é", "河"])
        b = "".join(b)
        near = edit_distance(a, b) <= 2
        assert lines.within_edits(a, b, 2) == near
        if near and len(b) > 2:
            assert meet(a.encode(), b.encode(), 2, 0)


def test_lines_of_odd_rows(spark):
    long = "a line that is long enough to count"
    rows = [(1, long, "x", "y"), (1, long, "x", "y"), (2, f"{long}\n{long}!", None, None), (None, long, None, None), (4, None, None, None), (5, "", None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = lines.deduplicate_lines(frame, carried=["row", "pos"]).collect()
    assert sorted((r.doc_id or -1, str(r.text), r.n_removed, str(r.row)) for r in found) == [
        (-1, "", 1, "None"), (1, long, 0, "y"), (1, long, 0, "y"), (2, "", 2, "None"), (4, "None", 0, "None"), (5, "", 0, "None")]
    assert lines.deduplicate_lines(frame.limit(0)).count() == 0


def test_repeated_passage_stays_in_its_first_document_only(spark):
    rng = random.Random(5)
    passage = " ".join(words(rng, 14).capitalize() + "." for _ in range(4))
    own = {i: words(rng, 40) + " end." for i in range(4)}
    docs = [(i, f"{own[i]}\n{passage}\n{own[i][::-1]}") for i in range(3)] + [(3, own[3]), (4, None), (5, ""), (None, passage)]
    found = {r.doc_id: r for r in sentences.remove_repeats(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    assert found[0].text == docs[0][1] and found[3].text == own[3] and found[4].text is None and found[5].text == ""
    assert found[1].text == f"{own[1]}\n{own[1][::-1]}" and found[1].n_removed == 4
    assert found[None].text == ""


def test_copies_of_long_sentences_and_short_endings_leave_nothing(spark):
    rng = random.Random(6)
    single, least = words(rng, 50), words(rng, 25)
    ending = f"{words(rng, 10)}. {words(rng, 12)}. {words(rng, 9)}. Yes."
    docs = [(1, single), (2, single), (3, ending), (4, f"My own start.\n{ending}\nMy own end."), (5, least), (6, least.upper())]
    found = {r.doc_id: r for r in sentences.remove_repeats(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    assert [found[i].text for i in range(1, 7)] == [single, "", ending, "My own start.\nMy own end.", least, ""]
    assert (found[2].n_sentences, found[2].n_removed, found[4].n_removed) == (1, 1, 4)


def test_sentences_join_to_the_text():
    for text in ("A b. C d!  E\n\nf? g", "no end", "", "...\n.", "  " + "a  b\t" * 40 + "c.  d", " " * 60):
        assert "".join(sentences.split_sentences(text)) == text
        assert "".join(sentences.split_pieces(text)[0]) == text
