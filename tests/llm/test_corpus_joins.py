"""Benchmark passages, URL lists and source mixes against small brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from datetime import datetime

import numpy as np

from revlens.llm import decontamination, mixing, urls

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected_report(text, items):
    words, hit, found = WORD.findall(lower(text)), set(), set()
    for item, item_text in items:
        w = WORD.findall(lower(item_text))
        for k in range(max(1, len(w) - 9) if w else 0):
            run = w[k:k + 10]
            for at in range(len(words) - len(run) + 1):
                if words[at:at + len(run)] == run:
                    hit.update(range(at, at + len(run)))
                    found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_contamination_equals_brute_force(spark):
    rng = random.Random(1)
    speak = lambda n: " ".join(rng.choice("a b C d É é x1".split()) for _ in range(n))
    items = [(i, speak(rng.choice((3, 12, 25)))) for i in range(12)] + [(20, None), (21, "..."), (22, speak(12))]
    docs = [(i, speak(rng.choice((0, 5, 60)))) for i in range(40)]
    docs += [(i, f"{speak(9)}, {rng.choice(items[:12])[1].upper()} {speak(9)}") for i in range(100, 120)] + [(200, None), (201, " \n")]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, pos int")
    found = decontamination.contamination(frame, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == {i: expected_report(t, items) for i, t in docs}
    clean = decontamination.contamination(frame, spark.createDataFrame([], "item_id int, text string"))
    assert clean.where("not contaminated").count() == len(docs)


def test_proximity_matches_allow_words_to_stray(spark):
    docs = spark.createDataFrame([(1, "one two extra three four"), (2, "one two three four"), (3, "four far away from one two three")], "doc_id bigint, text string")
    windows = decontamination.phrase_windows(spark.createDataFrame([(1, "one two three four")], "item_id int, text string"))
    postings = decontamination.positional_index(docs, windows.select("term"))
    near = lambda slop: {r.doc_id for r in decontamination.phrase_matches(postings, windows, slop).collect()}
    assert near(0) == {2} and near(1) == {1, 2}


def test_captures_are_judged_by_the_entries_of_their_day(spark):
    day = lambda d: datetime(2024, 1, d)
    changes = [("bad.com", "l", "add", day(5)), ("bad.com", "l", "add", day(6)), ("bad.com", "l", "remove", day(10)), ("bad.com", "l", "add", day(20)),
               ("ok.org/spam", "m", "add", day(1)), ("gone.net", "l", "add", day(3)), ("gone.net", "l", "remove", day(3)), (None, "l", "add", day(1)),
               ("www.Shop.net/", "l", "add", day(1))]
    captures = [(1, "http://a.BAD.com:80/x", day(4)), (2, "http://a.bad.com/x", day(5)), (3, "https://www.bad.com", day(10)), (4, "http://bad.com?q=1", day(25)),
                (5, "http://notbad.com/", day(25)), (6, "http://ok.org/spam/page", day(2)), (7, "http://ok.org/spammer", day(2)),
                (8, "http://gone.net/", day(4)), (9, None, day(5)), (10, "no url", day(5)), (11, "http://bad.com/", None),
                (12, "https://www.shop.net/a", day(2)), (13, "http://shop.net", day(2))]
    found = urls.filter_captures(spark.createDataFrame(captures, "capture_id int, url string, fetched_at timestamp"),
                                 spark.createDataFrame(changes, "entry string, list string, action string, changed_at timestamp")).collect()
    assert len(found) == len(captures)
    assert {r.capture_id: r.entries for r in found if r.blocked} == {2: ["bad.com"], 4: ["bad.com"], 6: ["ok.org/spam"], 12: ["www.Shop.net/"], 13: ["www.Shop.net/"]}


def test_targets_stop_at_the_cap_and_share_the_rest():
    assert mixing.target_sizes([100, 100, 100], (5, 2, 1)) == [187.5, 75.0, 37.5]
    assert mixing.target_sizes([10, 200, 0], (5, 2, 1)) == [30.0, 180.0, 0.0]
    assert mixing.target_sizes([], ()) == []


def test_balancing_keeps_both_sums():
    rng = np.random.default_rng(1)
    sizes, chances = rng.integers(0, 500, 400), np.full(400, 0.3)
    decided = mixing.balance(sizes, chances, rng)
    assert ((decided > 0) & (decided < 1)).sum() <= 2
    assert abs(decided.sum() - 120) < 1e-6 and abs((decided * sizes).sum() - 0.3 * sizes.sum()) < 1e-3


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(2)
    docs = [(i, "w " * rng.randint(1, 60), ["b", "a", None, "ü"][min(3, i % 7)]) for i in range(1500)]
    docs += [(5000, None, "a"), (5001, "", "a"), (None, "w w", "b")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, source string")
    rows = mixing.mix(frame, block_documents=100).collect()
    assert len(rows) == len(docs) and sorted(map(str, rows)) == sorted(map(str, mixing.mix(frame, block_documents=100).collect()))
    assert all(r.taken == r.size * r.copies and r.copies <= 3 for r in rows)
    for size in {r.source_size for r in rows}:
        own = [r for r in rows if r.source_size == size]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60
    assert abs(sum({r.source_size: r.target for r in rows}.values()) - sum(r.size for r in rows)) < 1e-6
    assert mixing.mix(frame.limit(0)).count() == 0
