"""Language, toxicity and quality judgements on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from revlens.llm import language, quality, toxicity
from revlens.llm.html import extract, main_text
from revlens.llm.samples import labelled_sample

WORDS = {"en": "the house of and that with water is good for many people".split(),
         "de": "das haus und der mit wasser ist gut für viele menschen nicht".split()}


def text(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_language_of_unseen_and_odd_texts(spark):
    rng = random.Random(1)
    model = language.train([(text(rng, lang, 30), lang) for lang in WORDS for _ in range(60)])
    rows = [(i, text(rng, lang, 12), lang) for i, lang in enumerate(["en", "de"] * 20)]
    rows += [(100, None, None), (101, "", None), (102, "12 !? 34", None), (None, "das haus und der mit " * 5000, "de")]
    found = language.identify(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), model).collect()
    truth = {r[0]: r[2] or "und" for r in rows}
    assert {r.doc_id: r.lang_pred for r in found} == truth
    assert all(0 <= r.score <= 1 for r in found)
    with pytest.raises(ValueError):
        language.train([])


def test_toxic_words_are_found_behind_look_alikes(spark):
    rng = random.Random(2)
    insult = lambda: " ".join(rng.choice(["blockhead", "nitwit"]) for _ in range(3))
    clean = [(text(rng, "en", 30), 0) for _ in range(80)] + [(text(rng, "en", 20) + " nitwit comics", 0) for _ in range(8)]
    lexicon = toxicity.learn([(f"{text(rng, 'en', 15)} {insult()} {text(rng, 'en', 15)}", 1) for _ in range(40)] + clean)
    rows = [(1, "the house Bl0ckhe@d is nіtwit and BLOCKHEAD of water"), (2, text(rng, "en", 30)), (3, None), (4, ""), (5, "many nitwit comics is good")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r for r in toxicity.score(frame, lexicon).collect()}
    assert [found[i].predicted for i in (1, 2, 3, 4, 5)] == [1, 0, 0, 0, 0]
    assert found[3].score == found[4].score
    assert [r.doc_id for r in toxicity.without_toxic(frame, lexicon).collect()] == [2, 3, 4, 5]
    assert toxicity.score(frame.limit(0), toxicity.learn([])).count() == 0


def expected_measures(t):
    t = t or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", t)
    windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
    counts, lines = Counter(windows), [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    covered = {j for i, x in enumerate(windows) if counts[x] > 1 for j in range(i, i + 8)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_and_verdict(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, "en", 120).capitalize() + ".", "en") for i in range(30)]
    rows += [(50, text(rng, "en", 12) * 5, "en"), (51, "#$% " * 90 + text(rng, "en", 60), "en"), (52, None, None), (53, "", "en"),
             (54, "a\na\n \n \nb", None), (55, " ".join(f"qx{i}zz" for i in range(200)), None), (None, text(rng, "en", 60), None),
             (56, text(rng, "en", 9) + " " + text(rng, "de", 9), "de")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in quality.judge(frame).collect()}
    for i, t, _ in rows:
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected_measures(t), i
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert all(found[i].kept for i in range(30))
    assert not any(found[i].kept for i in (50, 51, 52, 53, 54, 55, 56))
    assert quality.judge(frame.limit(0)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>
<div class="ad">Buy now and save a lot of money today</div><div id="wrap"><article><h1>Big &amp; new</h1><p>First
 <b>bold</b>er text<br>goes on.<p>Second one.<script>var t="</p>";</script><form>Name</form>
<div class="comments"><p>A reader comment that is much longer than the article itself, to be left out</p></div></article></div>
<footer>&copy; us</footer></body></html>"""


def test_wrappers_named_like_boilerplate_keep_the_article():
    story = "<p>The first paragraph of a story, long enough to read.</p><p>And then a second one that ends it.</p>"
    text = " ".join(re.sub("<[^>]*>", " ", story).split())
    side = '<div class="sidebar"><p>Other things to read</p></div>'
    for start, end in (('<div class="content has-sidebar">', "</div>"), ('<form action="/">', "</form>"),
                       ('<div class="post with-comments"><div id="no-sidebar">', "</div></div>")):
        for inner in (story, f"<article>{story}</article>", f"<main>{story}</main>"):
            assert main_text(f"<body><nav>Menu</nav>{start}{inner}{side}{end}<footer>us</footer></body>") == text
    notice = '<div class="cookie-notice"><p>' + "We use cookies and more cookies. " * 6 + "</p></div>"
    thread = '<div id="comments"><p>' + "A reader has much to say. " * 60 + "</p></div>"
    assert main_text(f"<body>{notice}<div>{story}</div>{thread}</body>") == text
    assert main_text(f'<body>{notice}<div class="has-sidebar">{story}{thread}</div></body>') == text


def test_main_text_of_a_page(spark):
    assert main_text(PAGE) == "Big & new First bolder text goes on. Second one."
    assert main_text(PAGE.replace("article", "div")) == main_text(PAGE)
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "just text < 5"), (5, "u", "<nav>menu</nav>"), (5, "u", "<p" * 1000)]
    found = extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert [(r.page_id, r.text) for r in found[1:5]] == [(2, ""), (3, ""), (4, "just text < 5"), (5, "")]
    assert all(r.n_chars == len(r.text) for r in found)


def test_article_text_stays_when_a_name_only_mentions_boilerplate():
    kept = '<p class="notice-period">The notice period is one month.</p><section id="search-results">What the search found.</section>'
    gone = '<div class="comment-list">So true!</div><p class="notice">Read our terms.</p><div id="related-posts">More</div>'
    for tag in ("main", "article"):
        page = f"<body><{tag}><p>A contract ends when both sides say so.</p>{kept}{gone}</{tag}></body>"
        assert main_text(page) == "A contract ends when both sides say so. The notice period is one month. What the search found."


def test_samples_stay_within_their_bound_when_ids_repeat(spark):
    rows = [(1, f"text {i}", "en") for i in range(900)] + [(i, "texte", "fr") for i in range(2, 6)]
    drawn = labelled_sample(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), "lang", 20, 100)
    assert Counter(lang for _, lang in drawn) == {"en": 20, "fr": 4}


def test_without_labelled_texts_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id bigint, text string")
    found = language.identify(docs, language.NO_LANGUAGES).collect()
    assert [(r.lang_pred, r.score, r.rejected) for r in found] == [("und", 0.0, True)] * 2
    assert language.identify(docs.limit(0), language.NO_LANGUAGES).collect() == []
