"""Main text of web pages by composite text density."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements whose content is never part of an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer head iframe menu nav noscript object select svg template".split())
RAW_TAGS = frozenset("script style textarea title".split())
# Words in a class, an id or a role that mark menus, adverts, notices and reader comments.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer menu nav navbar navigation newsletter notice notices pagination popup promo related "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words that only name a layout. Inside an article a compound name such as `comment-list` marks an element
# when it has no other words beside these and the ones above: `notice-period` belongs to the article.
LAYOUT_WORDS = frozenset(
    "area bar block body bottom box container content form group inner item items left links list outer panel post posts right row "
    "section slot thread title top unit wrap wrapper".split())
COMMENT_WORDS = frozenset("comment comments disqus".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong "
    "sub sup time tt u var wbr".split())
ARTICLE_TAGS = frozenset(("article", "main"))
# A start tag of the first kind ends an open element of the second kind.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:"[^"]*"|'[^']*'|[^<>"'])*+)>|<(/?)([a-zA-Z][^\s/<>]*+)([^<>]*+)>|<[!?/][^<>]*+>""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME_WORD = re.compile(r"[a-z]+")


class _Page:
    """Elements in page order: tag, parent and whether they are boilerplate, with the text pieces between tags."""

    def __init__(self, html: str) -> None:
        self.tags, self.parents, self.dropped, self.in_link = ["#page"], [0], [False], [False]
        # Forms and elements named like boilerplate, and whether the name is one of reader comments.
        self.marked: dict[int, bool] = {}
        self.pieces: list[tuple[int, str]] = []
        open_, at, n = [0], 0, len(html)
        while at < n:
            found = _MARKUP.search(html, at)
            end = found.start() if found else n
            if end > at and not self.dropped[open_[-1]]:
                self.pieces.append((open_[-1], html[at:end]))
            if not found:
                break
            at = found.end()
            tag = (found[2] or found[5] or "").lower()
            if not tag:
                continue
            if found[1] or found[4]:
                self._close(open_, tag)
                continue
            self._open(open_, tag, found[3] or found[6] or "")
            if tag in RAW_TAGS:
                closing = re.compile(f"</{tag}\\s*>", re.I).search(html, at)
                at = closing.end() if closing else n
                open_.pop()
        if self.marked:
            self._drop_marked()

    def _drop_marked(self) -> None:
        """Drop marked elements, but for those that are laid around the article.

        Such a wrapper holds the page's main element or only article element, or most of its text outside
        links. As a notice or a comment thread can be longer than a short article, the text only counts
        with a heading or an article inside, or with little unmarked text elsewhere: none for comments.
        """
        size = len(self.tags)
        text = [0] * size
        holds = {tag: [int(t == tag and not d) for t, d in zip(self.tags, self.dropped)] for tag in ("main", "article", "h1")}
        for node, piece in self.pieces:
            if not self.in_link[node]:
                text[node] += len(piece.strip())
        loose = text.copy()
        for i in range(size - 1, 0, -1):
            parent = self.parents[i]
            text[parent] += text[i]
            loose[parent] += loose[i] * (i not in self.marked)
            for counts in holds.values():
                counts[parent] += counts[i]
        mains, articles, headings = holds.values()
        elsewhere = loose[0]
        for i in range(1, size):
            if self.dropped[self.parents[i]]:
                self.dropped[i] = True
            elif i in self.marked and not self.dropped[i]:
                comments = self.marked[i]
                wraps = mains[i] > 0 or (not mains[0] and not comments and articles[i] == articles[0] == 1)
                if not wraps and 2 * text[i] > text[0]:
                    wraps = headings[i] + articles[i] > 0 or not elsewhere or (not comments and text[i] > 4 * elsewhere)
                self.dropped[i] = not wraps
                elsewhere += loose[i] * wraps
        self.pieces = [(node, piece) for node, piece in self.pieces if not self.dropped[node]]

    def _close(self, open_: list[int], tag: str) -> None:
        for depth in range(len(open_) - 1, 0, -1):
            if self.tags[open_[depth]] == tag:
                del open_[depth:]
                return

    def _open(self, open_: list[int], tag: str, attributes: str) -> None:
        ended = CLOSED_BY.get(tag, set() if tag in INLINE_TAGS or tag in VOID_TAGS else {"p"})
        for depth in range(len(open_) - 1, 0, -1):
            name = self.tags[open_[depth]]
            if name in ended:
                del open_[depth:]
                break
            if name not in INLINE_TAGS and name != "p":
                break
        parent = open_[-1]
        names = [_NAME_WORD.findall(name) for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().split()]
        inside = any(self.tags[i] in ARTICLE_TAGS for i in open_)
        if inside:
            names = [name for name in names if BOILERPLATE_WORDS.union(LAYOUT_WORDS).issuperset(name)]
        words = {word for name in names for word in name}
        header = not inside and (tag == "header" or "header" in words or "masthead" in words)
        marked = tag not in ("html", "body") and tag not in ARTICLE_TAGS and (header or bool(words & BOILERPLATE_WORDS))
        if marked or tag == "form":
            self.marked[len(self.tags)] = bool(words & COMMENT_WORDS)
        self.tags.append(tag)
        self.parents.append(parent)
        self.in_link.append(self.in_link[parent] or tag == "a")
        self.dropped.append(self.dropped[parent] or tag in BOILERPLATE_TAGS or tag in RAW_TAGS)
        if tag not in VOID_TAGS:
            open_.append(len(self.tags) - 1)
        elif tag in ("br", "hr") and not self.dropped[parent]:
            self.pieces.append((len(self.tags) - 1, " "))

    def densities(self) -> list[float]:
        """Characters per tag of every element, lowered the more of its text and tags are links."""
        size = len(self.tags)
        chars, tags, link_chars, link_tags = [0] * size, [0] * size, [0] * size, [0] * size
        for node, text in self.pieces:
            length = len(text.strip())
            chars[node] += length
            link_chars[node] += length * self.in_link[node]
        for i in range(size - 1, 0, -1):
            parent = self.parents[i]
            chars[parent] += chars[i]
            tags[parent] += tags[i] + 1
            link_chars[parent] += link_chars[i]
            link_tags[parent] += link_tags[i] + (self.tags[i] == "a")
        page_links = link_chars[0] / max(1, chars[0])
        found = []
        for c, t, lc, lt in zip(chars, tags, link_chars, link_tags):
            if not c:
                found.append(0.0)
                continue
            base = log(c / max(1, c - lc) * lc + page_links * c + e)
            found.append(c / max(1, t) * max(0.0, log(c / max(1, lc) * max(1, t) / max(1, lt)) + 1) / max(1.0, log(base) + 1))
        return found


def main_text(html: str | None) -> str:
    """The article of a page as plain text; empty for null and for pages without one."""
    page = _Page(html or "")
    density = page.densities()
    sums = [0.0] * len(density)
    for i in range(1, len(density)):
        sums[page.parents[i]] += density[i]
    body = page.tags.index("body") if "body" in page.tags else 0
    chosen = max(range(len(sums)), key=lambda i: (sums[i] or density[i], -i))
    # The densest subtree may be one paragraph: take in what surrounds it, up to the article
    # element or to where an element is no denser than the whole body.
    path = [chosen]
    while path[-1] not in (body, 0):
        path.append(page.parents[path[-1]])
    article = next((i for i in path if page.tags[i] in ARTICLE_TAGS), None)
    if article is None:
        dense = [i for i in path if i not in (body, 0) and density[i] > density[body]]
        article = dense[-1] if dense else path[-1]
    inside = [False] * len(density)
    inside[article] = True
    for i in range(article + 1, len(density)):
        inside[i] = inside[page.parents[i]]

    blocks, block, last = [], [], -1
    for node, text in page.pieces:
        if not inside[node]:
            continue
        owner = node
        while page.tags[owner] in INLINE_TAGS and owner != article:
            owner = page.parents[owner]
        if owner != last:
            blocks.append("".join(block))
            block, last = [], owner
        block.append(unescape(text))
    blocks.append("".join(block))
    return " ".join(word for text in blocks for word in text.split())


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars (its code points).

    Every element gets its characters per tag, adjusted for links. The element whose children's
    densities add up to the most leads to the article. Menus, adverts, forms, notices, comments and the
    like are left out, unless they are laid around the article; everything else in the article stays, in page order, with one space between
    words. Null and empty pages give an empty text. One row per input row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(
        run, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of the whole pages table."""
    return extract(spark.read.parquet(f"{tables_dir}/pages.parquet"))
