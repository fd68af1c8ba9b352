"""The main text of web pages, found by the density of text in the page's tree.

Every element has a composite text density: its characters per tag, weighted down
the more of its text and tags are links. The sum of its children's densities is
largest for the element that holds the article's paragraphs. The smallest density
on the way from there up to the body is the page's threshold: beside the way,
whatever reaches it is content too. So are further sections of the article (of the
same class, or with a fair share of its text) and headings of what is kept. The
rest is not. Elements that are never
article text (menus, footers, forms, adverts, reader comments and the like, by
tag or by class) are left out before anything is counted. Words that also name parts of
articles ("market-share") count only as a whole name, or where most of the element's
text is links. A class word says nothing on a page where the elements that bear it hold
most of the text outside links, with a heading or several paragraphs. Inside the article,
blocks of several links and nothing else are left out.

Nulls and pages without text give an empty string. Broken markup is read as
browsers do in the simple cases: paragraphs and list items end where the next
begins, a head ends with the first text or element that can't stand in it, end tags
without a start are ignored, open elements end with the page.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*> |
    <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<more>(?:[^>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)>""",
    re.S | re.X,
)
_BEGINS = re.compile("<(?:/?[a-zA-Z]|[!?])")
_SPACE = re.compile(r"\s+")

_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_NEVER = _RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "svg", "object", "menu"}
_IN_HEAD = _RAW - {"textarea", "iframe", "xmp"} | {"head", "html", "base", "link", "meta"}
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())

# Elements that end where one of these begins, and what they can't reach beyond.
_ENDS_SAME = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
# Parts of an article, never all of it, and what titles them.
_PARTS = {"p", "ul", "ol", "li", "dl", "dt", "dd", "blockquote", "pre", "figure", "header"} | _INLINE
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup", "header"}
_SECTION_SHARE = 0.2  # of the dense text of the article's main part

_PARAGRAPH_STOPS = {"article", "section", "div", "td", "th", "li", "blockquote", "body", "main", "button", "table"}

# Words in class, id or role that mark what isn't the article.
_ASIDE_WORDS = (
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus "
    "footer gdpr menu modal nav navbar navigation newsletter pagination popup promo replies respond sidebar signup sponsor sponsored subscribe toolbar"
).split()
# These do so only as a whole name, or if most of the element's text is links.
_LAYOUT_WORDS = set("discussion notice notices promoted recommended related search share sharing social widget".split())
_CLASS = re.compile(r"""(?<![\w-])class\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# "has-sidebar" and the like describe what surrounds an element, so they don't count.
_ASIDE = re.compile(r"(?<![a-z])(?<!\bhas[-_])(?<!\bwith[-_])(?<!\bno[-_])(?:%s)(?![a-z])" % "|".join(_ASIDE_WORDS), re.I)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_LAYOUT = re.compile(r"(?<![a-z])(?:%s)(?![a-z])" % "|".join(sorted(_LAYOUT_WORDS)), re.I)


class _Page:
    """Elements in page order; an element's subtree is the stretch up to its ``end``."""

    def __init__(self, source: str):
        self.parent, self.end, self.tag, self.attributes = [-1], [0], ["body"], [""]
        self.chars, self.link_chars, self.tags, self.link_tags = [0], [0], [0], [0]
        self.texts: list[tuple[int, str | None]] = []  # element and text; None ends a block
        self.words: dict[int, set[str]] = {}  # elements with words that mark what isn't the article
        self.layout: set[int] = set()  # elements that aren't the article either if they are mostly links
        self._open, self._hidden = [0], 0
        self._places: dict[str, list[int]] = defaultdict(list)  # by tag, where its open elements are in ``_open``
        self._read(source)
        while self._open:
            self._close()
        if self.words or self.layout:
            self._leave_out()

    def _read(self, source: str) -> None:
        at, size, endless = 0, len(source), False
        while at < size:
            found, begin = None, source.find("<", at)
            while begin >= 0 and not found:
                # Where one tag has no end before the page's, neither has any later one.
                if not endless or source.startswith("<!--", begin):
                    found = _MARKUP.match(source, begin)
                    endless = endless or not found and bool(_BEGINS.match(source, begin))
                begin = source.find("<", begin + 1) if not found else begin
            stop = found.start() if found else size
            if self.tag[self._open[-1]] == "head" and source[at:stop].strip():
                self._close()
            if stop > at and not self._hidden:
                self.texts.append((self._open[-1], source[at:stop]))
            if not found:
                return
            at = found.end()
            if not found["tag"]:
                continue
            tag = found["tag"].lower()
            if not found["end"] and tag not in _IN_HEAD and self.tag[self._open[-1]] == "head":
                self._close()
            if found["end"]:
                self._end_tag(tag)
            elif tag in _RAW:
                closing = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
                at = closing.end() if closing else size
            else:
                self._start_tag(tag, found["more"])

    def _start_tag(self, tag: str, more: str) -> None:
        if tag not in _INLINE:
            self._break()
            self._end_open("p", _PARAGRAPH_STOPS)
        if tag in _ENDS_SAME:
            for same in {"dt", "dd"} if tag in ("dt", "dd") else {"td", "th"} if tag in ("td", "th") else {tag}:
                self._end_open(same, _ENDS_SAME[tag])
        if tag in ("html", "body"):
            return
        if tag in _VOID:
            if tag == "br" and not self._hidden:
                self.texts.append((self._open[-1], " "))
            return
        never = tag in _NEVER or tag == "header" and not (self._places["article"] or self._places["main"])
        self._hidden += bool(self._hidden or never)
        if more and not self._hidden:
            names = [names.strip("\"'").lower() for names in _NAMES.findall(more)]
            words = {word for name in names for word in _ASIDE.findall(name)} | _LAYOUT_WORDS.intersection(" ".join(names).split())
            if words:
                self.words[len(self.tag)] = words
            elif any(map(_LAYOUT.search, names)):
                self.layout.add(len(self.tag))
        self._places[tag].append(len(self._open))
        self._open.append(len(self.tag))
        self.parent.append(self._open[-2])
        self.tag.append(tag)
        self.attributes.append(more)
        for values in (self.end, self.chars, self.link_chars, self.tags, self.link_tags):
            values.append(0)

    def _end_tag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._break()
        if tag in ("html", "body"):
            return
        self._end_open(tag, set() if tag not in _INLINE else _PARAGRAPH_STOPS)

    def _end_open(self, tag: str, stops: set[str]) -> None:
        place = self._places[tag][-1] if self._places[tag] else 0
        if place and not any(self._places[stop] and self._places[stop][-1] > place for stop in stops):
            while len(self._open) > place:
                self._close()

    def _close(self) -> None:
        closed = self._open.pop()
        self.end[closed] = len(self.tag)
        if closed:
            self._places[self.tag[closed]].pop()
        self._hidden = max(0, self._hidden - 1)

    def _break(self) -> None:
        if not self._hidden:
            self.texts.append((self._open[-1], None))

    def _leave_out(self) -> None:
        """Drops the text of elements with a marking word, except words that most of the page's text bears."""
        linked, unlinked, articles = [False] * len(self.tag), [0] * len(self.tag), [0] * len(self.tag)
        in_links = [0] * len(self.tag)
        for i in range(1, len(self.tag)):
            linked[i] = self.tag[i] == "a" or linked[self.parent[i]]
            articles[i] = i if self.tag[i] == "article" else articles[self.parent[i]]
        for i, text in self.texts:
            if text:
                (in_links if linked[i] else unlinked)[i] += len(text) - sum(map(len, _SPACE.findall(text)))
        before, links_before = [0, *accumulate(unlinked)], [0, *accumulate(in_links)]
        parts = [0, *accumulate(2 * (tag in _HEADINGS) + (tag == "p") for tag in self.tag)]

        # Where an article element has the page's title, what stands beside it can't hold the article.
        article = next((articles[i] for i in range(len(self.tag)) if self.tag[i] == "h1" and articles[i]), 0)

        for i in self.layout:
            if links_before[self.end[i]] - links_before[i] > before[self.end[i]] - before[i]:
                self.words[i] = {"links"}
        held: Counter[str] = Counter()
        held_parts: Counter[str] = Counter()
        counted: dict[str, int] = {}  # where the last element with the word ends
        for i, words in sorted(self.words.items()):
            if self.end[i] <= article or i >= self.end[article]:
                continue
            for word in words:
                if i >= counted.get(word, 0):
                    held[word] += before[self.end[i]] - before[i]
                    held_parts[word] += parts[self.end[i]] - parts[i]
                    counted[word] = self.end[i]
        idle = {word for word, size in held.items() if held_parts[word] > 1 and 2 * size > before[-1]}

        dropped, end = [False] * len(self.tag), 0
        for i, words in sorted(self.words.items()):
            if i >= end and words - idle:
                end = self.end[i]
                dropped[i:end] = [True] * (end - i)
        self.texts = [(i, text) for i, text in self.texts if text is None or not dropped[i]]

    def article_of(self, i: int) -> int:
        """The article element around an element, or 0."""
        while i and self.tag[i] != "article":
            i = self.parent[i]
        return i

    def count(self) -> None:
        """Characters and tags of each element with all below it."""
        linked = [False] * len(self.tag)
        for i in range(1, len(self.tag)):
            linked[i] = self.tag[i] == "a" or linked[self.parent[i]]
        for i, text in self.texts:
            if text:
                size = len(text) - text.count(" ")
                self.chars[i] += size
                self.link_chars[i] += size * linked[i]
        for i in range(len(self.tag) - 1, 0, -1):
            up = self.parent[i]
            self.tags[up] += self.tags[i] + 1
            self.link_tags[up] += self.link_tags[i] + (self.tag[i] == "a")
            self.chars[up] += self.chars[i]
            self.link_chars[up] += self.link_chars[i]

    def densities(self) -> list[float]:
        """Composite text density: text by tags, in a logarithm whose base grows with the share of links."""
        link_share = self.link_chars[0] / max(1, self.chars[0])
        out = []
        for chars, links, tags, link_tags in zip(self.chars, self.link_chars, self.tags, self.link_tags, strict=True):
            if not chars:
                out.append(0.0)
                continue
            base = math.log(chars / max(1, chars - links) * links + link_share * chars + math.e)
            ratio = chars / max(1, links) * max(1, tags) / max(1, link_tags)
            out.append(chars / max(1, tags) * math.log(max(ratio, 1.0)) / max(math.log(base), 1.0))
        return out


def _content(page: _Page) -> list[bool]:
    """Whether the text directly in each element belongs to the article."""
    density = page.densities()
    sums = [0.0] * len(density)
    for i in range(1, len(density)):
        sums[page.parent[i]] += density[i]
    best = max(range(len(sums)), key=sums.__getitem__)
    most = sums[best]
    while best and page.tag[best] in _PARTS:
        best = page.parent[best]
    best = page.article_of(best) or best  # the page itself says how far its article goes

    way = {best: ""}
    i = best
    while i:
        way[page.parent[i]] = _class(page.attributes[i])  # of the way's next element
        i = page.parent[i]
    threshold = min(density[i] for i in way)

    # Text in no element but the body is judged as one block, with the inline elements in it.
    loose, block = 0, [0] * len(density)
    for i in range(1, len(density)):
        block[i] = block[page.parent[i]] if page.tag[i] in _INLINE else i
    for i, text in page.texts:
        if text and not block[i]:
            loose += len(text) - text.count(" ")

    kept = [False] * len(density)
    for i in range(len(density)):
        up = page.parent[i]
        if i == best or (i and up not in way) or up == best:
            only_links = page.link_tags[i] > 1 and page.link_chars[i] == page.chars[i] and page.tag[i] not in _INLINE
            kept[i] = i == best or kept[up] and not only_links
        elif i in way:
            kept[i] = i > 0 or loose * math.log(max(1, loose)) >= threshold
        elif page.tag[i] in _INLINE:
            kept[i] = kept[up]
        else:
            same_class = bool(way[up]) and _class(page.attributes[i]) == way[up]
            kept[i] = density[i] >= threshold or same_class or max(sums[i], density[i]) >= _SECTION_SHARE * most

    # From the last to the first: a heading beside the way stays if anything up to the next heading does.
    titled = dict.fromkeys(way, False)
    for i in range(len(density) - 1, 0, -1):
        up = page.parent[i]
        if up not in way or up == best:
            continue
        if page.tag[i] in _HEADINGS and i not in way:
            if titled[up] and not kept[i]:
                for below in range(i, page.end[i]):
                    kept[below] = True
            titled[up] = kept[i]
        else:
            titled[up] |= kept[i] or i in way
    return kept


def _class(attributes: str) -> str:
    found = _CLASS.search(attributes)
    return found[1].strip("\"' ") if found else ""


def main_text(source: str) -> str:
    """The article of one page: its blocks joined by an empty line."""
    page = _Page(source)
    page.count()
    kept = _content(page)

    blocks, block = [], []
    for i, text in [*page.texts, (0, None)]:
        if text is None:
            words = _SPACE.sub(" ", html.unescape("".join(block))).strip()
            if words:
                blocks.append(words)
            block = []
        elif kept[i]:
            block.append(text)
    return "\n\n".join(blocks)


@F.arrow_udf(T.StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array((main_text(page.as_py()) for page in pages), pa.string())


def article(column: Column) -> Column:
    """The main text of a column of HTML pages."""
    return _main_texts(F.coalesce(column, F.lit("")))
