"""Main text of web pages, without what surrounds it.

Markup says what a page's text may be: text in an article, not text in menus, footers, adverts,
forms, comments and the like. What it leaves open is settled by the page's host: every block of
a page without an article, and blocks of an article that the page also shows around it. The
words of many pages of a host form one stream, whose sorted suffixes show every run of words
that distinct pages share, copies of an article being one page. Such runs are the host's
boilerplate. Ordinary phrases can be as short, so a text loses only blocks that consist of
such runs from their first word to their last, and only if many pages have them; an article
loses only notices that a good part of the host's articles have in them and around them.
"""

from __future__ import annotations

import collections
import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Set
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that a run must have to count as boilerplate when distinct pages share it.
RUN = 4
#: Distinct pages that must have a block before it is cut from a text. On hosts with few pages
#: a tenth of them is enough, but at least two; paragraphs, which such pages may quote, stay there.
MANY = 10
#: Part of the host's articles that must also have a block before it is cut from an article.
NOTICE_SHARE = 0.1
#: Pages of a host whose suffixes are sorted together. A larger host is dealt into several such
#: groups, which then tell each other their runs.
GROUP_PAGES, MOST_LARGE_HOSTS = 2_000, 100_000

UNSEEN = "script|style|noscript|template|iframe|svg|textarea|title"
DROPPED = {"nav", "footer", "aside", "form", "select", "button", "dialog", "menu", "head"}
#: Elements that start and end a block of text.
BLOCKS = {"address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p",
          "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | DROPPED
ARTICLES = {"article", "main"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that may go without an end tag: those that the next one ends, and the element around them all.
ITEMS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"})}
#: Parts of a class, id or role that mark an element as no part of the text, and parts that turn the meaning.
MARKS = re.compile(r"ads?|advert.*|sponsor.*|promo.*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|"
                   r"sidebar|menu|navbar|nav|navigation|breadcrumbs?|comments?|replies|disqus|share|social|related|footer|"
                   r"complementary|contentinfo")
TURNED = {"no", "non", "not", "has", "have", "with", "without"}
HEADERS = {"header", "site-header", "masthead"}
NAMES = re.compile("(?:class|id|role)\\s*=", re.I)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""")
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({UNSEEN})\b[^>]*+>.*?(?:</\1\s*>|\Z)"
                   r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*')*+>|[^>]*+>)|<[!?/][^>]*+>""", re.S | re.I)

ARTICLE, OPEN, OUTSIDE, PARAGRAPH = 0, 1, 2, 3
BY_NAME, BY_CLASS = 1, 2


@lru_cache(10_000)
def _marked(names: str) -> bool:
    """Whether one of the blank-separated names says that its element is no part of the text."""
    parts = [re.split("[^a-z]+", name) for name in names.split()]
    return any(any(map(MARKS.fullmatch, p)) and TURNED.isdisjoint(p) for p in parts)


def _mark(name: str, attributes: str, in_article: bool) -> int:
    """Whether an element is left out, by its name or by its class, id or role."""
    if name in ("html", "body", "main"):
        return 0
    if name in DROPPED or name == "header" and not in_article:
        return BY_NAME
    for key, *value in ATTRIBUTE.findall(attributes) if NAMES.search(attributes) else ():
        if key.lower() in ("class", "id", "role"):
            names = "".join(value).lower()
            if _marked(names) or not in_article and not HEADERS.isdisjoint(names.split()):
                return BY_CLASS
    return 0


class Page:
    """The tags of a page, its articles and the stretches that are left out, by position in the html.

    Elements end where browsers end them: at their end tag, at that of an element around them
    or, for paragraphs, list items and table cells, at the next one. Where an element to be
    left out lacks a needed end tag, it can't be known how much it was meant to hold. It is
    taken to end at the next block, or, if the page itself breaks off or the element is a menu,
    footer or the like, where the page's first article starts.
    """

    def __init__(self, html: str):
        self.html = html
        self.tags: list[tuple[int, int, str, bool]] = []  # start, end, name, whether it is a start tag
        self.articles: list[tuple[int, int]] = []
        self.dropped: list[tuple[int, int, int]] = []
        self._open: list[tuple[str, int, int]] = []  # name, start and mark of every open element
        self._blocks: list[int] = []
        self._in_articles = self._in_marked = 0  # open articles, open marked elements within a block
        unsure = []
        for token in TOKEN.finditer(html):
            name = (token[3] or "").lower()
            start = token.start()
            self.tags.append((start, token.end(), name, not token[2]))
            if not name or name in VOID:
                continue
            if token[2]:
                self._end(name, start, unsure)
            else:
                self._start(name, start, token[4], unsure)
        self._close(0, len(html), unsure, own=False, broken_off=True)
        first = [min(self.articles)[0]] if self.articles else []
        for start, end, mark, at_block in unsure:
            stops = self._blocks if at_block else first
            i = bisect_right(stops, start)
            self.dropped.append((start, min(end, stops[i]) if i < len(stops) else end, mark))

    def _start(self, name: str, start: int, attributes: str, unsure: list) -> None:
        if name in BLOCKS:
            self._blocks.append(start)
            if self._open and (i := self._find({"p"}, BLOCKS)) is not None:
                self._close(i, start, unsure)
        if name in ITEMS:
            same, around = ITEMS[name]
            if (i := self._find(same, around | ARTICLES)) is not None:
                self._close(i, start, unsure)
        if attributes.endswith("/>"):
            return
        mark = _mark(name, attributes, self._in_articles > 0)
        if name in BLOCKS or mark or self._in_marked:  # other elements change nothing
            self._open.append((name, start, mark))
            self._in_articles += name in ARTICLES
            self._in_marked += mark > 0 and name not in BLOCKS

    def _end(self, name: str, start: int, unsure: list) -> None:
        # A stray end tag doesn't end the article, cell or, if it formats text, the block that it stands in.
        walls = BLOCKS if name == "p" or name not in BLOCKS else ARTICLES | {"td", "th"} if name == "div" else set()
        if (i := self._find({name}, ITEMS[name][1] if name in ITEMS else walls)) is not None:
            self._close(i, start, unsure)

    def _find(self, names: Set[str], walls: Set[str]) -> int | None:
        """The innermost open element of these names that is not outside one of ``walls``."""
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] in names:
                return i
            if self._open[i][0] in walls:
                return None
        return None

    def _close(self, first: int, end: int, unsure: list, own: bool = True, broken_off: bool = False) -> None:
        """End the open elements from ``first`` on; only that one may have its ``own`` end."""
        for i, (name, start, mark) in enumerate(self._open[first:]):
            self._in_marked -= mark > 0 and name not in BLOCKS
            if name in ARTICLES:
                self._in_articles -= 1
                self.articles.append((start, end))
            if mark and (own and i == 0 or name == "p" or name in ITEMS):
                self.dropped.append((start, end, mark))
            elif mark:
                unsure.append((start, end, mark, mark == BY_CLASS and not broken_off))
        del self._open[first:]

    def blocks(self, dropped: list[tuple[int, int, int]]) -> list[tuple[int, str]]:
        """The blocks of text in order, with their kinds, if these stretches are left out."""
        change = collections.defaultdict(lambda: [0, 0])
        for spans, side in ((dropped, 0), (self.articles, 1)):
            for start, end, *_ in spans:
                change[start][side] += 1
                change[end][side] -= 1
        found: list[tuple[int, str]] = []
        parts: tuple[list[str], list[str]] = ([], [])  # text that may be kept, and text left out within its block
        left_out = article = at = 0
        paragraph = False
        for start, end, name, starts in [*self.tags, (len(self.html), len(self.html), "html", False)]:
            if start > at:
                parts[left_out > 0].append(self.html[at:start])
            at = end
            if name == "br":
                parts[left_out > 0].append(" ")
            elif name in BLOCKS:
                for kind, part in zip((ARTICLE if article else PARAGRAPH if paragraph else OPEN, OUTSIDE), parts):
                    if part and (text := " ".join(unescape("".join(part)).split())):
                        found.append((kind, text))
                    part.clear()
                paragraph = starts and name == "p"
            if start in change:
                left_out += change[start][0]
                article += change[start][1]
        return found


def blocks_of(html: str) -> list[tuple[int, str]]:
    """The page's blocks of text in order: in an article, outside the text, or left open (paragraphs apart)."""
    page = Page(html)
    found = page.blocks(page.dropped)
    if page.articles and all(kind == OUTSIDE for kind, _ in found):
        # A class named for a layout, such as one with a sidebar, may lie around the article itself.
        around = [d for d in page.dropped if d[2] == BY_CLASS and any(d[0] < a < d[1] for a, _ in page.articles)]
        found = page.blocks([d for d in page.dropped if d not in around]) if around else found
    return found


def count_runs(pages: list[list[str]], own: list[str] | None = None, run: int = RUN,
               known: Mapping[str, int] | None = None) -> list[np.ndarray]:
    """For each page's words, how many distinct pages have the run of ``run`` words that starts there.

    The pages are laid end to end and their suffixes sorted by as many words as a run needs.
    Suffixes that agree so far lie together. Pages with the same ``own`` text, or without it
    the same words throughout, count as one. ``known`` has counts from elsewhere for some runs,
    words joined by blanks; the larger count holds.
    """
    names: dict[str, int] = {}
    sizes = np.array([len(p) + 1 for p in pages])
    stream = np.fromiter((x for i, p in enumerate(pages) for x in (
        *(names.setdefault(w, len(names) + 1) for w in p), -1 - i)), np.int64)
    same: dict[object, int] = {}
    page = np.repeat([same.setdefault(p, i) for i, p in enumerate(own or map(tuple, pages))], sizes)
    rank = np.unique(stream, return_inverse=True)[1]
    reach = 1
    while reach < run:  # ranks by twice as many words each time, or as many as are needed
        step = min(reach, run - reach)
        next_ = np.concatenate([rank[step:], np.zeros(step, np.int64)])
        rank = np.unique(rank * (len(stream) + 1) + next_, return_inverse=True)[1]
        reach += step
    counts = np.bincount(np.unique(rank * len(pages) + page) // len(pages))
    if known:
        words = [w for p in pages for w in (*p, "\n\n")]  # no known run has two line feeds
        first = np.unique(rank, return_index=True)[1]
        counts = np.maximum(counts, [known.get(" ".join(words[i:i + run]), 0) for i in first.tolist()])
    return [c[:-1] for c in np.split(counts[rank], np.cumsum(sizes)[:-1])]


def shared_words(pages: list[list[str]], own: list[str] | None = None, run: int = RUN,
                 known: Mapping[str, int] | None = None) -> list[np.ndarray]:
    """For each page's words, which lie in a run of ``run`` words or more that another page has."""
    found = []
    for counts in count_runs(pages, own, run, known):
        starts = counts > 1
        covered = starts.copy()
        for i in range(1, run):
            covered[i:] |= starts[:-i]
        found.append(covered)
    return found


def _digest(text: str) -> str:
    return blake2b(text.encode(), digest_size=16).hexdigest()


def bordered(block: str) -> list[str]:
    """The block's words, the first and last marked as such, and as many more as a run needs."""
    words = f"\n{block}\n".split(" ")
    return words + ["\n"] * (RUN - len(words))


def repeated_in_article(article: list[str], rest: list[str]) -> list[str]:
    """The article's blocks of a run or more that the page also shows around it, every word marked."""
    around = f" {' '.join(rest)} "
    return ["\t" + b.replace(" ", " \t") for b in article if b.count(" ") >= RUN - 1 and f" {b} " in around]


def runs_in(pages: list[list[str]], own: list[str], run: int = RUN) -> dict[str, set[str]]:
    """Every run of ``run`` words, within and across blocks, with up to MANY distinct pages that have it.

    Runs that articles repeat have all such pages.
    """
    found: dict[str, set[str]] = {}
    for blocks, page in zip(pages, own):
        for words in ([w for b in blocks for w in b.split(" ")], [w for b in blocks for w in bordered(b)]):
            for i in range(len(words) - run + 1):
                part = " ".join(words[i:i + run])
                has = found.setdefault(part, set())
                if len(has) < MANY or "\t" in part:
                    has.add(page)
    return found


def extract_text(pages: DataFrame, *, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page, blocks joined by line feeds.

    Returns ``page_id``, ``url``, ``text``, ``n_chars`` and ``n_boilerplate``, the words
    outside the page's article that pages of its host with other articles share. Null and empty html give
    an empty text. Repeated rows stay. Pages without a url form a host of their own. Other
    columns are left out. ``pages`` is read several times and has to be the same each time.
    """
    rows = pages.select(F.col(page_id).alias("_id"), F.col(url).alias("_url"), F.col(html).alias("_html"),
                        F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[^/]*//([^/?#]*)", 1)), F.lit("")).alias("_host"),
                        F.xxhash64(page_id, url, html).alias("_key"))
    # At most MOST_LARGE_HOSTS hosts can hold more than this many of all pages.
    group = max(GROUP_PAGES, rows.count() // MOST_LARGE_HOSTS)
    large = {h: -(-n // group) for h, n in rows.groupBy("_host").count().where(F.col("count") > group).collect()}
    ids = rows.select("_id", "_url").schema.simpleString()[len("struct<"):-1]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page, host, key in zip(*(batch.column(c).to_pylist() for c in (2, 3, 4))):
                blocks = blocks_of(page or "")
                article = [t for kind, t in blocks if kind == ARTICLE]
                rest = [t for kind, t in blocks if kind != ARTICLE]
                kept = [OUTSIDE if article else kind for kind, _ in blocks if kind != ARTICLE]
                own = article or [t for kind, t in blocks if kind != OUTSIDE] or rest
                open_ = repeated_in_article(article, rest)
                out.append((key % large.get(host, 1), "\n".join(article), rest + open_, kept + [ARTICLE] * len(open_),
                            _digest("\n".join(own))))
            lane, article, rest, kept, own = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3), pa.array(lane, pa.int64()), pa.array(article, pa.string()),
                 pa.array(rest, pa.list_(pa.string())), pa.array(kept, pa.list_(pa.int32())), pa.array(own, pa.string())],
                ["_id", "_url", "_host", "_lane", "text", "rest", "kept", "own"])

    def parse_large(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hosts = pa.array(large, pa.string())
        return parse(b.filter(pc.is_in(b.column(3), value_set=hosts)) for b in batches)

    def list_runs(table: pa.Table) -> pa.Table:
        own = table["own"].to_pylist()
        runs = {**runs_in(table["rest"].to_pylist(), own), "\t": set(own)}  # the last stands for all pages
        return pa.table([pa.array([table["_host"][0].as_py()] * len(runs), pa.string()),
                         pa.array([table["_lane"][0].as_py()] * len(runs), pa.int64()),
                         pa.array(list(runs), pa.string()), pa.array(map(len, runs.values()), pa.int64()),
                         pa.array([[] if "\t" in run else list(p) for run, p in runs.items()], pa.list_(pa.string()))],
                        ["_host", "_lane", "run", "n", "pages"])

    def settle(table: pa.Table, elsewhere: pa.Table) -> pa.Table:
        rest, kinds, own, texts = (table[c].to_pylist() for c in ("rest", "kept", "own", "text"))
        known = dict(zip(elsewhere["run"].to_pylist(), elsewhere["n"].to_pylist()))
        shared = shared_words([[w for b, kind in zip(*page) if kind != ARTICLE for w in b.split(" ")] for page in zip(rest, kinds)],
                              own, known=known)
        if any(kind != OUTSIDE for page in kinds for kind in page):
            least = MANY if table["_host"][0].as_py() in large else min(MANY, max(2, -(-len(set(own)) // 10)))
            articles = known.get("\t", len(set(own)))
            needed = {OPEN: least, PARAGRAPH: MANY, ARTICLE: max(MANY, NOTICE_SHARE * articles)}
            counts = count_runs([[w for b in blocks for w in bordered(b)] for blocks in rest], own, known=known)
            for i, page in enumerate(kinds):
                if all(kind == OUTSIDE for kind in page):
                    continue
                left, cut, at = [], set(), 0
                for block, kind in zip(rest[i], page):
                    end = at + max(RUN, block.count(" ") + 1)
                    repeated = kind != OUTSIDE and counts[i][at:end - RUN + 1].min() >= needed[kind]
                    if repeated and kind == ARTICLE:
                        cut.add(block.replace("\t", ""))
                    elif not repeated and kind != OUTSIDE:
                        left.append(block)
                    at = end
                texts[i] = "\n".join([b for b in texts[i].split("\n") if b not in cut] if texts[i] else left)
        return pa.table([table["_id"], table["_url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64()),
                         pa.array([int(s.sum()) for s in shared], pa.int64())],
                        ["_id", "_url", "text", "n_chars", "n_boilerplate"])

    parsed_as = f"{ids}, _host string, _lane long, text string, rest array<string>, kept array<int>, own string"
    # Runs that pages in several groups of a large host have, for each of these groups. What articles
    # repeat is weighed against all articles, so there it is enough to count copies once in each group.
    listed = rows.where(F.lit(bool(large))).mapInArrow(parse_large, parsed_as).select("_host", "_lane", "rest", "own").groupBy(
        "_host", "_lane").applyInArrow(list_runs, "_host string, _lane long, run string, n long, pages array<string>")
    across = listed.groupBy("_host", "run").agg(
        F.when(F.col("run").contains("\t"), F.sum("n")).otherwise(
            F.size(F.array_distinct(F.flatten(F.collect_list("pages"))))).alias("n"), F.collect_list("_lane").alias("lanes")).where(
        (F.size("lanes") > 1) & (F.col("n") >= F.when(F.col("run").rlike("[\n\t]"), MANY).otherwise(2))).select(
        "_host", F.explode("lanes").alias("_lane"), "run", "n")
    settled = rows.mapInArrow(parse, parsed_as).groupBy("_host", "_lane").cogroup(across.groupBy("_host", "_lane")).applyInArrow(
        settle, f"{ids}, text string, n_chars long, n_boilerplate long")
    return settled.withColumnsRenamed({"_id": page_id, "_url": url})
