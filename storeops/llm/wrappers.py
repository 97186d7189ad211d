"""Main text of web pages by wrapper induction.

Pages of a host are made from the same template. Their element trees are aligned by
simple tree matching and merged into one tree per host; where aligned nodes carry the
same text on several different pages the host's template speaks, where the text varies
or only one page has it there may be content. The host's template text is left out on every
page. So are elements whose name, class or role says that they hold something else than
the article, since menus and adverts vary too. If a page marks its article, only what is
in it counts.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterator
from functools import reduce
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeops.session import scratch_path

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
OTHER_TAGS = frozenset(
    "aside button datalist dialog footer form head iframe menu nav noscript object script select style svg template "
    "textarea title".split()
)
# Words in a class, id or role that mark something else than the article.
OTHER_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices "
    "popup promo related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# An opening tag of the key's kind ends an open element of these kinds.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tr": {"td", "th", "tr"}, "option": {"option"},
}
# Deeper elements are not aligned, so their text is never taken for template text.
ALIGNED_DEPTH = 100
SCOPES = frozenset("article aside body div dl footer form header main nav ol section table td th ul".split())


STEPS = 64


class Node:
    """An element, or a run of neighbours with the same label."""

    __slots__ = ("label", "text", "pages", "children", "template", "other", "article")

    def __init__(self, label: str, other: bool = False, article: bool = False):
        self.label, self.other, self.article = label, other, article
        self.text: int | None = 0  # checksum of its own text; None if it varies
        self.pages = (0, 0)  # smallest and largest checksum of the pages that have it
        self.children: list[Node] = []
        self.template = False


class PageParser(HTMLParser):
    """Collects the blocks of a page's text, each with the element that holds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("")
        self.open = [("", self.root)]
        self.blocks: list[tuple[Node, str]] = []
        self.parts: list[str] = []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class stops at unknown keywords."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            node = next(node for _, node in reversed(self.open) if not node.other)
            node.text = zlib.crc32(text.encode("utf-8", "replace"), node.text)
            self.blocks.append((node, text))

    def close_to(self, tags: set[str] | frozenset[str], within: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` is met first."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags:
                if any(open_tag in BLOCKS for open_tag, _ in self.open[depth:]):
                    self.end_block()
                del self.open[depth:]
                return
            if self.open[depth][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.close_to({"p"}, SCOPES)
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in ENDS:
            self.close_to(ENDS[tag], SCOPES - ENDS[tag])
        if tag in VOID or not (tag in BLOCKS or tag in OTHER_TAGS or attrs):
            return
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role", "itemprop"))
        names = set(marks.lower().split())
        words = set(re.split(r"[^a-z0-9]+", marks.lower())) if marks else set()
        above = self.open[-1][1]
        header = tag == "header" and not above.article
        # A class of the article itself may name its topic, such as "related-news".
        telling = tag not in ("body", "article", "main")
        other = above.other or header or tag in OTHER_TAGS or (telling and not words.isdisjoint(OTHER_WORDS))
        if tag not in BLOCKS and not other:
            return
        article = not other and (above.article or tag in ("article", "main") or not names.isdisjoint(("main", "articlebody")))
        node = Node(f"{tag} {marks}".strip(), other, article)
        if len(self.open) <= ALIGNED_DEPTH:
            above.children.append(node)
        self.open.append((tag, node))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.close_to({tag}, frozenset({"article"}) if tag in ("p", "div", "li") else frozenset())

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1].other:
            self.parts.append(data)


def parse(html: str) -> PageParser:
    page = PageParser()
    page.feed(html)
    page.close()
    page.end_block()
    return page


def matches(a: list[Node], b: list[Node]) -> list[tuple[int, int]]:
    """The ordered pairing of two child lists that matches the most nodes in all."""
    if [x.label for x in a] == [x.label for x in b]:
        return [(i, i) for i in range(len(a))]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            pair = best[i + 1][j + 1] + matched(a[i], b[j]) if a[i].label == b[j].label else 0
            best[i][j] = max(best[i + 1][j], best[i][j + 1], pair)
    pairs, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        if best[i][j] == best[i + 1][j]:
            i += 1
        elif best[i][j] == best[i][j + 1]:
            j += 1
        else:
            pairs.append((i, j))
            i, j = i + 1, j + 1
    return pairs


def matched(a: Node, b: Node) -> int:
    return 1 + sum(matched(a.children[i], b.children[j]) for i, j in matches(a.children, b.children))


def merge(a: Node, b: Node) -> Node:
    """One tree with the nodes of both; aligned nodes keep a text only if it is equal."""
    node = Node(a.label)
    node.text = a.text if a.text == b.text else None
    node.pages = a.pages if a.pages == b.pages else (min(a.pages[0], b.pages[0]), max(a.pages[1], b.pages[1]))
    i = j = 0
    for x, y in [*matches(a.children, b.children), (len(a.children), len(b.children))]:
        node.children += a.children[i:x] + b.children[j:y]
        if x < len(a.children):
            node.children.append(merge(a.children[x], b.children[y]))
        i, j = x + 1, y + 1
    return node


def run_text(text: int, further: int) -> int:
    """Checksum of a run of neighbours with one more text."""
    return zlib.crc32(str(further).encode(), text)


def folded(node: Node, pages: tuple[int, int]) -> Node:
    """The tree with each run of equally labelled neighbours made one node."""
    short = Node(node.label)
    short.text, short.pages = node.text, pages
    for child in node.children:
        if child.other:
            continue
        child = folded(child, pages)
        if short.children and short.children[-1].label == child.label:
            last = short.children[-1]
            joined = merge(last, child)
            joined.text = run_text(last.text, child.text)
            short.children[-1] = joined
        else:
            short.children.append(child)
    return short


def page_tree(html: str) -> Node:
    """The folded tree of a page. Pages with the same text count as one page."""
    page = parse(html)
    checksum = xxhash.xxh3_64_intdigest("\n".join(text for _, text in page.blocks).encode("utf-8", "replace"))
    return folded(page.root, (checksum, checksum))


def mark_template(run: list[Node], wrapper: Node) -> None:
    """Mark the nodes of a page whose text several different pages of the host share.

    ``run`` holds the neighbours that ``wrapper`` stands for.
    """
    shared = wrapper.pages[0] != wrapper.pages[1] and wrapper.text == reduce(run_text, (node.text for node in run))
    for node in run:
        node.template = bool(node.text) and shared
        mark_children(node, wrapper)


def mark_children(node: Node, wrapper: Node) -> None:
    runs: list[list[Node]] = []
    for child in node.children:
        if not child.other:
            if runs and runs[-1][0].label == child.label:
                runs[-1].append(child)
            else:
                runs.append([child])
    for i, j in matches([run[0] for run in runs], wrapper.children):
        mark_template(runs[i], wrapper.children[j])


def main_text(html: str, wrapper: Node | None) -> str:
    page = parse(html)
    if wrapper is not None:
        mark_template([page.root], wrapper)
    blocks = [(node, text) for node, text in page.blocks if not node.other]
    if any(node.article for node, _ in blocks):
        blocks = [(node, text) for node, text in blocks if node.article]
    return "\n".join(text for node, text in blocks if not node.template)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The merged tree of each host with two or more pages: (host, wrapper binary).

    ``pages`` has (host, html). Tasks merge their own pages first, and the trees of many
    tasks are merged in two steps, so no task holds more than a part of a large host.
    """

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            trees: dict[str, tuple[int, Node]] = {}
            for host, html in zip(batch["host"], batch["html"]):
                tree = page_tree(html)
                count, merged = trees.get(host, (0, tree))
                trees[host] = count + 1, merge(merged, tree) if count else tree
            rows = [(host, tree.pages[0] % STEPS, count, pickle.dumps(tree)) for host, (count, tree) in trees.items()]
            yield pd.DataFrame(rows, columns=["host", "part", "pages", "wrapper"])

    def whole(parts: pd.DataFrame) -> pd.DataFrame:
        trees = map(pickle.loads, parts["wrapper"])
        merged = next(trees)
        for tree in trees:
            merged = merge(merged, tree)
        return pd.DataFrame({"host": parts["host"][:1], "pages": parts["pages"].sum(), "wrapper": [pickle.dumps(merged)]})

    schema = "host string, pages long, wrapper binary"
    parts = pages.mapInPandas(own, "host string, part int, pages long, wrapper binary")
    wrappers = parts.groupBy("host", "part").applyInPandas(whole, schema).groupBy("host").applyInPandas(whole, schema)
    return wrappers.filter("pages > 1").select("host", "wrapper")


def extract(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: (page_id, url, text, n_chars).

    Blocks are joined by one line break in page order, white space within a block
    becomes one space, and character references are decoded.

    One row comes back per row given. Null and empty pages have an empty text. Pages
    without a host in their URL share one wrapper, as do those with a null URL. What
    several different pages of a host repeat in the same place is template text. Malformed
    markup is read as browsers read it. An empty table gives an empty result.
    """

    @F.pandas_udf("string")
    def text_of(htmls: pd.Series, wrappers: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, None if w is None else pickle.loads(w)) for h, w in zip(htmls, wrappers)], dtype=object)

    rows = pages.select(
        F.col(page_id).alias("page_id"),
        F.col(url).alias("url"),
        F.coalesce(F.col(html).cast("string"), F.lit("")).alias("html"),
        F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host"),
    )
    # Written first: with few hosts Spark sees that the wrappers are small and sends them to
    # the pages; otherwise it splits the pages of large hosts.
    path = scratch_path(pages.sparkSession, "wrappers")
    host_wrappers(rows.select("host", "html")).write.parquet(path)
    joined = rows.join(pages.sparkSession.read.parquet(path), "host", "left")
    texts = joined.select("page_id", "url", text_of("html", "wrapper").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
