"""Main text of web pages, by comparing each page with its neighbour on the same site.

A page and the page with the nearest URL on its host share their template.  Both are read as
lines, one for each block of text, and aligned by longest common subsequence; what they share
is template and goes.  Words alone would fail in two ways, so the markup has a say: menus,
footers, adverts and the like are compared by their place, since their words change from page
to page, and lines inside the page's article are never deleted, since copies of an article on
two URLs share all of it.  A marked menu or advert that finds no counterpart goes as well.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from feedmerge.llm.url_templates import host_and_path
from feedmerge.sinks.shipping import ship_packages
from feedmerge.sinks.workspace import ensure_checkpoint_dir

#: Elements whose text no reader sees as text.
HIDDEN = frozenset("head script style noscript template iframe object svg canvas select option button textarea".split())
#: Elements that hold template parts.
TEMPLATE = frozenset("nav header footer aside form menu dialog".split())
#: Words in a class, id or role that mark template parts.
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header menu modal nav "
    "navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe widget".split())
#: Elements within a line of text; every other element begins a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
#: What follows the host, with the query: on many sites only that tells pages apart.
ADDRESS = r"(?s)^.*?://[^/?#]*([^#]*)"
#: Paths sampled for each range of a large host, about.
SAMPLED = 50

PAGE = StructType([
    StructField("texts", ArrayType(StringType())), StructField("places", ArrayType(IntegerType())),
    StructField("fixed", BooleanType()), StructField("keys", ArrayType(LongType())),
])


class PageLines(HTMLParser):
    """Collects ``(text, in article, template place or "")`` for each block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool, str]] = []
        self.open: list[tuple[str, str, bool]] = []  # tag, what it is (hidden, article, a template place or ""), marked by its tag
        self.places: list[str] = []  # template places among the open tags
        self.tags: Counter[str] = Counter()  # of the open tags, so that no tag has to look through them all
        self.kinds: Counter[str] = Counter()
        self.text: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text and not self.kinds["hidden"]:
            self.lines.append((text, self.kinds["article"] > 0, self.places[0] if self.places else ""))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        marks = {w for k, v in attrs if k in ("class", "id", "role") and v for w in v.lower().replace("-", " ").replace("_", " ").split()} & MARKS
        if tag not in INLINE or marks:
            self.end_block()
        elif tag in ("br", "wbr"):
            self.text.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE and self.tags["p"]:
            self.pop_to("p")  # a paragraph ends where the next block begins
        if tag in HIDDEN:
            kind = "hidden"
        elif tag in ARTICLE:
            kind = "article"
        elif tag in TEMPLATE:
            kind = tag
        else:
            kind = min(marks) if marks and tag not in ("html", "body") else ""
        self.open.append((tag, kind, bool(marks)))
        self.tags[tag] += 1
        self.kinds[kind] += 1
        if kind not in ("", "hidden", "article"):
            self.places.append(kind)

    def pop_to(self, tag: str) -> bool:
        """Close tags up to the last open ``tag``; whether that one was marked."""
        while True:
            closed, kind, marked = self.open.pop()
            self.tags[closed] -= 1
            self.kinds[kind] -= 1
            if kind not in ("", "hidden", "article"):
                self.places.pop()
            if closed == tag:
                return marked

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        elif self.tags[tag] and next(marked for t, _, marked in reversed(self.open) if t == tag):
            self.end_block()
        if self.tags[tag]:
            self.pop_to(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool, str]]:
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.lines


def line_keys(lines: list[tuple[str, bool, str]]) -> list[int]:
    """What lines are compared by: a template part's place or else the words, and which time it comes."""
    seen: Counter[str] = Counter()
    keys = []
    for text, _, place in lines:
        what = f"<{place}>" if place else text
        keys.append(xxhash.xxh64_intdigest(f"{seen[what]} {what}") - (1 << 63))
        seen[what] += 1
    return keys


def shared_lines(own: list[int], other: list[int]) -> set[int]:
    """Places in ``own`` of a longest common subsequence; keys are unique within a page."""
    place = {key: j for j, key in enumerate(other)}
    common = [(i, place[key]) for i, key in enumerate(own) if key in place]
    tails: list[int] = []
    ends: list[int] = []
    before = [-1] * len(common)
    for k, (_, j) in enumerate(common):  # longest run of rising places
        at = bisect_left(tails, j)
        tails[at:at + 1] = [j]
        ends[at:at + 1] = [k]
        before[k] = ends[at - 1] if at else -1
    found, k = set(), ends[-1] if ends else -1
    while k >= 0:
        found.add(common[k][0])
        k = before[k]
    return found


def main_text(texts: list[str], places: list[int], fixed: bool, keys: list[int], neighbour: list[int] | None) -> str:
    """The lines that are left: all of an article's, or of a page without one those not shared."""
    shared = set() if fixed or neighbour is None else shared_lines(keys, neighbour)
    return "\n".join(t for t, at in zip(texts, places) if at not in shared)


@F.pandas_udf(PAGE)
def _read_page(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        rows = []
        for html in pages:
            lines = page_lines(html)
            fixed = any(article and not place for _, article, place in lines)
            left = [(text, i) for i, (text, article, place) in enumerate(lines) if not place and (article or not fixed)]
            rows.append(([t for t, _ in left], [i for _, i in left], fixed, line_keys(lines)))
        yield pd.DataFrame(rows, columns=["texts", "places", "fixed", "keys"])


@F.pandas_udf(StringType())
def _compare(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
    for columns in batches:
        out = []
        for texts, places, fixed, keys, path, before, after, keys_before, keys_after in zip(*columns):
            near = [(len(os.path.commonprefix([path, p])), k) for p, k in ((before, keys_before), (after, keys_after)) if p is not None]
            out.append(main_text(texts, places, fixed, list(keys), list(max(near, key=lambda n: n[0])[1]) if near else None))
        yield pd.Series(out, dtype="object")


def _ranges(pages: DataFrame, host: Column, path: Column, most_hosts: int, pages_per_block: int) -> DataFrame:
    """``(_big, _cuts, _lasts)`` of hosts so large that one task should not sort them whole.

    ``_cuts`` are the paths at which a new range of the host's sorted paths begins, ``_lasts`` the
    last path of each range.  Only hosts with more than one in ``most_hosts`` of all pages are
    cut, so their list is bounded.  A sample places the cuts; results don't depend on where they are.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    urls = pages.select(host.alias("_big"), path.alias("_at"))
    most = max(pages_per_block, urls.count() // most_hosts)
    sizes = urls.groupBy("_big").agg(F.ceil(F.count("*") / most).cast("int").alias("_parts")).filter("_parts > 1")
    sample = urls.join(F.broadcast(sizes), "_big").filter(F.pmod(F.xxhash64("_at"), F.lit(most)) < SAMPLED)
    paths = sample.groupBy("_big", "_parts").agg(F.sort_array(F.collect_set("_at")).alias("_paths"))
    cuts = F.transform(F.sequence(F.lit(1), F.col("_parts") - 1), lambda i: F.get("_paths", F.floor(i * F.size("_paths") / F.col("_parts")).cast("int")))
    large = paths.select("_big", F.array_distinct(cuts).alias("_cuts")).checkpoint()
    ends = urls.join(F.broadcast(large), "_big").groupBy("_big", _range_of(F.col("_at")).alias("_block")).agg(F.max("_at").alias("_last"))
    return large.join(ends.groupBy("_big").agg(F.collect_list("_last").alias("_lasts")), "_big")


def _range_of(path: Column) -> Column:
    return F.size(F.filter(F.coalesce("_cuts", F.array().cast("array<string>")), lambda cut: cut <= path))


def _block(pages: DataFrame, host: Column, path: Column, most_hosts: int, pages_per_block: int) -> DataFrame:
    """``pages`` with ``_blocks``: the range of its host that a page is in, and those it visits.

    Pages at the edge of a range visit the range beside it, so every page there meets its neighbour.
    """
    def place(block: Column, guest: bool) -> Column:
        return F.struct(block.alias("_block"), F.lit(guest).alias("_guest"))

    own = _range_of(path)
    blocks = F.array(
        place(own, False), F.when(F.array_contains("_cuts", path), place(own - 1, True)), F.when(F.array_contains("_lasts", path), place(own + 1, True)))
    ranges = _ranges(pages, host, path, most_hosts, pages_per_block)
    return pages.join(F.broadcast(ranges), host == F.col("_big"), "left").withColumn("_blocks", F.array_compact(blocks)).drop("_big", "_cuts", "_lasts")


def extract_text(
    pages: DataFrame, url_col: str = "url", html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url"), most_hosts: int = 1000,
    pages_per_block: int = 1000,
) -> DataFrame:
    """The ``keep`` columns and ``text``, the page's main text, one block a line.

    Every row gives a row, repeated ones too.  NULL and empty pages, and pages of template only,
    give an empty text.  A page alone on its host, or without a host, keeps every line that its
    markup does not mark as template.  Very large hosts are sorted in ranges, with the same result.
    """
    ship_packages(pages.sparkSession, "feedmerge")
    host, _ = host_and_path(F.col("_url"))
    path = F.regexp_extract(F.coalesce("_url", F.lit("")), ADDRESS, 1)
    slim = pages.select(F.struct(*keep).alias("_keep"), F.col(url_col).alias("_url"), F.col(html_col).alias("_html"))
    blocks = _block(slim, host, path, most_hosts, pages_per_block)
    read = blocks.select("_keep", "_blocks", host.alias("_host"), path.alias("_path"), _read_page("_html").alias("_page"))
    texts = F.when(~F.col("_guest"), F.col("_page.texts"))  # a visitor is only compared with
    read = read.select("*", F.inline_outer("_blocks")).withColumn("_texts", texts)
    near = Window.partitionBy("_host", "_block").orderBy("_path", F.xxhash64("_page.keys"))
    sited = F.col("_host") != ""
    paired = read.select("_keep", "_path", "_page", "_texts", "_guest", *[
        F.when(sited, move(c).over(near)).alias(f"_{name}_{side}")
        for side, move in (("before", F.lag), ("after", F.lead)) for name, c in (("path", "_path"), ("keys", "_page.keys"))
    ]).filter(~F.col("_guest"))
    text = _compare("_texts", "_page.places", "_page.fixed", "_page.keys", "_path", "_path_before", "_path_after", "_keys_before", "_keys_after")
    return paired.select("_keep.*", text.alias("text"))
