"""Main text of web pages, found by comparing each page with its nearest neighbours on the site.

Pages of a host with the same longest line tell the same story and count as one.
They are ordered by URL path, and each is aligned with the nearest different pages
before and after it by the longest common subsequence of their text lines. Lines
that two different pages share belong to the site, not to the page, and are
deleted. The markup helps where lines cannot tell: a line of an article that holds
most of its page goes only if most pages of the host have it, and menus, adverts
and forms go, even where no other page has them.

Only hashes of lines are sorted and compared; whole pages stay where they are read.
"""

from __future__ import annotations

from collections.abc import Callable
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from dunlin.llm.common import row_keys
from dunlin.operators.numbering import free_names, number_rows, staged
from dunlin.sources.tables import table_path

LONGS, FLAGS = T.ArrayType(T.LongType()), T.ArrayType(T.BooleanType())
COPY_SHARE = 0.8  # of a page's characters; a neighbour that shares as much looks like a copy, and the next one is asked
REACH = 4  # pages on either side that are asked; where all look like copies, nothing is deleted
STEP = 128  # lines between the states that an alignment keeps
FEWEST = 3  # different pages of a host from which a line on most of them belongs to the site
BLOCK = 32  # pages of a host that are compared in one go

FURNITURE, FORM, UNKNOWN, MAIN, ARTICLE = range(5)  # what the markup says of a line

# Elements without content, which are never closed.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start and end a line of text.
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table
    tbody td tfoot th thead title tr ul""".split())
# Elements that never hold a page's own text.
SIDE = set("""aside audio button canvas dialog footer head iframe label legend menu nav noscript object script select
    style svg template textarea video""".split())
# Words in class, id or role that mark such an element.
SIDE_WORDS = set("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related share sidebar
    sponsored subscribe widget""".split())
REMARK_WORDS = set("ad ads advert comment comments sponsored".split())  # those that also rule out an article element
# Words that may stand after them in a name.
PLAIN_WORDS = set("""area block bottom box container item items link links list main page primary secondary section site
    slot top unit wrap wrapper""".split())
ABSENT_WORDS = set("has no with without".split())  # these make it the name of something else, as in has-sidebar


class Line(NamedTuple):
    text: str
    mark: int


def side_words(names: str) -> set[str]:
    """Words for furniture at the end of class names: post-comments has one, no-sidebar none.

    Of a name like ``block__element--state`` only the element counts.
    """
    found = set()
    for name in names.split():
        words = name.split("--")[0].split("__")[-1].replace("_", "-").split("-")
        while len(words) > 1 and words[-1] in PLAIN_WORDS:
            words.pop()
        if not ABSENT_WORDS.intersection(words):
            found |= SIDE_WORDS.intersection(words[-1:])
    return found


class LineReader(HTMLParser):
    """Collects the text lines of a page outside its furniture, each with what the markup says of it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.text: list[str] = []
        self.text_mark = UNKNOWN
        self.within: list[tuple[str, int]] = []
        self.depth: dict[str, int] = {}

    def mark(self) -> int:
        return self.within[-1][1] if self.within else UNKNOWN

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append(Line(text, self.text_mark))
        self.text.clear()

    def mark_of(self, tag: str, attributes: list[tuple[str, str | None]]) -> int:
        outer = self.mark()
        if outer == FURNITURE or tag in SIDE or tag == "header" and outer != ARTICLE:
            return FURNITURE
        given = {name: (value or "").lower() for name, value in attributes}
        names = " ".join(given.get(name, "") for name in ("class", "id", "role"))
        words = side_words(names)
        if "hidden" in given or "display:none" in given.get("style", "").replace(" ", ""):
            return FURNITURE
        if tag == "article" or given.get("itemprop") == "articlebody":
            return FURNITURE if words & REMARK_WORDS else ARTICLE
        if tag == "main" or given.get("role") == "main":
            return max(outer, MAIN)
        if words and tag not in ("html", "body"):
            return FURNITURE
        if tag == "form":
            return FORM if outer == UNKNOWN else FURNITURE
        return outer

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            self.leave("p")  # a paragraph ends where another block starts
        elif tag == "br":
            self.handle_data(" ")
        if tag not in VOID:
            self.within.append((tag, self.mark_of(tag, attributes)))
            self.depth[tag] = self.depth.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.leave(tag)

    def leave(self, tag: str) -> None:
        """Close the innermost such element, if any, with all that is open inside it."""
        closed = None
        while self.depth.get(tag) and closed != tag:
            closed, _ = self.within.pop()
            self.depth[closed] -= 1

    def handle_data(self, data: str) -> None:
        if (mark := self.mark()) != FURNITURE:
            self.text_mark = max(mark, self.text_mark) if self.text else mark
            self.text.append(data)


def text_size(lines: list[Line]) -> int:
    return sum(len(line.text) for line in lines)


def read_lines(html: str | None) -> list[Line]:
    """The text lines of a page: references decoded, white space inside a line as one space."""
    reader = LineReader()
    reader.feed(html or "")
    reader.close()
    reader.end_line()
    # Some sites put the whole page into one form, so forms that hold most of the text count.
    outside = [line for line in reader.lines if line.mark != FORM]
    return outside if 2 * text_size(outside) > text_size(reader.lines) else reader.lines


def common_lines(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places in both lists of a longest common subsequence, in order.

    Equal ends are matched at once. For the rest, one whole number per line of
    ``a`` holds as bits at which lines of ``b`` the subsequence does not grow.
    """
    short = min(len(a), len(b))
    head = next((i for i in range(short) if a[i] != b[i]), short)
    tail = next((i for i in range(short - head) if a[-1 - i] != b[-1 - i]), short - head)
    ends = [(i, i) for i in range(head)] + [(len(a) - i, len(b) - i) for i in range(tail, 0, -1)]
    in_a, in_b = set(a[head:len(a) - tail]), set(b[head:len(b) - tail])
    rows = [i for i in range(head, len(a) - tail) if a[i] in in_b]
    columns = [j for j in range(head, len(b) - tail) if b[j] in in_a]
    where: dict[int, int] = {}
    for bit, j in enumerate(columns):
        where[b[j]] = where.get(b[j], 0) | 1 << bit
    flat = (1 << len(columns)) - 1

    def after(level: int, some: list[int]) -> list[int]:
        """The state before and after each of some rows."""
        levels = [level]
        for i in some:
            hit = levels[-1] & where[a[i]]
            levels.append((levels[-1] + hit | levels[-1] - hit) & flat)
        return levels

    kept = [flat]  # the state before every STEP rows; those between are found again on the way back
    for at in range(0, len(rows), STEP):
        kept.append(after(kept[-1], rows[at:at + STEP])[-1])
    found, j = [], len(columns)
    for part in range(len(kept) - 2, -1, -1):
        some = rows[part * STEP:(part + 1) * STEP]
        levels, i = after(kept[part], some), len(some)
        while i and j:
            if levels[i] >> (j - 1) & 1:
                j -= 1
                continue
            i -= 1
            if not levels[i] >> (j - 1) & 1:
                continue
            j -= 1  # the growth began with this line
            found.append((some[i], columns[j]))
    return sorted(ends + found)


def own_lines(lines: list[Line]) -> list[bool]:
    """Which lines are in the article, or else the main part, if that holds most of the text; else none."""
    for least in (ARTICLE, MAIN):
        if 2 * text_size([line for line in lines if line.mark >= least]) > text_size(lines):
            return [line.mark >= least for line in lines]
    return [False] * len(lines)


def line_hash(text: str) -> int:
    return int.from_bytes(xxhash.xxh64_digest(text), "big", signed=True)


def main_text(lines: list[Line], shared: set[int], common: set[int]) -> str:
    """The lines that do not belong to the site, from the hashes of those that neighbours share and most pages have.

    Lines on most pages are deleted inside an article only, and not if they are most of it.
    """
    if not shared and not common:
        return "\n".join(line.text for line in lines)
    marked = [(line, own, line_hash(line.text)) for line, own in zip(lines, own_lines(lines))]
    inside = [line for line, own, _ in marked if own]
    if 2 * text_size([line for line, own, key in marked if own and key in common]) > text_size(inside):
        common = set()
    return "\n".join(line.text for line, own, key in marked if key not in (common if own else shared))


@pandas_udf(T.StructType([T.StructField("hashes", LONGS), T.StructField("chars", LONGS), T.StructField("own", FLAGS)]))
def hashed_lines(pages: pd.Series) -> pd.DataFrame:
    found = [read_lines(html) for html in pages]
    return pd.DataFrame({
        "hashes": [[line_hash(line.text) for line in lines] for lines in found],
        "chars": [[len(line.text) for line in lines] for lines in found],
        "own": [own_lines(lines) for lines in found]})


def is_copied(page, places: set[int]) -> bool:
    """Whether the places hold nearly all of a page, or of its own lines."""
    whole, own = range(len(page["chars"])), [i for i, own in enumerate(page["own"]) if own]
    size = lambda part: sum(page["chars"][i] for i in part)
    return any(part and size(places.intersection(part)) >= COPY_SHARE * size(part) for part in (whole, own))


def site_places(pages: list, at: int, shared: Callable[[int, int], set[int]]) -> set[int]:
    """Places of the lines that page ``at`` shares with the nearest different page on either side.

    A page that holds nearly all of this one may be a collection with its story,
    or this one is hardly more than site lines. Then what all such pages share
    with it counts, if there are two at least.
    """
    found, larger = set(), []
    for step in (-1, 1):
        for other in range(at + step, at + step * (REACH + 1), step):
            if not 0 <= other < len(pages):
                break
            places = shared(at, other)
            if is_copied(pages[other], shared(other, at)):
                continue
            if not is_copied(pages[at], places):
                found |= places
                break
            larger.append(places)
    return found or (set.intersection(*larger) if len(larger) > 1 else set())


@pandas_udf(T.ArrayType(LONGS))
def shared_lines(blocks: pd.Series) -> pd.Series:
    """Per page of a block, the hashes of its lines that different pages share."""
    def compare(pages) -> list[list[int]]:
        hashes, known = [[int(x) for x in page["hashes"]] for page in pages], {}

        def shared(a: int, b: int) -> set[int]:
            if (a, b) not in known:
                pairs = common_lines(hashes[a], hashes[b])
                known[a, b], known[b, a] = {i for i, _ in pairs}, {j for _, j in pairs}
            return known[a, b]

        return [sorted({hashes[at][i] for i in site_places(pages, at, shared)}) for at in range(len(pages))]

    return pd.Series([compare(pages) for pages in blocks])


@pandas_udf(T.StringType())
def extracted_text(pages: pd.Series, shared: pd.Series, common: pd.Series) -> pd.Series:
    known = lambda hashes: set() if hashes is None else {int(x) for x in hashes}
    return pd.Series([main_text(read_lines(html), known(some), known(most)) for html, some, most in zip(pages, shared, common)], dtype="object")


def common_lines_of_hosts(groups: DataFrame) -> DataFrame:
    """Per host, the lines that more than half of its different pages have; there are at most twice as many as a page has."""
    lines = groups.select("host", F.explode(F.array_distinct("lines.hashes")).alias("line")).groupBy("host", "line").agg(F.count("*").alias("pages"))
    sizes = groups.groupBy(F.col("host").alias("of")).agg(F.count("*").alias("size")).where(F.col("size") >= FEWEST)
    most = lines.join(sizes, F.col("host") == F.col("of")).where(2 * F.col("pages") > F.col("size"))
    return most.groupBy("host").agg(F.collect_list("line").alias("common"))


def site_lines(df: DataFrame, key: str, url: str, html: str) -> DataFrame:
    """Hashes of lines that belong to the site: ``key_hash``, ``text_hash`` of the page, ``shared`` and ``common``.

    Pages without such lines have no row. Pages of a host with the same longest
    line are compared once, at the first path that has it, and all get the result.
    """
    by_key, by_text = row_keys(key, html)
    part = lambda group: F.coalesce(F.regexp_extract(url, r"^[^:/?#]+://([^/?#]*)([^?#]*)", group), F.lit(""))
    pages = df.select(F.lower(part(1)).alias("host"), part(2).alias("path"), by_key.alias("key_hash"),
                      by_text.alias("text_hash"), hashed_lines(html).alias("lines"))
    pages = staged(pages, "hashed-lines").where(F.size("lines.hashes") > 0)
    longest = F.array_max(F.arrays_zip(F.col("lines.chars").alias("chars"), F.col("lines.hashes").alias("hashes")))
    pages = pages.withColumn("group", longest["hashes"])
    groups = pages.groupBy("host", "group").agg(F.min(F.struct("path", F.xxhash64("lines.hashes").alias("hash"), "lines")).alias("first"))
    groups = staged(groups.select("host", "group", "first.path", "first.lines"), "line-groups")  # or the sort would group all pages twice
    placed = number_rows(groups, ["host"], ["path", "group"], "place", "page-lines")
    block = lambda place: F.floor(place / BLOCK)
    page = F.struct("place", "group", "lines.hashes", "lines.chars", "lines.own")
    around = F.sequence(block(F.greatest(F.col("place") - REACH, F.lit(0))), block(F.col("place") + REACH))
    blocks = (placed.select("host", F.explode(around).alias("block"), page.alias("page"))
              .groupBy("host", "block").agg(F.array_sort(F.collect_list("page")).alias("pages")))
    found = blocks.select("host", "block", F.explode(F.arrays_zip("pages", shared_lines("pages").alias("shared"))).alias("found"))
    found = found.where((block(F.col("found.pages.place")) == F.col("block")) & (F.size("found.shared") > 0)).select(
        "host", "found.pages.group", "found.shared")
    common = staged(common_lines_of_hosts(groups), "common-lines")
    return (pages.select("host", "group", "key_hash", "text_hash").join(staged(found, "shared-lines"), ["host", "group"], "left")
            .join(common, "host", "left").where("shared is not null or common is not null")
            .groupBy("key_hash", "text_hash").agg(F.max("shared").alias("shared"), F.max("common").alias("common")))


def extract_text(df: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                 name: str = "text") -> DataFrame:
    """Add ``name``: the main text of each page, its lines joined by newlines.

    A null or empty page, or one without text of its own, gets an empty text.
    A null URL counts as a host of its own. An input column called ``name`` is replaced.
    """
    by_key, by_text = row_keys(key, html)
    a, b, shared, common = free_names(df, "_key_hash", "_text_hash", "_shared", "_common")
    lines = staged(site_lines(df, key, url, html), "site-lines").toDF(a, b, shared, common)
    return (df.withColumns({a: by_key, b: by_text}).join(lines, [a, b], "left")
            .withColumn(name, extracted_text(html, shared, common)).drop(a, b, shared, common))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, with its length in characters."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
