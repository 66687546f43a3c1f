"""The main text of web pages, without what their sites repeat around it.

Each page is parsed into elements.  Elements that declare themselves as
navigation, advertising and the like are left out, and so is all outside a page's
article, if it has one.  Every remaining element is hashed with all it contains.
Spark counts the hashes per host, and elements that recur on a large share of
their host's pages are its template and are deleted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import bounded_broadcast, ship_package

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that never hold a page's own text.
OTHER = frozenset("""aside button canvas datalist dialog footer form head iframe input label math menu nav noscript object
option script select style svg template textarea title video audio""".split())
#: Words in a class, id or role that tell the same of any element.
TELLING = frozenset("""ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disqus footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice notices
pagination pager popup promo related replies reply respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: A start tag ends these open elements, if they are nearer than the elements after the bar.
IMPLIED = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
           "option": ({"option"}, {"select"})}
PARAGRAPH_SCOPE = frozenset("table td th button caption object".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class _Element:
    __slots__ = ("tag", "digest", "first", "dropped", "main")

    def __init__(self, tag: str, first: int, dropped: bool, main: bool):
        self.tag, self.first, self.dropped, self.main = tag, first, dropped, main
        self.digest = xxhash.xxh64(tag.encode())


class PageParser(HTMLParser):
    """Collects a page's blocks of text, each with the hashes of the elements around it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", 0, False, False)]
        self.pieces: list[str] = []
        self.texts: list[str] = []
        self.around: list[list[int]] = []
        self.in_main: list[bool] = []

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            self.pieces.clear()
            if text:
                self.texts.append(text)
                self.around.append([])
                self.in_main.append(self.open[-1].main)

    def close_last(self) -> None:
        one = self.open[-1]
        if one.tag in BLOCKS:
            self.end_block()
        self.open.pop()
        if not one.dropped and one.first < len(self.texts):
            value = one.digest.intdigest()
            self.open[-1].digest.update(value.to_bytes(8, "little"))
            # Whole pages and articles are no parts of a template.
            if one.tag not in ("html", "body", "article", "main"):
                for block in self.around[one.first:]:
                    block.append(value - (1 << 63))

    def close_nearest(self, tags, stop=()) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                while len(self.open) > depth:
                    self.close_last()
                return
            if self.open[depth].tag in stop:
                return

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            if tag in IMPLIED:
                self.close_nearest(*IMPLIED[tag])
            else:
                self.close_nearest(("p",), PARAGRAPH_SCOPE)
            if tag in HEADINGS and self.open[-1].tag in HEADINGS:
                self.close_last()
            self.end_block()
        if tag in VOID:
            if tag == "br":
                self.pieces.append(" ")
            return
        above = self.open[-1]
        told = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop")).lower()
        # "no-sidebar" tells of an element that it is none.
        words = set(re.split(r"[^a-z]+", re.sub(r"\b(no|has|with|without)[-_][a-z]+", "", told))) if told else set()
        main = above.main or tag in ("article", "main") or "articlebody" in words or told == "main"
        hidden = any(k == "hidden" for k, _ in attrs)
        # A header within an article holds its title.
        dropped = above.dropped or hidden or tag in OTHER or (not above.main and "header" in {tag, *words}) or (
            tag not in ("html", "body", "main") and not TELLING.isdisjoint(words))
        self.open.append(_Element(tag, len(self.texts), dropped, main))

    def handle_startendtag(self, tag, attrs):
        # A slash at the end of a start tag means nothing in HTML, but graphics use it.
        self.handle_starttag(tag, attrs)
        if self.open[-1].dropped and self.open[-1].tag == tag:
            self.close_last()

    def handle_endtag(self, tag):
        if tag not in VOID:
            self.close_nearest((tag,))

    def handle_data(self, data):
        one = self.open[-1]
        if not one.dropped:
            self.pieces.append(data)
            one.digest.update(data.encode("utf-8", "surrogatepass"))

    def finish(self) -> tuple[list[str], list[list[int]]]:
        self.close()
        while len(self.open) > 1:
            self.close_last()
        self.end_block()
        chosen = [k for k, main in enumerate(self.in_main) if main] or range(len(self.texts))
        return [self.texts[k] for k in chosen], [self.around[k] for k in chosen]


def page_blocks(html: str) -> tuple[list[str], list[list[int]]]:
    """The blocks of a page's main part, and for each the hashes of its elements, innermost first."""
    parser = PageParser()
    # A tag cut off at the end of the page is no text.
    parser.feed(re.sub(r"<[A-Za-z/!][^<>]*\Z", "", html))
    return parser.finish()


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, batch.num_rows, 256):
            part = batch.slice(row, 256)
            found = [page_blocks(html) if html else ([], []) for html in part.column(part.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array([texts for texts, _ in found], pa.list_(pa.string())),
                 pa.array([around for _, around in found], pa.list_(pa.list_(pa.int64())))],
                [*part.schema.names[:-1], "texts", "around"])


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
              min_pages: int = 5, min_share: float = 0.5) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    Blocks such as headings, paragraphs, list items and cells are joined by a line
    break, in page order; white space within one becomes a single space, and
    character references are decoded.  Elements found on ``min_pages`` pages of a
    host and on the share ``min_share`` of all its pages are deleted.  Articles may
    repeat on a host, so the share should exceed that of any one text.  A page
    without markup, text or html has an empty text or that which it shows; pages
    whose url names no host are spared the deletion.  Rows with repeated ids each have
    their own result.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.try_parse_url(F.col(url_col), F.lit("HOST")))
    parsed = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).cast("string").alias("html")).mapInArrow(
        _parse, f"page_id {dict(pages.dtypes)[id_col]}, url string, host string, texts array<string>, around array<array<bigint>>")
    sizes = pages.groupBy(host.alias("host")).agg(F.count(F.lit(1)).alias("pages"))
    recurring = (parsed.where("host is not null").select("host", F.explode(F.array_distinct(F.flatten("around"))).alias("element"))
                 .groupBy("host", "element").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages)
                 .join(sizes, "host").where(F.col("n") >= min_share * F.col("pages")))
    # A host has at most 1 / min_share times as many of these as a page has elements.
    template = bounded_broadcast(recurring.groupBy("host").agg(F.collect_set("element").alias("template")))
    own = F.filter(F.arrays_zip("texts", "around"), lambda b: ~F.arrays_overlap(b["around"], F.coalesce("template", F.array().cast("array<bigint>"))))
    text = F.array_join(F.transform(own, lambda b: b["texts"]), "\n")
    return (parsed.join(template, "host", "left").select("page_id", "url", text.alias("text"))
            .select("*", F.length("text").cast("bigint").alias("n_chars")))
