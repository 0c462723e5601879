"""Extract the main text of web pages from the density of text between tags.

The standard library's parser streams a page as events, from which the text is cut into
lines at block elements. A line's ratio is its text length over the tags within it. Ratios are
smoothed along the page, because a short line amid long ones belongs to them, and the
smoothed ratios are clustered into two groups; lines in the upper one mark the article. What
the page itself names as menu, footer, advert, comment and the like has ratio 0 and never
counts. The marked lines select the regions to keep, and a kept region is kept whole. Regions are
the article and main elements; outside them, each div, section or table cell with its own lines is one.
"""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th "
    "thead title tr ul".split()
)
#: Elements whose text is never part of an article.
BOILERPLATE = frozenset(
    "script style template noscript title nav footer aside menu form dialog select button textarea iframe object svg head".split()
)
#: Words in class, id or role that name such parts. A layout that only has one (has-sidebar, with-sidebar) is none.
PART_NAMES = re.compile(
    r"(?:^|(?<!\bhas)(?<!\bwith)(?<!\bno)[_-]|\s)(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
    r"disclaimer|footer|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|promotion|"
    r"related|replies|respond|search|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|subscription|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
REGIONS = frozenset({"article", "main"})
#: A heading's class often says what it is about, so only a whole name counts there.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that divide a page's text outside of REGIONS.
CONTAINERS = frozenset("div section td th".split())
#: Elements that an unclosed paragraph or list item cannot reach beyond.
WALLS = REGIONS | frozenset("body div section table td th tr ul ol blockquote aside nav footer header form".split())
SMOOTHING = 1.0


@dataclass
class Line:
    text: str
    tags: int
    region: int
    container: int
    boilerplate: bool


class PageLines(HTMLParser):
    """Collects the lines of a page with the tags in each, its region, and whether it is named as boilerplate."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, bool, int, int]] = [("", False, 0, 0)]  # tag, boilerplate, region, container
        self.counts: Counter[str] = Counter()  # open tags by name, so an end tag without a start costs nothing
        self.text: list[str] = []
        self.skipped = False
        self.tags = self.regions = self.containers = 0

    def cut(self) -> None:
        text = " ".join("".join(self.text).split())
        if text or self.skipped:
            self.lines.append(Line(text, self.tags, *self.open[-1][2:], not text))
            self.tags, self.skipped = 0, False
        self.text.clear()

    def leave(self, tag: str, walls: frozenset[str] = frozenset()) -> None:
        if not self.counts[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.counts.subtract(name for name, *_ in self.open[i:])
                del self.open[i:]
                return
            if self.open[i][0] in walls:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK:
            self.cut()
            if tag in ("p", "li"):
                self.leave(tag, WALLS)
            elif tag == "body":
                self.leave("head")
        elif tag == "br":
            self.text.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        _, boilerplate, region, container = self.open[-1]
        if not boilerplate:
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            # A header within an article holds its title; outside, the site's.
            is_part = any(map(PART_NAMES.fullmatch, named.split())) if tag in HEADINGS else bool(PART_NAMES.search(named))
            boilerplate = tag in BOILERPLATE or (tag == "header" and not region) or (tag not in ("html", "body", "main") and is_part)
        if tag in REGIONS and not boilerplate:
            self.regions += 1
            region = self.regions
        if tag in CONTAINERS:
            self.containers += 1
            container = self.containers
        self.counts[tag] += 1
        self.open.append((tag, boilerplate, region, container))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCK:
            self.cut()
        if tag not in VOID:
            self.leave(tag)

    def handle_data(self, data: str) -> None:
        if self.open[-1][1]:
            self.skipped = True
        else:
            self.text.append(data)

    def close(self) -> None:
        if self.rawdata.startswith("<!--"):  # a comment that never ends hides the rest
            self.rawdata = ""
        super().close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)


def smooth(ratios: np.ndarray) -> np.ndarray:
    """Gaussian smoothing along the lines; at the ends, only over lines that exist."""
    reach = int(3 * SMOOTHING)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    full = lambda x: np.convolve(np.pad(x, reach), kernel, "valid")
    return full(ratios) / full(np.ones(len(ratios)))


def threshold(values: np.ndarray) -> float:
    """The border between two clusters of values, halfway between their centres.

    The lower centre stays at 0, so that prose of uneven length is one cluster on a page without anything else.
    """
    border = values.max() / 2
    for _ in range(50):
        moved = values[values >= border].mean() / 2
        if moved == border:
            break
        border = moved
    return float(border)


def main_text(html: str) -> str:
    """The article's blocks in page order, one on each line; empty if the page has none."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.cut()
    lines = page.lines
    if all(x.boilerplate for x in lines):
        return ""
    ratios = np.array([0.0 if x.boilerplate else len(x.text) / max(1, x.tags) for x in lines])
    smoothed = smooth(ratios)
    border = threshold(smoothed)
    marked: dict[int, int] = defaultdict(int)
    excess: dict[int, float] = defaultdict(float)
    prose: set[int] = set()
    for x, ratio, value in zip(lines, ratios, smoothed, strict=True):
        if value >= border and not x.boilerplate:
            marked[x.region] += len(x.text)
        if not x.region:
            excess[x.container] += len(x.text) * (value - border)
            # One line that is dense by itself keeps its container, however many short ones are around it.
            if ratio >= border:
                prose.add(x.container)
    # Text outside any named article only counts when it outweighs the articles. These are kept whatever their size.
    regions = {x.region for x in lines if x.region}
    keep = regions if regions and sum(marked[r] for r in regions) >= marked[0] else {0, *regions}
    dense = lambda x: x.region or x.container in prose or excess[x.container] >= 0
    return "\n".join(x.text for x in lines if x.region in keep and not x.boilerplate and dense(x))


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page, in place of ``html``.

    A null or empty page has an empty text. Rows are independent. A column already named
    like ``text`` is replaced.
    """
    columns = [c for c in pages.columns if c not in (html, text)]
    schema = pages.select(*columns, F.lit("").cast("string").alias(text)).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py() or "") for h in batch.column(len(columns))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], texts], names=[*columns, text])

    return pages.select(*columns, html).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page with its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))
