"""The main text of web pages.

Two things decide together. A page's marks tell the article from the menus, adverts, forms
and the like. The other is what a host repeats: the suffixes of its pages' word streams are
brought in order by their first ``RUN`` words, and a run that stands outside of articles on
several pages is boilerplate. A page without a marked article loses all such runs. In a
marked article paragraphs, headings and lists are the author's, also where adverts say the
same. Its other blocks go if they are nothing but such runs and these come back in several
articles.

No host is sorted in one place: a suffix's first words have a number, found by doubling as
in a suffix array, and Spark brings equal numbers of a host together. What only one page
says is kept.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tidemark.llm.encoding import slices
from tidemark.llm.words import row_of
from tidemark.operators.joins import broadcast_if_small
from tidemark.sinks.tables import materialize
from tidemark.sources.tables import read_table

RUN = 8  # words of a run that must come back; a power of two
PAGES = 3  # distinct pages that make it boilerplate
MULTIPLIER = 0x9E3779B97F4A7C15
BROADCAST_PAGES = 100_000  # pages with boilerplate that are sent to every task
VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("head script style noscript template svg iframe".split())
SKIPPED = UNSEEN | set("nav footer aside form button select textarea dialog".split())
BLOCKS = set("address article blockquote body caption dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hr li "
             "main ol p pre section summary table tbody td tfoot th thead title tr ul".split())
UNWANTED = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
               "footer menu nav navbar navigation newsletter notice popup promo share sharing sidebar social "
               "sponsored subscribe toolbar widget".split())
LOOSE = {"div", "section"}  # blocks whose tag doesn't tell what they hold
# Names that only say how something else is laid out, and the one that is also a word of articles.
LAYOUT = re.compile(r"^(has|with|without|no|not)[_-]")
RELATED = re.compile(r"^related([_-](posts?|articles?|stories|links?|content|items?|news|pages?|reading))?$")
# Tags that end an open one of the second group unless one of the third lies between.
ENDS = [(BLOCKS, {"p"}, BLOCKS - {"p"}), ({"li"}, {"li"}, {"ul", "ol"}), ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
        ({"td", "th", "tr"}, {"td", "th"}, {"tr", "table"}), ({"tr"}, {"tr"}, {"table"})]


def unwanted(names: str) -> bool:
    """Whether a class, id or role names something that is no part of an article."""
    return any(RELATED.match(n) or not LAYOUT.match(n) and UNWANTED & set(re.split("[_-]+", n)) for n in names.lower().split())


class _Reader(HTMLParser):
    """Collects the text blocks of a page, which of them an article holds, and the text around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int, bool]] = []  # tag; 1 if skipped, 2 if not even shown; in an article
        self.blocks: list[tuple[str, bool, bool]] = []  # text, in an article, in a loose block
        self.now: list[str] = []
        self.around: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.now).split())
        if text:
            holder = next((tag for tag, _, _ in reversed(self.stack) if tag in BLOCKS), "")
            self.blocks.append((text, bool(self.stack and self.stack[-1][2]), holder in LOOSE))
        self.now = []
        self.around.append(" ")

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS or tag in SKIPPED:
            self.flush()
        elif tag == "br":
            self.now.append(" ")
        for starts, ended, between in ENDS:
            if tag in starts:
                for i in range(len(self.stack) - 1, -1, -1):
                    if self.stack[i][0] in ended:
                        del self.stack[i:]
                    elif self.stack[i][0] not in between:
                        continue
                    break
        if tag in VOID:
            return
        _, skipped, inside = self.stack[-1] if self.stack else ("", 0, False)
        if not skipped:
            named = any(unwanted(v or "") for k, v in attrs if k in ("class", "id", "role"))
            skipped = int(tag in SKIPPED or tag == "header" and not inside or named and tag not in ("body", "html", "main"))
        if tag in UNSEEN:
            skipped = 2
        self.stack.append((tag, skipped, inside or tag in ("article", "main")))

    def handle_endtag(self, tag):
        if tag in BLOCKS or tag in SKIPPED:
            self.flush()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                break

    def handle_data(self, data):
        skipped = self.stack[-1][1] if self.stack else 0
        if skipped < 2:
            (self.around if skipped else self.now).append(data)


def read_page(html: str | None) -> tuple[list[str], list[int] | None, str]:
    """The text blocks of a page in order, which of them are loose if they are a marked
    article's, and all other text that the page shows."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    inside = [(text, loose) for text, article, loose in reader.blocks if article]
    around = "".join(reader.around).split()
    if not inside:
        return [text for text, _, _ in reader.blocks], None, " ".join(around)
    around += [text for text, article, _ in reader.blocks if not article]
    return [text for text, _ in inside], [i for i, (_, loose) in enumerate(inside) if loose], " ".join(around)


def page_blocks(html: str | None) -> tuple[list[str], bool]:
    """The text blocks of a page in order, and whether they are a marked article's."""
    blocks, loose, _ = read_page(html)
    return blocks, loose is not None


def suffixes(texts: pa.Array, host: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number, text, place) of every suffix of the texts' words that has ``RUN`` words or
    more. Suffixes of one host that start with the same ``RUN`` words have the same number,
    which is made from those of the first 1, 2, 4, ... words."""
    split = pc.split_pattern(pc.replace_substring(texts.cast(pa.large_string()), "\n", " "), " ")
    coded, starts = split.flatten().dictionary_encode(), split.offsets.to_numpy()
    known = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    number, text, length = known[coded.indices.to_numpy()], row_of(starts), 1
    while length < RUN:
        number = number[:-length] * np.uint64(pow(MULTIPLIER, length, 1 << 64)) + number[length:]
        length *= 2
    at = np.flatnonzero(text[:len(number)] == text[RUN - 1:])
    text = text[at]
    return (number[at] ^ host.view(np.uint64)[text]).view(np.int64), text, at - starts[text]


def repeated_runs(table: DataFrame) -> DataFrame:
    """(run): the suffix numbers that stand outside of marked articles on ``PAGES`` pages or
    more of a host, however many pages it has."""
    def order(batches):
        for batch in batches:
            for column, rows in (("around", batch), ("text", batch.filter(pc.is_null(batch.column("loose"))))):
                for part in slices(rows, column):
                    number, text, _ = suffixes(part.column(column), part.column("host").to_numpy())
                    by = np.lexsort((number, text))
                    number, text = number[by], text[by]
                    new = np.append(True, (number[1:] != number[:-1]) | (text[1:] != text[:-1]))[:len(number)]
                    yield pa.RecordBatch.from_arrays([pa.array(number[new])], names=["run"])

    runs = table.select("host", "loose", "text", "around").mapInArrow(order, "run long")
    return runs.groupBy("run").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= PAGES).select("run")


def boilerplate(spark: SparkSession, table: DataFrame) -> DataFrame:
    """(page, places): the words of a page's text where boilerplate of ``RUN`` words starts."""
    def order(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                number, text, place = suffixes(part.column("text"), part.column("host").to_numpy())
                rows = part.select(["page", "marked"]).take(pa.array(text))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(number), pa.array(place.astype(np.int32))],
                                                 names=["page", "marked", "run", "place"])

    repeated = broadcast_if_small(materialize(spark, repeated_runs(table), "repeated_runs"))
    open_to = table.where("loose IS NULL OR size(loose) > 0").selectExpr("page", "loose IS NOT NULL AS marked", "host", "text")
    own = open_to.mapInArrow(order, "page long, marked boolean, run long, place int")
    found = materialize(spark, own.join(repeated, "run", "left_semi"), "boilerplate")
    quoted = found.where("marked").groupBy("run").agg(F.count_distinct("page").alias("pages")).where(F.col("pages") >= PAGES)
    again = found.where("marked").join(quoted, "run", "left_semi")
    return found.where("NOT marked").unionByName(again).groupBy("page").agg(F.collect_list("place").alias("places"))


def own_text(text: str, places: list[int], loose: list[int] | None) -> str:
    """``text`` without the runs that start at ``places``; if it is a marked article's, only
    without the ``loose`` blocks that such runs cover wholly."""
    blocks = [block.split(" ") for block in text.split("\n")]
    change = np.zeros(sum(map(len, blocks)) + 1, np.int64)
    np.add.at(change, places, 1)
    np.add.at(change, np.array(places) + RUN, -1)
    covered, kept, at = np.cumsum(change) > 0, [], 0
    for i, words in enumerate(blocks):
        mask = covered[at:at + len(words)]
        at += len(words)
        own = words if loose is not None and not (i in loose and mask.all()) else [w for w, c in zip(words, mask) if not c]
        if own:
            kept.append(" ".join(own))
    return "\n".join(kept)


def extract(spark: SparkSession, pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of ``html``: its blocks in page
    order, one to a line. A null or empty page has an empty text. Pages without a url count
    as one host. Other columns pass through, but for one named text.
    """
    names = [c for c in pages.columns if c not in (html, "text")]
    row = F.struct(*names).alias("row")
    host = F.xxhash64(F.coalesce(F.regexp_extract(url, r"^(?:[a-z]+:)?//([^/?#]+)", 1), F.lit("")))

    def read(batches):
        for batch in batches:
            blocks, loose, around = zip(*map(read_page, batch.column("html").to_pylist())) if batch.num_rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["row", "page", "host"]).columns, pa.array(["\n".join(b) for b in blocks], pa.string()),
                 pa.array(loose, pa.list_(pa.int32())), pa.array(around, pa.string())], names=["row", "page", "host", "text", "loose", "around"])

    def clean(batches):
        for batch in batches:
            texts = [t if p is None else own_text(t, p, b) for t, p, b in zip(*(batch.column(c).to_pylist() for c in ("text", "places", "loose")))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    source = pages.select(row, F.monotonically_increasing_id().alias("page"), host.alias("host"), F.col(html).alias("html"))
    kept = StructType([source.schema["row"]])
    table = materialize(spark, source.mapInArrow(read, StructType([*kept]).add("page", "long").add("host", "long").add(
        "text", "string").add("loose", ArrayType(IntegerType())).add("around", "string")), "page_blocks")
    places = broadcast_if_small(materialize(spark, boilerplate(spark, table), "boilerplate_places"), BROADCAST_PAGES)
    found = table.join(places, "page", "left").select("row", "text", "loose", "places")
    return found.mapInArrow(clean, kept.add("text", "string")).select("row.*", "text")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return extract(spark, read_table(spark, root, "pages").select("page_id", "url", "html")).withColumn(
        "n_chars", F.length("text").cast("long"))
