"""The main text of web pages, by wrappers induced from all pages of a host."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from textcurrent.llm.arrow import pieces
from textcurrent.llm.page_blocks import blocks
from textcurrent.llm.staging import Stage
from textcurrent.sources.tables import read_table

CONSTANT_SHARE = 0.6         # a text that a node has on more of a host's pages is template
CONSTANT_PAGES = 4           # on this many pages at least
# Parts of a page that are not its article, by element and by the words that name them.
ASIDE_TAGS = frozenset("head nav header footer aside form button menu dialog".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[._-])(ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookie\w*|consent|notice|alert|popup|modal|"
    r"sidebar|comments?|disqus|respond|related|share|social|breadcrumbs?|menu|nav\w*|footer|header|"
    r"masthead|newsletter|subscribe|login|search|pagination|tags|widget|complementary|contentinfo)"
    r"(?=$|[._-])")
ARTICLE = re.compile(r"(?:^|/)(?:article|main)\b")

NAMES, NUMBER = re.compile(r"\.[^/]*"), re.compile(r"\d+")

PARSED = "page_id long, url string, host string, slots array<long>, texts array<string>"


@lru_cache(maxsize=1 << 16)
def beside_article(path: str, wrapper: str = "") -> bool:
    """Whether a node lies in a menu, header, footer, advert, form, comment or the like.

    Names on html, body and the elements of ``wrapper`` say what the page has, not what it is.
    """
    at = ""
    for step in path.split("/"):
        at += step + "/"
        tag, _, names = step.partition(".")
        if tag in ASIDE_TAGS:
            return True
        if tag not in ("html", "body") and not f"{wrapper}/".startswith(at) and ASIDE_NAMES.search("." + names):
            return True
    return False


def article_blocks(found: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The blocks of a page that may be its article: those in article or main elements, if any.

    The elements around the first article are its wrapper, unless more text stands outside of
    articles; then it is taken for a comment or a teaser, and their names count.
    """
    wrapper = ""
    for path, _ in found:
        article = ARTICLE.search(path)
        if article and not beside_article(path, path[:article.start()]):
            around = path[:article.start()]
            within = sum(len(text) for other, text in found if other.startswith(path[:article.end()])
                         and not beside_article(other, around))
            outside = sum(len(text) for other, text in found
                          if not ARTICLE.search(other) and not beside_article(other))
            wrapper = around if within >= outside else ""
            break
    inside = [block for block in found if not beside_article(block[0], wrapper)]
    return [block for block in inside if ARTICLE.search(block[0])] or inside


@lru_cache(maxsize=1 << 16)
def slot(path: str) -> int:
    """A node's place in the pages of its host; numbers in names, as in post-123, don't count."""
    return xxh3_64_intdigest(NAMES.sub(lambda names: NUMBER.sub("", names[0]), path)) - (1 << 63)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "html"):
        found = [article_blocks(blocks(html)) for html in piece.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*(piece.column(c) for c in ("page_id", "url", "host")),
             pa.array([[slot(path) for path, _ in page] for page in found], pa.list_(pa.int64())),
             pa.array([[text for _, text in page] for page in found], pa.list_(pa.string()))],
            ["page_id", "url", "host", "slots", "texts"])


def main_texts(pages: DataFrame) -> DataFrame:
    """Extract the article of each page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Takes ``page_id``, ``url`` and ``html``. The text holds the article's blocks in page order,
    joined by an empty line, and is empty if there are none; null and empty pages give an empty
    text. Pages with a null or odd URL share one nameless host. Repeated rows give a row each.

    Where the article stands is judged page by page. Nodes at the same place in a host's pages
    are then judged together: a text that most of them have there is template, and other texts at
    that place stay. Copies of an article count once. Only sums by host and place are shuffled, so no task has all pages
    of a host.
    """
    stage = Stage(pages.sparkSession, "main-texts")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][^:/]*://([^/?#]*)", 1))
    parsed = stage.keep(pages.select("page_id", "url", host.alias("host"), "html")
                        .mapInArrow(_parsed, PARSED))
    marks = F.array_distinct(F.arrays_zip("slots", F.transform("texts", lambda t: F.xxhash64(t)).alias("text")))
    template = stage.keep(
        parsed.select("host", F.xxhash64("slots", "texts").alias("article"), marks.alias("marks"))
        .dropDuplicates(["host", "article"]).select("host", F.explode("marks").alias("at"))
        .groupBy("host", "at").agg(F.count("*").alias("n"))
        .groupBy("host", "at.slots").agg(F.sum("n").alias("seen"), F.max("n").alias("same"),
                                         F.max_by("at", "n").alias("at"))
        .where((F.col("seen") >= CONSTANT_PAGES) & (F.col("same") > CONSTANT_SHARE * F.col("seen")))
        .groupBy("host").agg(F.collect_list("at").alias("template")))
    known = lambda b: F.exists("template", lambda t: (t.slots == b.slots) & (t.text == F.xxhash64(b.texts)))
    chosen = F.filter(F.arrays_zip("slots", "texts"), lambda b: ~F.coalesce(known(b), F.lit(False)))
    text = F.array_join(F.transform(chosen, lambda b: b.texts), "\n\n")
    return (parsed.join(template, "host", "left").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(read_table(spark, data_dir, "pages"))
