"""Extract the main text of web pages by deducing each site's template.

A page is a row of tokens: its blocks of text, each told apart by the tags and
names that enclose it, and these places themselves.  Over all pages of a host,
each token has an occurrence vector: how often it occurs in each page.  Tokens
with equal vectors form an equivalence class.  A class is valid if it has
``CLASS_TOKENS`` tokens or more and occurs in ``CLASS_PAGES`` pages or more and
in a tenth of the host's.  Valid classes lie inside each other as their places
do, and together make up the host's template.

The template's text recurs word for word, like menus and notices; what remains
are the slots that each page fills.  A page's main text is what its slots hold,
outside furniture such as footers, forms and blocks named for adverts or
comments, and within the article where the page marks one.

Vectors are summed up as fingerprints, so all pages count and none are gathered:
a host may hold any share of them.  A class occurs whole in each of its pages,
so a template has at most ten times as many tokens as a page.

Copies of one article recur as well.  So text inside a marked article counts as
template only where it is less than half of the article, and headings there
never do.  A page of which nothing would be left keeps its text.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.batches import extended, slices
from pantry.llm.html_blocks import Block, blocks
from pantry.sources.storage import materialize
from pantry.sources.tables import read_table

CLASS_TOKENS = 3
CLASS_PAGES = 4
HOST_SHARE = 0.1

TOKEN_SCHEMA = "host long, token long, is_text boolean, entry long"


def text_token(block: Block) -> int:
    """The token of a text at its place, as a signed 64-bit number."""
    return int(np.uint64(xxhash.xxh64_intdigest(block.text.encode(), block.place)).astype(np.int64))


def page_tokens(html: bytes) -> Iterator[tuple[int, bool, int]]:
    """(token, is it a text, its entry in the occurrence vector) for each token of a page."""
    found = list(blocks(html.decode()))
    places = Counter(int(np.uint64(b.place).astype(np.int64)) for b in found)
    # The page itself is a token as well, so that hosts can be counted by it.
    places[0] = 1
    page = xxhash.xxh64_intdigest(html)
    for is_text, counts in ((False, places), (True, Counter(map(text_token, found)))):
        for token, times in counts.items():
            # Of 32 bits, so that sums over two billion pages fit.
            yield token, is_text, xxhash.xxh32_intdigest(times.to_bytes(8, "little"), page & 0xFFFFFFFF)


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template): the texts of each host's valid classes.  ``host`` is a number."""

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "html"):
            hosts = part.column("host").to_pylist()
            rows = [(host, *token) for host, html in zip(hosts, texts, strict=True) for token in page_tokens(html)]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = (pa.int64(), pa.int64(), pa.bool_(), pa.int64())
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["host", "token", "is_text", "entry"])

    tokens = pages.select("host", "html").where("host is not null").mapInArrow(listed, TOKEN_SCHEMA)
    vectors = tokens.groupBy("host", "token", "is_text").agg(F.sum("entry").alias("vector"), F.count("*").alias("pages"))
    texts = F.collect_list(F.when(F.col("is_text"), F.col("token")))
    classes = (
        vectors.where(F.col("pages") >= CLASS_PAGES)
        .groupBy("host", "vector", "pages")
        .agg(F.count("*").alias("tokens"), texts.alias("texts"))
    )
    classes = materialize(classes, "page-classes")
    # The class that holds the page itself occurs in all of the host's pages.
    hosts = classes.groupBy("host").agg(F.max("pages").alias("host_pages"))
    valid = (F.col("tokens") >= CLASS_TOKENS) & (F.col("pages") >= HOST_SHARE * F.col("host_pages"))
    template = F.flatten(F.collect_list("texts")).alias("template")
    # Written, so that Spark knows the size before it joins: few templates go to the pages, not the pages to them.
    return materialize(classes.join(hosts, "host").where(valid).groupBy("host").agg(template), "page-templates")


def main_text(html: str, template: set[int]) -> str:
    """The text in a page's slots."""
    found = list(blocks(html))
    marked = any(b.content for b in found)
    found = [b for b in found if b.content or not marked]
    if template:
        slots = [b for b in found if (marked and b.heading) or text_token(b) not in template]
        kept, whole = (sum(len(b.text) for b in part) for part in (slots, found))
        if slots and (not marked or 2 * kept > whole):
            found = slots
    return "\n".join(b.text for b in found)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with a column ``text``, the main text; one of that name is replaced.

    ``pages`` holds url and html.  A NULL page is empty, and a page without
    main text gets an empty string.  Pages whose url names no host are judged
    alone.  Repeated rows are extracted each.
    """
    pages = pages.drop("text")
    name = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    own = {c: f"own {c}" for c in ("host", "template") if c in pages.columns}
    hosted = pages.withColumnsRenamed(own).withColumn("host", F.when(name != "", F.xxhash64(name)))
    joined = hosted.join(host_templates(hosted), "host", "left").withColumn("text", F.lit(""))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "html"):
            templates = part.column("template")
            done = [main_text(h.decode(), set(templates[k].as_py() or ())) for k, h in enumerate(texts)]
            yield extended(part, text=pa.array(done, pa.string()))

    out = joined.mapInArrow(extract, joined.schema).drop("host", "template")
    return out.withColumnsRenamed({new: old for old, new in own.items()}).select(*pages.columns, "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its main text and how many characters that has."""
    pages = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
