"""Main text of web pages.

Markup decides first: what stands in an ``article`` or ``main`` element is main
text, except menus, headers, footers, sidebars, notices, adverts, forms and
comments in it. On pages without such an element nothing but repetition tells
boilerplate apart. Long word sequences that several pages of a host share are
found by their hashes and cut out, so that only what is unique to a page stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from geoledger.llm.columns import slices
from geoledger.llm.hashing import POWER, mixed, word_hashes
from geoledger.session import new_run_dir
from geoledger.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|button|svg|iframe|object)\b"
    r"[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"(?<![\w:-])(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
# Elements that start and end a block of text.
BLOCKS = set(
    """address article aside blockquote body center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol
optgroup option p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements whose contents are followed to their end tag.
NESTED = BLOCKS - set("body dd dt hr html li option p tbody td tfoot th thead tr".split())
MAIN = {"article", "main"}
BOILERPLATE = set("aside dialog footer form head header menu nav".split())
# Whole names in class, id or role that mark an element as something other than main text.
MARKS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
complementary contentinfo cookie cookies disclaimer footer header menu nav navbar navigation
newsletter notice notices popup promo promoted related search share sharing sidebar social
sponsor sponsored subscribe toolbar widget""".split()
)
# In main text an id is mostly the target of links to a section, whatever its name, except for these.
MARKED_IDS = {"comment", "comments"}


def is_marked(attributes: str, in_main: bool) -> bool:
    """Whether an element's class, role or id names it as something other than main text."""
    for name, value in ATTRIBUTE.findall(attributes):
        marks = MARKED_IDS if in_main and name.lower() == "id" else MARKS
        if not marks.isdisjoint(value.strip("\"'").lower().split()):
            return True
    return False


def text_blocks(html: str) -> list[tuple[str, bool]]:
    """Blocks of text outside boilerplate elements, and whether each is in the main element.

    A name such as "sidebar" on a wrapper may describe the layout of all that is in it, so
    an ``article`` or ``main`` element in the wrapper counts, unless it has such a name itself
    or stands in another article, as comments do.
    """
    blocks: list[tuple[str, bool]] = []
    held: list[str] = []
    open_elements: list[tuple[str, bool, bool, bool]] = []  # tag; main, boilerplate, marked outside it
    main = dropped = marked = False

    def close_block() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text and not dropped and not marked:
            blocks.append((text, main))

    for token in TOKEN.finditer(html):
        text, tag = token["text"], token["tag"]
        if text is not None:
            held.append(text)
            continue
        tag = (tag or "").lower()
        if tag == "br":
            held.append(" ")
        if tag not in BLOCKS:
            continue
        close_block()
        if tag == "body":
            open_elements.clear()
            main = dropped = marked = False
        if tag not in NESTED:
            continue
        if not token["end"]:
            named = is_marked(token["attributes"], main)
            inner = any(e[0] == "article" for e in open_elements)
            open_elements.append((tag, main, dropped, marked))
            if tag not in MAIN:
                marked = marked or named
            elif not named and not inner:
                marked = False
            main = main or tag in MAIN
            dropped = dropped or tag in BOILERPLATE
        elif any(e[0] == tag for e in open_elements):
            while True:
                name, main, dropped, marked = open_elements.pop()
                if name == tag:
                    break
    close_block()
    return blocks


def word_sequences(text: str, host: str, words: int) -> np.ndarray:
    """A hash of the host and the next ``words`` words, for each word with so many to follow."""
    hashes = word_hashes(text.encode())
    count = len(hashes) - words + 1
    if count < 1:
        return np.zeros(0, np.int64)
    found = np.full(count, xxh3_64_intdigest(host), np.uint64)
    for k in range(words):
        found *= POWER
        found += hashes[k : k + count]
    return mixed(found).view(np.int64)


def unshared_text(text: str, host: str, words: int, shared: list[int]) -> str:
    """The text, one block per line, without the words in ``shared`` sequences.

    A sequence that runs over the end of a block, as in a list of short links, removes only
    blocks that lie in such sequences as a whole.
    """
    blocks = [block.split(" ") for block in text.split("\n")]
    sizes = np.array([len(block) for block in blocks])
    starts, total = np.cumsum(sizes) - sizes, int(sizes.sum())
    begins = np.flatnonzero(np.isin(word_sequences(text, host, words), np.array(shared, np.int64)))
    block_of = np.repeat(np.arange(len(blocks)), sizes)

    def covered(begins: np.ndarray) -> np.ndarray:
        edge = np.bincount(begins, minlength=total + 1) - np.bincount(begins + words, minlength=total + 1)
        return np.cumsum(edge)[:total] > 0

    gone = covered(begins[block_of[begins] == block_of[begins + words - 1]])
    gone |= np.logical_and.reduceat(covered(begins), starts)[block_of]
    left = (
        " ".join(word for word, cut in zip(block, gone[start : start + len(block)], strict=True) if not cut)
        for block, start in zip(blocks, starts, strict=True)
    )
    return "\n".join(block for block in left if block)


def main_text(pages: DataFrame, *, words: int = 8, min_pages: int = 3) -> DataFrame:
    """The main text of each page: ``page_id``, ``url``, ``text``.

    Character references are decoded, white space in a block becomes one space, and
    blocks are joined by line breaks in page order. Null and empty pages, and pages
    of markup only, give an empty text. A null url counts as a host of its own.
    Repeated rows give one result each. Other columns are ignored.

    On pages without text in an ``article`` or ``main`` element, ``words`` words in a row are
    boilerplate if they stand on ``min_pages`` pages of the host, however many it has.
    Repeated rows count as one page.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, marked = [], []
            for html in batch.column("html").to_pylist():
                blocks = text_blocks(html)
                marked.append(any(main for _, main in blocks))
                texts.append("\n".join(text for text, main in blocks if main or not marked[-1]))
            yield pa.record_batch(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(marked, pa.bool_())],
                ["page_id", "url", "text", "marked"],
            )

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 100):
            found = [
                np.unique(word_sequences(text, host, words))
                for text, host in zip(*(batch.column(c).to_pylist() for c in ("text", "host")), strict=True)
            ]
            page = np.repeat(batch.column("page").to_numpy(), [len(f) for f in found])
            yield pa.record_batch([pa.array(page), pa.array(np.concatenate(found))], ["page", "sequence"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = zip(*(batch.column(c).to_pylist() for c in ("text", "host", "shared")), strict=True)
            texts = [unshared_text(t, host, words, shared) if shared else t for t, host, shared in rows]
            yield pa.record_batch(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                ["page_id", "url", "text"],
            )

    schema = "page_id bigint, url string, text string"
    folder = new_run_dir(pages.sparkSession, "page-blocks")
    pages.mapInArrow(extract, f"{schema}, marked boolean").write.parquet(folder)
    extracted = pages.sparkSession.read.parquet(folder)
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1), F.lit("")))
    unmarked = extracted.where("not marked").select(
        "page_id", "url", "text", host.alias("host"), F.xxhash64("page_id", "url", "text").alias("page")
    )
    single = unmarked.where("text != ''").select("page", "host", "text").dropDuplicates(["page"])
    found = single.mapInArrow(sequences, "page bigint, sequence bigint")
    common = found.groupBy("sequence").count().where(F.col("count") >= min_pages).select("sequence")
    shared = found.join(common, "sequence").groupBy("page").agg(F.collect_list("sequence").alias("shared"))
    cleaned = unmarked.join(shared, "page", "left").mapInArrow(cut, schema)
    return extracted.where("marked").drop("marked").unionByName(cleaned)


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    text = main_text(read_table(spark, data_dir, "pages"))
    return text.withColumn("n_chars", F.char_length("text").cast("bigint"))
