"""Find benchmark passages in training documents with one FM-index per shard.

A task indexes its documents in shards. Each shard is a sequence of word numbers;
words that no benchmark text uses become breaks, and stretches too short for any
benchmark window are left out, since no occurrence can touch them. The index
holds the Burrows-Wheeler transform of the sequence in a wavelet matrix. All
benchmark windows are searched backwards at once, their places are found from
sampled suffix positions, and overlapping places merge into spans to remove.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.llm.columns import binary_text, give_memory_back, quoted
from geoledger.sources.tables import read_table

# Words are runs of digits, ASCII letters (folded to lower case) and non-ASCII characters.
WORD_BYTES = bytes(
    b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else b + 32 if 65 <= b < 91 else 32
    for b in range(256)
)
OVERLAP = (
    "struct<n_words: bigint, n_hit: bigint, spans: array<struct<first: bigint, last: bigint>>,"
    " items: array<string>>"
)
OVERLAP_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


class WaveletMatrix:
    """Ranks of symbols in a sequence, one bit of the symbol per level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            bit = (symbols >> shift) & 1
            ones = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(bit, out=ones[1:])
            zeros = len(symbols) - int(ones[-1])
            self.levels.append((shift, ones, zeros))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        start = np.zeros_like(end)
        for shift, ones, zeros in self.levels:
            one = (symbol >> shift) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start

    def access(self, at: np.ndarray) -> np.ndarray:
        """The symbols at the given positions."""
        symbol = np.zeros_like(at)
        for shift, ones, zeros in self.levels:
            one = ones[at + 1] > ones[at]
            symbol |= one.astype(at.dtype) << shift
            at = np.where(one, zeros + ones[at], at - ones[at])
        return symbol


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n, step = len(symbols), 1
    rank = symbols.astype(np.int64)
    while True:
        follow = np.zeros(n, np.int64)
        follow[:-step] = rank[step:] + 1
        key = rank * (int(follow.max()) + 1) + follow
        order = np.argsort(key, kind="stable")
        key = key[order]
        place = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        rank[order] = place
        if place[-1] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Full-text index of a sequence of positive numbers below ``alphabet``."""

    def __init__(self, symbols: np.ndarray, alphabet: int, sample: int = 8):
        text = np.append(symbols, 0)
        order = suffix_order(text)
        self.tree = WaveletMatrix(text[order - 1].astype(np.int64), max(1, alphabet.bit_length()))
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=alphabet + 1))])
        self.rows = len(text)
        marked = order % sample == 0
        self.marked = np.concatenate([[0], np.cumsum(marked)])
        self.samples = order[marked]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that start with each pattern.

        Patterns are rows of a matrix, padded with -1 on the left.
        """
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.rows, np.int64)
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[:, column]
            live = np.flatnonzero((symbol >= 0) & (low < high))
            if len(live):
                used = symbol[live]
                low[live] = self.before[used] + self.tree.rank(used, low[live])
                high[live] = self.before[used] + self.tree.rank(used, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: step back to the next sampled position."""
        at = np.zeros(len(rows), np.int64)
        left, row, steps = np.arange(len(rows)), rows.astype(np.int64), 0
        while len(left):
            found = self.marked[row + 1] > self.marked[row]
            at[left[found]] = self.samples[self.marked[row[found]]] + steps
            left, row = left[~found], row[~found]
            symbol = self.tree.access(row)
            row = self.before[symbol] + self.tree.rank(symbol, row)
            steps += 1
        return at


class Windows:
    """The distinct windows of benchmark texts as word numbers, with their items."""

    def __init__(self, items: list[tuple[object, bytes | None]], window: int):
        self.number: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.number.setdefault(w, len(self.number) + 2) for w in words_of(text)]
            for start in range(max(1, len(ids) - window + 1) if ids else 0):
                names = found.setdefault(tuple(ids[start : start + window]), set())
                if item is not None:
                    names.add(str(item))
        self.items = [sorted(names) for names in found.values()]
        self.lengths = np.array([len(ids) for ids in found], np.int64)
        self.patterns = np.full((len(found), window), -1, np.int64)
        for row, ids in enumerate(found):
            self.patterns[row, window - len(ids) :] = ids

    def overlaps(self, texts: list[bytes | None]) -> list[dict]:
        """Per text: its words, and the spans and items of the windows in it."""
        numbers, counts = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            words = words_of(text)
            counts[i] = len(words)
            numbers.append(np.fromiter(map(self.number.get, words, repeat(1)), np.int32, len(words)))
            numbers.append(np.ones(1, np.int32))
        starts = np.concatenate([[0], np.cumsum(counts + 1)])
        result = [{"n_words": int(n), "n_hit": 0, "spans": [], "items": []} for n in counts]
        if not len(self.lengths):
            return result
        symbols = np.concatenate(numbers)
        breaks = np.flatnonzero(symbols == 1)
        runs = np.diff(breaks, prepend=-1)
        kept = np.flatnonzero(np.repeat(runs > self.lengths.min(), runs))
        if not len(kept):
            return result
        index = FMIndex(symbols[kept], len(self.number) + 2)
        low, high = index.search(self.patterns)
        times = high - low
        which = np.repeat(np.arange(len(times)), times)
        rows = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + low[which]
        at = kept[index.locate(rows)]
        edge = np.bincount(at, minlength=len(symbols) + 1)
        edge -= np.bincount(at + self.lengths[which], minlength=len(symbols) + 1)
        hit = np.concatenate([[0], (np.cumsum(edge) > 0).astype(np.int8)])
        first, end = np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1)
        owner = np.searchsorted(starts, first, side="right") - 1
        for doc, a, b in zip(owner.tolist(), first.tolist(), end.tolist(), strict=True):
            base = int(starts[doc])
            result[doc]["spans"].append({"first": a - base, "last": b - base - 1})
            result[doc]["n_hit"] += b - a
        owner = np.searchsorted(starts, at, side="right") - 1
        names: dict[int, set[str]] = {}
        for pair in np.unique(owner * len(times) + which).tolist():
            names.setdefault(pair // len(times), set()).update(self.items[pair % len(times)])
        for doc, items in names.items():
            result[doc]["items"] = sorted(items)
        return result


def merged(one: dict, other: dict | None) -> dict:
    """Join what two parts of the benchmark found in the same document."""
    if other is None:
        return one
    spans: list[dict] = []
    for span in sorted(one["spans"] + other["spans"], key=lambda s: s["first"]):
        if spans and span["first"] <= spans[-1]["last"] + 1:
            spans[-1]["last"] = max(spans[-1]["last"], span["last"])
        else:
            spans.append(dict(span))
    return {
        "n_words": one["n_words"],
        "n_hit": sum(s["last"] - s["first"] + 1 for s in spans),
        "spans": spans,
        "items": sorted({*one["items"], *other["items"]}),
    }


def shards(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Cut an array of texts where another ``size`` bytes are full."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)) // size
    edges = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
    for start, end in zip(edges, edges[1:], strict=False):
        yield texts[start:end]


def searched(windows: Windows, shard_bytes: int):
    """A Spark function from texts, and what other windows found in them, to their overlap."""

    @F.arrow_udf(OVERLAP)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        found = [row for shard in shards(texts, shard_bytes) for row in windows.overlaps(shard.to_pylist())]
        give_memory_back()
        return pa.array(list(map(merged, found, before.to_pylist())), OVERLAP_ARROW)

    return search


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    keep: list[str] | None = None,
    into: str = "overlap",
    window: int = 13,
    shard_bytes: int = 24 << 20,
    benchmark_bytes: int = 32 << 20,
) -> DataFrame:
    """Add to each document what it shares with the benchmark texts.

    Two texts share a window when ``window`` consecutive words of the benchmark
    text occur in the document; a shorter benchmark text is one window. The column
    ``into`` holds ``n_words``, ``n_hit`` (words inside any occurrence), ``spans``
    (first and last word of merged occurrences, from 0) and ``items`` (benchmark
    ids, sorted as strings). ``keep`` names the columns to return, all by default.

    Benchmark texts are sent to the tasks in parts of about ``benchmark_bytes``,
    one pass over the documents for each, so a benchmark of any size works.

    Null and empty texts have no words and no hits. A benchmark row without words
    matches nothing; one with a null id hits words but lists no item. Repeated
    documents are judged each on their own; repeated items count once. With an
    empty benchmark nothing is hit. A column named ``into`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() != into.lower()]
    items = benchmark.select(
        F.col("item_id").alias("item"), F.col("text").cast("binary").alias("text")
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(size / benchmark_bytes) or 1
    found = None
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        windows = Windows([(r.item, None if r.text is None else bytes(r.text)) for r in chosen], window)

        before = F.lit(None).cast(OVERLAP) if found is None else found
        found = searched(windows, shard_bytes)(binary_text(docs, text), before)
    return docs.select(*map(quoted, keep), found.alias(into))


def contaminated(overlap: str):
    """At least a twentieth of the document's words come from benchmark texts."""
    hit, words = F.col(f"{quoted(overlap)}.n_hit"), F.col(f"{quoted(overlap)}.n_words")
    return (hit > 0) & (20 * hit >= words)


def benchmark_contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat benchmark texts, and which texts those are."""
    found = benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        keep=["doc_id"],
    )
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "overlap.items"), 256).alias("items_sha256"),
        contaminated("overlap").alias("contaminated"),
        "overlap.spans",
    )
