"""Likelihood of documents under a context tree over bytes.

The model predicts each byte from the bytes before it, bit by bit. Every context of
0 to ``depth`` bytes has a Krichevsky-Trofimov estimate for each bit; context-tree
weighting mixes the estimates of all depths, each as much as the corpus supports it.

Neither the counts nor the documents have to fit one machine. Documents are dealt
into chunks, and each chunk lists its distinct contexts with their counts. The lists
meet by the two latest context bytes, where the subtree of these bytes is weighted and
the probability of every listed byte goes back to the chunk that asked. Only the
two top levels of the tree, at most 65,536 nodes, pass through Spark's driver.
Word counts for the unigram baseline travel in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.llm.columns import binary_text, quoted
from geoledger.llm.hashing import mixed, word_hashes
from geoledger.session import new_run_dir
from geoledger.sources.tables import read_table

LISTS = "chunk bigint, part bigint, keys binary, counts binary"
TABLE = 1 << 16
_STEPS = np.log(np.arange(TABLE) + 0.5), np.log(np.arange(1, TABLE + 1))
HALF = np.concatenate([[0.0], np.cumsum(_STEPS[0])[:-1]]) + math.lgamma(0.5)
WHOLE = np.concatenate([[0.0], np.cumsum(_STEPS[1])[:-1]])


def log_gamma(counts: np.ndarray, table: np.ndarray, offset: float) -> np.ndarray:
    """log Gamma(counts + offset): from a table, or by Stirling's series for large counts."""
    values = table[np.minimum(counts, TABLE - 1)]
    large = counts >= TABLE
    if large.any():
        z = counts[large] + offset
        values[large] = (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z)
    return values


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to such a bit sequence."""
    return (
        log_gamma(zeros, HALF, 0.5)
        + log_gamma(ones, HALF, 0.5)
        - log_gamma(zeros + ones, WHOLE, 1.0)
        - math.log(math.pi)
    )


class Subtrees:
    """Weighted context trees below the two latest context bytes.

    A key holds the context bytes, the latest first, and then the next byte.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, depth: int):
        self.keys, self.depth = keys, depth
        self.levels = {}
        following = keys & np.uint64(255)
        for d in range(depth, 1, -1):
            short = (keys >> np.uint64(8 * (depth - d + 1))) << np.uint64(8) | following
            distinct, first, of = np.unique(short, return_index=True, return_inverse=True)
            self.levels[d] = distinct, first, of, np.bincount(of, counts).astype(np.int64)

    def bit(self, k: int) -> tuple[list, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Shares and estimates of bit ``k`` by depth, then the nodes of the second level."""
        below, found = None, []
        for d in range(self.depth, 1, -1):
            keys, first, of, counts = self.levels[d]
            node = keys >> np.uint64(8 - k)
            start = np.concatenate([[True], node[1:] != node[:-1]])
            group = np.cumsum(start) - 1
            one = (keys >> np.uint64(7 - k)) & np.uint64(1)
            total = np.bincount(group, counts).astype(np.int64)
            ones = np.bincount(group, counts * one).astype(np.int64)
            weighted = estimate(total - ones, ones)
            share = np.ones(len(total))
            if below is not None:
                children, example = below
                inner = np.bincount(group[of[example]], children, len(total))
                own = weighted - math.log(2)
                weighted = np.logaddexp(own, inner - math.log(2))
                share = np.exp(own - weighted)
            at = group[of]
            found.append((share[at], ((ones + 0.5) / (total + 1))[at]))
            below = weighted, first[np.flatnonzero(start)]
        return found, total, ones, weighted, below[1]

    def slots(self, k: int) -> np.ndarray:
        """Top-level node of each key: the latest context byte and the bits before ``k``."""
        latest = self.keys >> np.uint64(8 * self.depth)
        prefix = (self.keys & np.uint64(255)) >> np.uint64(8 - k)
        return (latest * np.uint64(256) + np.uint64(1 << k) + prefix).astype(np.int64)

    def summary(self) -> pa.Table:
        """Counts and weighted probabilities summed for each top-level node."""
        tables = []
        for k in range(8):
            _, total, ones, weighted, example = self.bit(k)
            slot, of = np.unique(self.slots(k)[example], return_inverse=True)
            sums = [np.bincount(of, x) for x in (total, ones, weighted)]
            tables.append(pa.table([slot, *sums], ["slot", "total", "ones", "weighted"]))
        return pa.concat_tables(tables)

    def log_probabilities(self, top: tuple[np.ndarray, ...]) -> np.ndarray:
        """log10 of the mixed probability of each key's next byte in its context."""
        result = np.zeros(len(self.keys))
        for k in range(8):
            found = self.bit(k)[0]
            chance = found[0][1]
            for share, own in found[1:]:
                chance = share * own + (1 - share) * chance
            slot = self.slots(k)
            for share, own in (top[:2], top[2:]):
                chance = share[slot] * own[slot] + (1 - share[slot]) * chance
            one = (self.keys >> np.uint64(7 - k)) & np.uint64(1) == 1
            result += np.log10(np.where(one, chance, 1 - chance))
        return result


def top_levels(rows: list) -> tuple[np.ndarray, ...]:
    """Shares and estimates of the nodes with one context byte, then of those with none."""
    total, ones, inner = np.zeros((3, 65_536))
    for row in rows:
        total[row.slot], ones[row.slot], inner[row.slot] = row.total, row.ones, row.weighted
    result = []
    for _ in range(2):
        own = estimate((total - ones).astype(np.int64), ones.astype(np.int64)) - math.log(2)
        weighted = np.logaddexp(own, inner - math.log(2))
        result += [np.exp(own - weighted), (ones + 0.5) / (total + 1)]
        total, ones, inner = (np.tile(x.reshape(256, 256).sum(0), 256) for x in (total, ones, weighted))
    return tuple(result)


class Texts:
    """Texts of a chunk as one byte stream, each after ``depth`` null bytes and with an end mark."""

    def __init__(self, texts: list[bytes | None], depth: int):
        self.depth = depth
        clean = [(t or b"").lower().replace(b"\0", b"\1") for t in texts]
        self.words = [len(t.split()) for t in clean]
        self.clean = clean

    def blocks(self, size: int = 1 << 22) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
        """Texts, keys of all their bytes, and where the keys of each text start."""
        held, total = [], 0
        for number, text in enumerate(self.clean):
            held.append(number)
            total += len(text)
            if total >= size:
                yield self.keys(held)
                held, total = [], 0
        if held:
            yield self.keys(held)

    def keys(self, numbers: list[int]) -> tuple[list[int], np.ndarray, np.ndarray]:
        gap = b"\0" * self.depth
        data = b"\0" * 7 + b"".join(self.clean[n] + gap for n in numbers)
        count = len(data) - 7
        # Each byte with the seven before it, as one number; the latest byte is the highest.
        keys = np.ndarray(count, "<u8", data, 0, (1,)) & np.uint64((1 << 56) - 1)
        keys >>= np.uint64(8 * (7 - self.depth))
        keys <<= np.uint64(8)
        keys |= np.frombuffer(data, np.uint8)[7:]
        sizes = np.array([len(self.clean[n]) + 1 for n in numbers], np.int64)
        starts = np.cumsum(sizes) - sizes
        inside = np.ones(count, bool)
        for k in range(1, self.depth):  # the rest of the gap after each end mark
            inside[starts + sizes - 1 + k + np.arange(len(sizes)) * (self.depth - 1)] = False
        return numbers, keys[inside], starts

    def word_blocks(self, size: int = 1 << 22) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
        held, total = [], 0
        for number, text in enumerate(self.clean):
            held.append(number)
            total += len(text)
            if total >= size or number == len(self.clean) - 1:
                counts = np.array([self.words[n] for n in held], np.int64)
                hashes = word_hashes(b" ".join(self.clean[n] for n in held))
                yield held, hashes, np.cumsum(counts) - counts
                held, total = [], 0


def coded(blocks: Iterator[tuple]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of each block, the number and value of their distinct keys, and text starts."""
    for numbers, keys, starts in blocks:
        codes, distinct = pd.factorize(keys)
        yield numbers, codes.astype(np.int32), distinct, starts


def counted(blocks: Iterator[tuple], learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a chunk in order, and how often they occur in texts to learn from."""
    parts = []
    for numbers, codes, distinct, starts in coded(blocks):
        kept = np.repeat(learned[numbers], np.diff(np.append(starts, len(codes))))
        parts.append((distinct, np.bincount(codes[kept], minlength=len(distinct))))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    keys, of = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return keys, np.bincount(of, np.concatenate([p[1] for p in parts]), len(keys)).astype(np.uint32)


def in_parts(keys: np.ndarray, parts: int, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of keys by part and value, and where each part starts."""
    part = mixed((keys >> np.uint64(shift)) + np.uint64(1)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))


def dealt(chunk: int, keys: np.ndarray, counts: np.ndarray, parts: int, shift: int) -> pa.Table:
    """Keys and counts of a chunk, one row for every part."""
    order, bounds = in_parts(keys, parts, shift)
    keys, counts = keys[order], counts[order]
    spans = list(zip(bounds[:-1], bounds[1:], strict=True))
    return pa.table(
        {
            "chunk": pa.array([chunk] * parts, pa.int64()),
            "part": pa.array(range(parts), pa.int64()),
            "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
        }
    )


def gathered(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Distinct keys of a part, their total counts, the place of each listed key, and list sizes."""
    lists = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in table.column("counts").to_pylist()])
    keys, of = np.unique(np.concatenate(lists), return_inverse=True)
    return keys, np.bincount(of, counts, len(keys)).astype(np.int64), of, [len(x) for x in lists]


def answers(table: pa.Table, values: np.ndarray, sizes: list[int], **totals: int) -> pa.Table:
    """Send to each chunk the values of the keys that it listed."""
    ends = np.cumsum(sizes)
    columns = {
        "chunk": table.column("chunk"),
        "part": table.column("part"),
        "answer": pa.array([values[e - n : e].tobytes() for e, n in zip(ends, sizes, strict=True)], pa.binary()),
    }
    for name in ("tokens", "types"):
        columns[name] = pa.array([totals.get(name, 0)] * len(sizes), pa.int64())
    return pa.table(columns)


ANSWERS = "chunk bigint, part bigint, answer binary, tokens bigint, types bigint"


def text_likelihood(
    docs: DataFrame,
    learn: Column,
    *,
    text: str = "text",
    id_column: str = "doc_id",
    depth: int = 5,
    chunk_bytes: int = 16 << 20,
) -> DataFrame:
    """Score every document by a context-tree model learned from those where ``learn`` holds.

    Texts are lower-cased in ASCII and end with an end mark. Returns the id, ``learned``,
    ``score`` (log10 of the text's probability), ``bits_per_byte`` (code length with the
    end mark), ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in the learned
    texts), ``train_tokens`` and ``base_score`` (log10 under word frequencies, 0.5 added
    to each count).

    Null texts count as empty ones, which hold just the end. With nothing to learn from,
    every bit has probability one half. Repeated rows are scored, and learned, as often
    as they occur; a null in ``learn`` means no. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(quoted(id_column)).cast("bigint").alias("id"),
        binary_text(docs, text).alias("body"),
        F.coalesce(learn, F.lit(False)).alias("learned"),
    )
    total = docs.agg(F.sum(F.octet_length(F.col(quoted(text)).cast("string")))).first()[0] or 0
    chunks = max(1, math.ceil(total / chunk_bytes))
    parts = chunks
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("bigint"))
    latest = 8 * (depth - 1)  # what is left of a key is its two latest context bytes

    def list_contexts(table: pa.Table) -> pa.Table:
        texts = Texts(table.column("body").to_pylist(), depth)
        keys, counts = counted(texts.blocks(), table.column("learned").to_numpy())
        return dealt(table.column("chunk")[0].as_py(), keys, counts, parts, latest)

    def list_words(table: pa.Table) -> pa.Table:
        texts = Texts(table.column("body").to_pylist(), depth)
        keys, counts = counted(texts.word_blocks(), table.column("learned").to_numpy())
        return dealt(table.column("chunk")[0].as_py(), keys, counts, parts, 0)

    folder = new_run_dir(spark, "contexts")
    rows.groupBy("chunk").applyInArrow(list_contexts, LISTS).write.parquet(folder)
    contexts = spark.read.parquet(folder)

    def summarise(table: pa.Table) -> pa.Table:
        keys, counts, _, _ = gathered(table)
        if not len(keys):
            return pa.table({"slot": pa.array([], pa.int64())} | {c: pa.array([], pa.float64()) for c in SUMS})
        return Subtrees(keys, counts, depth).summary()

    sums = contexts.groupBy("part").applyInArrow(
        summarise, "slot bigint, total double, ones double, weighted double"
    )
    top = top_levels(sums.groupBy("slot").agg(*(F.sum(c).alias(c) for c in SUMS)).collect())

    def weigh(table: pa.Table) -> pa.Table:
        keys, counts, of, sizes = gathered(table)
        if not len(keys):
            return answers(table, np.zeros(0, np.float32), sizes)
        found = Subtrees(keys, counts, depth).log_probabilities(top)
        return answers(table, found.astype(np.float32)[of], sizes)

    def count_words(table: pa.Table) -> pa.Table:
        keys, counts, of, sizes = gathered(table)
        found = np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)[of]
        return answers(table, found, sizes, tokens=int(counts.sum()), types=int((counts > 0).sum()))

    weights = contexts.groupBy("part").applyInArrow(weigh, ANSWERS).withColumn("words", F.lit(False))
    words = (
        rows.groupBy("chunk")
        .applyInArrow(list_words, LISTS)
        .groupBy("part")
        .applyInArrow(count_words, ANSWERS)
        .withColumn("words", F.lit(True))
    )
    ends = rows.where("learned").count()

    def looked_up(blocks: Iterator[tuple], table: pa.Table, kind: type, shift: int, texts: int, *values):
        """Sum each of ``values`` of the answers over the keys of each text."""
        answer = np.concatenate([np.frombuffer(a, kind) for a in table.sort_by("part").column("answer").to_pylist()])
        blocks = list(coded(blocks))
        keys = np.unique(np.concatenate([b[2] for b in blocks])) if blocks else np.zeros(0, np.uint64)
        by_key = np.empty(len(keys), kind)
        by_key[in_parts(keys, parts, shift)[0]] = answer
        sums = np.zeros((len(values), texts))
        for numbers, codes, distinct, starts in blocks:
            found = by_key[np.searchsorted(keys, distinct)]
            for row, value in zip(sums, values, strict=True):
                running = np.append(0.0, np.cumsum(value(found)[codes]))
                row[numbers] = np.diff(running[np.append(starts, len(codes))])
        return sums

    def score(table: pa.Table, found: pa.Table) -> pa.Table:
        texts = Texts(table.column("body").to_pylist(), depth)
        size = len(texts.clean)
        is_word = found.column("words").to_numpy()
        word_rows, byte_rows = found.filter(pa.array(is_word)), found.filter(pa.array(~is_word))
        tokens = sum(word_rows.column("tokens").to_pylist()) + ends
        types = sum(word_rows.column("types").to_pylist()) + (ends > 0)
        scale = math.log10(tokens + 0.5 * (types + 1))
        (chances,) = looked_up(texts.blocks(), byte_rows, np.float32, latest, size, np.float64)
        known, base = looked_up(
            texts.word_blocks(), word_rows, np.uint32, 0, size,
            lambda n: (n > 0).astype(float), lambda n: np.log10(n + 0.5) - scale,
        )
        lengths = np.array([len(t) + 1 for t in texts.clean])
        return pa.table(
            {
                "id": table.column("id"),
                "learned": table.column("learned"),
                "score": pa.array(chances),
                "bits_per_byte": pa.array(-chances * math.log2(10) / lengths),
                "n_tokens": pa.array(np.array(texts.words, np.int64) + 1),
                "n_known": pa.array(known.round().astype(np.int64) + (ends > 0)),
                "train_tokens": pa.array([tokens] * size, pa.int64()),
                "base_score": pa.array(base + math.log10(ends + 0.5) - scale),
            }
        )

    scored = (
        rows.groupBy("chunk")
        .cogroup(weights.unionByName(words).groupBy("chunk"))
        .applyInArrow(
            score,
            "id bigint, learned boolean, score double, bits_per_byte double, n_tokens bigint,"
            " n_known bigint, train_tokens bigint, base_score double",
        )
    )
    return scored.withColumnRenamed("id", id_column)


SUMS = ("total", "ones", "weighted")


def document_likelihood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of four fifths of them; the rest are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = text_likelihood(docs, ~held_out)
    return scores.select(
        "doc_id",
        (~F.col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
