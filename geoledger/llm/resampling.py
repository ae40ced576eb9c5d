"""Draw documents in proportion to how much they resemble a target text collection.

Every word run of a text falls into one of a fixed number of buckets. A bucket's gain
is the log ratio of its share in the target to its share in the corpus, so one array
of gains scores any text. Gumbel noise on top of that score turns "the highest
scores" into a random draw without replacement, weighted by importance.

The lowest drawn score is found without sorting the corpus: a quantile sketch gives a
bracket around it, exact counts outside the bracket confirm or widen it, and only the
rows inside the bracket are put in order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.llm.columns import binary_text, free_name, quoted
from geoledger.llm.decontaminate import WORD_BYTES
from geoledger.operators.positions import number_rows
from geoledger.session import materialize
from geoledger.sources.tables import read_table

DRAW_COLUMNS = ("n_features", "weight", "score", "rank")


def feature_buckets(
    text: bytes | None, longest: int, buckets: int, piece: int = 1 << 20
) -> Iterator[tuple[int, np.ndarray]]:
    """Buckets of all runs of 1 to ``longest`` words, by run length and piece of a long text."""
    body, start, before = (text or b"").translate(WORD_BYTES), 0, []
    while start < len(body):
        end = body.find(b" ", start + piece)
        end = len(body) if end < 0 else end
        words, start = body[start:end].split(), end
        for n in range(1, longest + 1):
            line = [*before[max(0, len(before) - n + 1) :], *words] if n > 1 else words
            runs = map(b" ".join, zip(*(line[i:] for i in range(n)), strict=False)) if n > 1 else line
            yield n, np.fromiter(map(crc32, runs), np.int64) % buckets
        if longest > 1:
            before = [*before, *words][1 - longest :]


def bucket_counts(docs: DataFrame, longest: int, buckets: int, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Every task adds up its own texts, so at most ``buckets`` rows leave it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                for _, found in feature_buckets(value.as_py(), longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    parts = docs.select(binary_text(docs, text).alias("body")).mapInArrow(count, "bucket bigint, n bigint")
    result = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        result[row.bucket] = row.n
    return result


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural log of each bucket's share in the target over that in the corpus."""
    size = len(corpus)
    up, down = float(corpus.sum() + size), float(target.sum() + size)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * up / ((s + 1) * down)))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def noise(id_column: str, seed: int):
    """Thousandths of a Gumbel value, the same for an id in every run with the same seed."""
    number = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(quoted(id_column)).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(number, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296))).cast("bigint")


def lowest_drawn(rows: DataFrame, share: float, count: int, order: list, accuracy: int = 10_000):
    """The row at place ``count`` when ``rows`` are put in ``order``, highest score first.

    ``share`` is about the part of the rows up to that place. A sketch of the scores
    brackets the place; the exact number of rows above the bracket and in it shows
    whether it holds the place. If not, the bracket grows until it does.
    """
    margin = 2 / accuracy
    while True:
        ends = [max(0.0, 1 - share - margin), min(1.0, 1 - share + margin)]
        low, high = rows.agg(F.percentile_approx("score", F.lit(ends), accuracy)).first()[0]
        if ends[0] == 0:
            low = rows.agg(F.min("score")).first()[0]
        above, inside = rows.agg(
            F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))
        ).first()
        if above < count <= above + inside:
            break
        margin *= 4
        if ends == [0.0, 1.0]:
            raise ValueError(f"{count} is not a place among {above + inside} rows")
    bracket = rows.where(F.col("score").between(low, high))
    return number_rows(bracket, [], order, "place", kind="bigint").where(F.col("place") == count - above).first()


def resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents, those like ``target`` with a higher chance.

    Returns one row per document: the id, ``n_features`` (runs of 1 to ``longest``
    words, repeats counted), ``weight`` (summed gains of its features), ``score``
    (weight plus noise) and ``rank`` (1 for the highest score; null if not drawn).
    Only documents of at least ``least_words`` words take part, and ``percent`` of
    their number, rounded down, are drawn. Equal scores go to the smaller id.

    Null and empty texts have no features and weight 0; they are drawn only if
    ``least_words`` is 0. Rows without an id share one noise value and come last among
    equal scores. Repeated rows each take part. With an empty target, all gains stem
    from the corpus alone; with no documents the result is empty. Columns other than
    the id and the text are not read, whatever their names.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets, text), bucket_counts(target, longest, buckets))
    kind = pa.struct([("features", pa.int64()), ("words", pa.int64()), ("weight", pa.int64())])

    @F.arrow_udf("struct<features: bigint, words: bigint, weight: bigint>")
    def weigh(bodies: pa.Array) -> pa.Array:
        rows = []
        for body in bodies:
            features = words = weight = 0
            for n, found in feature_buckets(body.as_py(), longest, buckets):
                features += len(found)
                words += len(found) if n == 1 else 0
                weight += int(gains[found].sum())
            rows.append({"features": features, "words": words, "weight": weight})
        return pa.array(rows, kind)

    row, words = free_name([id_column, *DRAW_COLUMNS], "row"), free_name([id_column, *DRAW_COLUMNS], "words")
    weighed = docs.select(quoted(id_column), weigh(binary_text(docs, text)).alias(row))
    scored = weighed.select(
        quoted(id_column),
        F.col(f"{row}.features").alias("n_features"),
        F.col(f"{row}.words").alias(words),
        F.col(f"{row}.weight").alias("weight"),
        (F.col(f"{row}.weight") + noise(id_column, seed)).alias("score"),
        F.monotonically_increasing_id().alias(row),
    )
    scored = materialize(scored)
    entered = scored.where(F.col(words) >= least_words)
    count = entered.count() * percent // 100
    result = [quoted(id_column), "n_features", "weight", "score"]
    nothing = F.lit(None).cast("bigint").alias("rank")
    if not count:
        return scored.select(*result, nothing)
    # Rows that share id and score still have an order, so that the draw has an exact end.
    order = [F.col("score").desc(), F.col(quoted(id_column)).asc_nulls_last(), F.col(row).asc()]
    last = lowest_drawn(entered, percent / 100, count, order)
    same = F.col(quoted(id_column)).eqNullSafe(F.lit(last[id_column]))
    before = F.col(quoted(id_column)).isNotNull() if last[id_column] is None else F.coalesce(
        F.col(quoted(id_column)) < F.lit(last[id_column]), F.lit(False))
    drawn = (F.col(words) >= least_words) & (
        (F.col("score") > last.score)
        | ((F.col("score") == last.score) & (before | (same & (F.col(row) <= last[row]))))
    )
    ranked = number_rows(scored.where(drawn), [], order, "rank", kind="bigint")
    return ranked.select(*result, "rank").unionByName(scored.where(~drawn).select(*result, nothing))


def resampled_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
