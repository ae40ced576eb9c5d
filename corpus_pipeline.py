"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents that it keeps, with
their columns; the last one returns packed training sequences. ``run`` writes every
stage as Parquet under the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.llm.columns import free_name, quoted
from geoledger.llm.decontaminate import benchmark_overlap, contaminated
from geoledger.llm.language import identify_language, language_model
from geoledger.llm.packing import byte_tokens, pack_sequences
from geoledger.llm.repeats import without_repeats
from geoledger.llm.shingles import similar_documents
from geoledger.session import materialize, new_run_dir
from geoledger.sources.tables import read_table

# Ids of dropped documents are sent to all tasks up to this number, and joined by a shuffle beyond.
BROADCAST_IDS = 2_000_000


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: no letters, or no language likelier than not."""
    guess = free_name(docs.columns, "guess")
    found = identify_language(docs, language_model(docs), into=guess)
    return found.where(~F.col(f"{guess}.rejected")).drop(guess)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates.

    Documents without an id, or with one that others have too, are told apart by their
    contents and rank last.
    """
    row, again = free_name(docs.columns, "row"), free_name(docs.columns, "again")
    own = F.xxhash64(*map(quoted, docs.columns)).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    numbered = docs.withColumn(row, F.col("doc_id").cast("bigint"))
    repeated = numbered.groupBy(row).agg(F.count("*").alias(again)).where(F.col(again) > 1)
    repeated = materialize(repeated.where(F.col(row).isNotNull()))
    if number := repeated.count():
        numbered = numbered.join(F.broadcast(repeated) if number <= BROADCAST_IDS else repeated, row, "left")
        numbered = numbered.withColumn(row, F.when(F.col(again).isNull(), F.col(row))).drop(again)
    numbered = numbered.withColumn(row, F.coalesce(row, own))
    groups = similar_documents(numbered.select(row, "text"), id_column=row)
    others = materialize(groups.where(F.col(row) != F.col("component_id")).select(row).distinct())
    if others.count() <= BROADCAST_IDS:
        others = F.broadcast(others)
    kept = numbered.join(others, row, "left_anti")
    if not groups.groupBy(row).count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates([row])
    return kept.drop(row)


def repeats_cut(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut repeated passages of more than 50 words; documents with nothing else go.

    Characters that a cut splits are dropped, and ``n_chars`` follows the text.
    """
    rest, cut, known = (free_name(docs.columns, name) for name in ("rest", "cut", "known"))
    others = [c for c in docs.columns if c.lower() != "text"]
    marked = docs.withColumn(known, F.col("text").isNotNull())
    # The text comes back from its bytes, so that it is not shuffled twice.
    found = without_repeats(marked, length=51, in_words=True, keep=[*others, known], body=rest, into=cut)
    text, touched = F.col(rest).cast("string"), F.col(f"{cut}.n_removed") > 0
    whole = F.when(F.is_valid_utf8(text), text).otherwise(
        F.replace(F.make_valid_utf8(text), F.lit("�"), F.lit(""))
    )
    found = found.withColumn("text", F.when(touched, whole).when(F.col(known), text))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        length = F.when(touched, F.char_length("text").cast(kind)).otherwise(F.col("n_chars"))
        found = found.withColumn("n_chars", length)
    return found.where(~touched | F.col("text").rlike(r"\S")).select(*map(quoted, docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more comes from benchmark texts."""
    overlap = free_name(docs.columns, "overlap")
    found = benchmark_overlap(docs, read_table(spark, data_dir, "benchmark"), into=overlap)
    return found.where(~contaminated(overlap)).drop(overlap)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents, as byte tokens, into training sequences."""
    return pack_sequences(docs, byte_tokens())


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", repeats_cut),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
