"""Groups of documents with similar word sequences, by a Jaccard join of 5-word shingles.

Shingles have one global order, by their hash. Similar documents are likely to agree
in the least shingle under a random order; several such agreements make a key, and
documents that share a key are compared. For that, the global order is cut into
fragments. In each fragment the shingles that pairs have in common are counted on
their own, and the counts are summed per pair, so that memory stays bounded however
long the documents are. Only links that join groups leave a task, never all pairs.

Large groups are compared in blocks. Most groups of near copies are one component after
that; only documents that are still apart from the rest then meet their whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.llm.columns import binary_text, free_name, give_memory_back, quoted, remove_folder, slices
from geoledger.llm.components import EDGES, connected_components, forest
from geoledger.llm.hashing import lower_ascii, mixed, word_hashes
from geoledger.session import materialize, new_run_dir
from geoledger.sources.tables import read_table


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct word sequences of a text; short texts are one sequence."""
    hashes = word_hashes(lower_ascii(text))
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    joined = hashes[: len(hashes) - width + 1].copy()
    for k in range(1, width):
        joined *= np.uint64(0x9E3779B97F4A7C15)
        joined += hashes[k : len(hashes) - width + 1 + k]
    return np.unique(mixed(joined))


def least_keys(shingles: np.ndarray, orders: np.ndarray, per_key: int) -> np.ndarray:
    """One key for each ``per_key`` random orders, from the least shingle in each order."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.array([(values * a + b).min() for a, b in orders.tolist()], np.uint64)
    keys = np.arange(len(orders) // per_key, dtype=np.uint64)
    for k in range(per_key):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + least[k::per_key])
    return keys.view(np.int64)


def common_shingles(sets: list[np.ndarray], others: list[np.ndarray], fragment: int) -> np.ndarray:
    """How many shingles each of ``sets`` shares with each of ``others``.

    The shingles that occur on both sides are cut, in order, into fragments of at most
    ``fragment``; each fragment gives a partial count for every pair.
    """
    total = np.zeros((len(sets), len(others)), np.float32)
    one, two = np.concatenate(sets), np.concatenate(others)
    order = np.intersect1d(one, two)
    sides = []
    for values, parts in ((one, sets), (two, others)):
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        place = np.minimum(np.searchsorted(order, values), max(len(order) - 1, 0))
        kept = order[place] == values if len(order) else np.zeros(len(values), bool)
        by_place = np.argsort(place[kept], kind="stable")
        sides.append((place[kept][by_place], owner[kept][by_place], len(parts)))
    for start in range(0, len(order), fragment):
        marks = []
        for place, owner, count in sides:
            a, b = np.searchsorted(place, [start, start + fragment])
            mark = np.zeros((count, min(fragment, len(order) - start)), np.float32)
            mark[owner[a:b], place[a:b] - start] = 1
            marks.append(mark)
        total += marks[0] @ marks[1].T
    return total


def block_meetings(members: DataFrame) -> DataFrame:
    """Deal each group of ``members`` (key, node, blocks) to blocks that are compared within.

    A group of several blocks is dealt twice, in independent ways, so that a group of
    near copies becomes one component although only a few of its pairs are compared.
    """
    first, again = (
        F.xxhash64("key", F.lit(way), F.pmod(F.xxhash64("node", "key", F.lit(way)), "blocks")) for way in (0, 1)
    )
    ways = F.when(F.col("blocks") > 1, F.array(first, again)).otherwise(F.array(first))
    return members.select(
        F.explode(ways).alias("meeting"), "node", F.lit(False).alias("second"), F.lit(True).alias("inner")
    )


def still_apart(members: DataFrame, components: DataFrame, block: int) -> DataFrame:
    """Members of groups of several blocks that are not yet one component.

    ``outside`` marks those that are not in the largest component of their group;
    ``parts`` is the number of blocks that these fill.
    """
    labelled = (
        members.where("blocks > 1")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    largest = (
        labelled.groupBy("key", "component")
        .agg(F.count("*").alias("share"))
        .groupBy("key")
        .agg(F.max(F.struct("share", "component")).alias("main"), F.sum("share").alias("total"))
        .where("total > main.share")
        .select("key", "main.component", F.ceil((F.col("total") - F.col("main.share")) / block).alias("parts"))
        .withColumnRenamed("component", "main")
    )
    return labelled.join(largest, "key").select(
        "key", "node", "blocks", "parts", (F.col("component") != F.col("main")).alias("outside")
    )


def guest_meetings(apart: DataFrame) -> DataFrame:
    """Let every member that is outside the largest component meet its whole group."""

    def up_to(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))

    seat, part = (F.pmod(F.xxhash64("node"), F.col(c)) for c in ("blocks", "parts"))
    hosts = apart.select("key", "node", seat.alias("seat"), up_to("parts").alias("part"), F.lit(False).alias("second"))
    guests = apart.where("outside").select(
        "key", "node", up_to("blocks").alias("seat"), part.alias("part"), F.lit(True).alias("second")
    )
    return hosts.unionByName(guests).select(
        F.xxhash64("key", "seat", "part").alias("meeting"), "node", "second", F.lit(False).alias("inner")
    )


def similar_documents(
    docs: DataFrame,
    *,
    text: str = "text",
    id_column: str = "doc_id",
    words: int = 5,
    percent: int = 80,
    keys: int = 20,
    per_key: int = 3,
    block: int = 1024,
    fragment: int = 4096,
    seed: int = 5,
) -> DataFrame:
    """Group documents whose sets of distinct word sequences overlap enough.

    Two documents are linked when 100 times the size of the intersection is at least
    ``percent`` times that of the union. Words are lower-cased in ASCII and parted by
    white space; a text of fewer than ``words`` words is one sequence. Returns one row
    per input row: the id, ``n_shingles`` (size of the set) and ``component_id`` (smallest
    id reachable by links, its own included).

    With the given ``keys`` a pair at exactly 80 percent is missed with a probability
    below one in a million, and more similar pairs more rarely.

    Null texts and texts without words have an empty set and link with nothing. Equal
    texts always link. Repeated ids stand for one document. Other columns are ignored.
    """
    body = free_name([id_column], "body")
    rng = np.random.default_rng(seed)
    orders = rng.integers(1, 1 << 32, (keys * per_key, 2), dtype=np.uint32) | np.uint32(1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, marks, found, stored = [], [], [], []
            for value in batch.column("body").to_pylist():
                shingles = shingle_set(value, words)
                sizes.append(len(shingles))
                marks.append(int(mixed(shingles.copy()).sum(dtype=np.uint64).view(np.int64)))
                found.append(least_keys(shingles, orders, per_key) if len(shingles) else None)
                stored.append((shingles >> np.uint64(32)).astype(np.uint32).tobytes())
            yield pa.record_batch(
                [
                    batch.column("id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(marks, pa.int64()),
                    pa.array(found, pa.list_(pa.int64())),
                    pa.array(stored, pa.binary()),
                ],
                ["id", "size", "mark", "keys", "shingles"],
            )

    folder = new_run_dir(docs.sparkSession, "shingles")
    docs.select(F.col(quoted(id_column)).cast("bigint").alias("id"), binary_text(docs, text).alias("body")).mapInArrow(
        read, "id bigint, size bigint, mark bigint, keys array<bigint>, shingles binary"
    ).write.parquet(f"{folder}/sets")
    sets = docs.sparkSession.read.parquet(f"{folder}/sets")

    # Documents with equal sets are one node from here on.
    same = ["size", "mark"]
    first = sets.where("size > 0").groupBy(same).agg(F.min("id").alias("node"))
    entries = (
        sets.select(*same, "id", F.explode("keys").alias("key"))
        .groupBy("key", *same)
        .agg(F.min("id").alias("node"))
    )
    # Of keys shared by the very same documents, one is enough.
    same_members = F.sum(F.xxhash64("node").cast("decimal(38,0)"))
    groups = (
        entries.groupBy("key")
        .agg(F.count("*").alias("count"), same_members.alias("members"))
        .where("count > 1")
        .groupBy("count", "members")
        .agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("count") / block).alias("blocks"))
    )
    entries.select("key", "node").join(groups, "key").write.parquet(f"{folder}/groups")
    members = docs.sparkSession.read.parquet(f"{folder}/groups")

    def compare(rows: list[tuple[int, bool, bool, bytes]]) -> np.ndarray:
        ids = np.array([r[0] for r in rows])
        second, inner = np.array([r[1] for r in rows]), rows[0][2]
        values = [np.frombuffer(r[3], np.uint32) for r in rows]
        one = np.flatnonzero(~second)
        two = one if inner else np.flatnonzero(second)
        if not len(one) or not len(two):
            return np.zeros((0, 2), np.int64)
        common = common_shingles([values[i] for i in one], [values[i] for i in two], fragment)
        sizes = np.array([len(v) for v in values], np.float64)
        union = sizes[one][:, None] + sizes[two][None] - common
        return forest(100.0 * common >= percent * union, ids[one], ids[two])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, bool, bool, bytes]] = []
        meeting = None
        found: list[np.ndarray] = []
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("meeting", "node", "second", "inner", "shingles"))
            for key, *row in zip(*columns, strict=True):
                if key != meeting and held:
                    found.append(compare(held))
                    held = []
                meeting = key
                held.append(tuple(row))
            if found:
                yield edge_batch(found)
                found = []
                give_memory_back()
        if held:
            yield edge_batch([compare(held)])

    def meet(parts: DataFrame) -> DataFrame:
        return (
            parts.join(sets.select(F.col("id").alias("node"), "shingles"), "node")
            .repartition("meeting")
            .sortWithinPartitions("meeting")
            .select("meeting", "node", "second", "inner", "shingles")
            .mapInArrow(link, EDGES)
        )

    components = connected_components(meet(block_meetings(members)))
    # Read back from a file, the few that are left have a known size, by which Spark picks the join.
    still_apart(members, components, block).write.parquet(f"{folder}/apart")
    apart = docs.sparkSession.read.parquet(f"{folder}/apart")
    if not apart.isEmpty():
        known = components.withColumnRenamed("component", "lower")
        components = connected_components(meet(guest_meetings(apart)).unionByName(known))
    component = F.coalesce("component", "node", "id")
    grouped = (
        sets.select("id", *same)
        .join(first.join(components, "node", "left"), same, "left")
        .select(
            F.col("id").alias(id_column), F.col("size").alias("n_shingles"), component.alias("component_id")
        )
    )
    result = materialize(grouped)
    remove_folder(docs.sparkSession, folder)
    return result


def edge_batch(parts: list[np.ndarray]) -> pa.RecordBatch:
    edges = np.concatenate(parts)
    return pa.record_batch([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["node", "lower"])


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their 5-word sequences."""
    return similar_documents(read_table(spark, data_dir, "documents"))
