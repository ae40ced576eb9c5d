"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.session import materialize

EDGES = "node bigint, lower bigint"


def forest(links: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Edges (node, smallest node of its group) of a block of links.

    ``links[i, j]`` says whether the nodes ``rows[i]`` and ``columns[j]`` are linked.
    """
    far = np.iinfo(np.int64).max
    at, to = np.nonzero(links)
    if not len(at):
        return np.zeros((0, 2), np.int64)
    by_column = np.argsort(to, kind="stable")
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    column_starts = np.flatnonzero(np.diff(to[by_column], prepend=-1))
    used_rows, used_columns = at[starts], to[by_column][column_starts]
    row_label, column_label = np.full(len(rows), far), np.full(len(columns), far)
    row_label[used_rows], column_label[used_columns] = rows[used_rows], columns[used_columns]
    while True:
        before = row_label.copy(), column_label.copy()
        least = np.minimum.reduceat(column_label[to], starts)
        row_label[used_rows] = np.minimum(row_label[used_rows], least)
        least = np.minimum.reduceat(row_label[at[by_column]], column_starts)
        column_label[used_columns] = np.minimum(column_label[used_columns], least)
        if (row_label == before[0]).all() and (column_label == before[1]).all():
            break
    edges = np.concatenate(
        [
            np.stack([rows[used_rows], row_label[used_rows]], 1),
            np.stack([columns[used_columns], column_label[used_columns]], 1),
        ]
    )
    return np.unique(edges[edges[:, 0] != edges[:, 1]], axis=0)


def thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep of each batch of edges only a forest with the same components."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(node: int, parent=parent) -> int:
            top = node
            while parent.get(top, top) != top:
                top = parent[top]
            while node != top:
                parent[node], node = top, parent.get(node, node)
            return top

        for node, lower in zip(*(batch.column(c).to_pylist() for c in (0, 1)), strict=True):
            one, two = root(node), root(lower)
            parent[max(one, two)] = min(one, two)
        pairs = [(node, root(node)) for node in list(parent)]
        pairs = [(node, top) for node, top in pairs if node != top]
        if pairs:
            nodes, tops = zip(*pairs, strict=True)
            yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array(tops, pa.int64())], ["node", "lower"])


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has an edge to a smaller one.

    ``edges`` has the columns ``node`` and ``lower`` (bigint, ``lower < node``). Returns
    ``node`` and ``component``; a node that is the smallest of its component is left
    out. Repeated edges do not matter; no edges give no rows.

    Each round points every node and its neighbours at the smallest of them, first
    among larger neighbours, then among smaller ones. The number of rounds grows with
    the logarithm of the longest path. Only minima are gathered per node.
    """
    edges = materialize(edges.select("node", "lower").mapInArrow(thinned, EDGES).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("lower").alias("node"), F.col("node").alias("lower")))
        least = both.groupBy("node").agg(F.min("lower").alias("least"))
        large = both.where("lower > node").join(least, "node").select(
            F.col("lower").alias("node"), F.least("node", "least").alias("lower")
        )
        large = edges.join(least, "node").select("node", F.col("least").alias("lower")).unionByName(large)
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("lower").alias("least"))
        small = large.join(least, "node").select(
            F.explode(
                F.array(
                    F.struct("node", F.col("least").alias("lower")),
                    F.struct(F.col("lower").alias("node"), F.col("least").alias("lower")),
                )
            ).alias("edge")
        )
        edges = materialize(small.select("edge.*").where("node > lower").distinct())
        now = edges.agg(
            F.count("*"), F.sum(F.xxhash64("node", "lower").cast("decimal(38,0)"))
        ).first()
        if now == before:
            return edges.withColumnRenamed("lower", "component")
        before = now
