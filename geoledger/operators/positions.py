"""Row positions within groups that stay balanced when one group is huge.

A plain ``row_number()`` window sends every row of a group to one task, so a hot
project or point would serialise on one core. Here rows are range-partitioned on
(group, order) keys, so a large group spreads over many contiguous partitions.
Each partition numbers its share of a group locally; a small table of per
partition counts gives every share its offset, and the two add up to the exact
global position.

The locally numbered rows are checkpointed to the session's shared folder before
they feed both the offset table and the final join: the range bounds come from
sampling, so two independent evaluations could place rows differently. The
checkpoint also cuts the lineage, so a lost executor never re-samples.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoledger.session import shared_dir


def number_rows(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    name: str = "position",
    partitions: int | None = None,
    kind: str = "int",
) -> DataFrame:
    """Add ``name``: 1-based position of each row within ``by`` in ``order``.

    ``order`` holds sort expressions (``F.col(c).asc_nulls_last()`` and the
    like). Ties keep an arbitrary but consistent order. ``by`` may be empty for
    one global numbering; groups of over two billion rows need ``kind`` bigint.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part, local, offset, size = "_np_part", "_np_local", "_np_offset", "_np_size"
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in by], *order)
    ranged = ranged.withColumn(part, F.spark_partition_id())
    numbered = ranged.withColumn(
        local, F.row_number().over(Window.partitionBy(part, *by).orderBy(*order))
    )
    shared_dir(spark)
    numbered = numbered.checkpoint(eager=True)
    counts = numbered.groupBy(part, *by).agg(F.max(local).alias(size))
    before = Window.partitionBy(*by).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        part, *by, F.coalesce(F.sum(size).over(before), F.lit(0)).alias(offset)
    )
    o = offsets.alias("_np_o")
    m = numbered.alias("_np_m")
    conds = [F.col(f"_np_m.{part}") == F.col(f"_np_o.{part}")] + [
        F.col(f"_np_m.{c}").eqNullSafe(F.col(f"_np_o.{c}")) for c in by
    ]
    joined = m.join(o, reduce(lambda a, b: a & b, conds), "inner")
    cols = [F.col(f"_np_m.{c}") for c in df.columns]
    pos = (F.col(f"_np_o.{offset}") + F.col(f"_np_m.{local}")).cast(kind).alias(name)
    return joined.select(*cols, pos)


def max_before(df: DataFrame, order: str, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value`` over rows with a smaller ``order``.

    A global running maximum without a single-partition window: rows are
    range-partitioned on ``order``; each partition computes its running maximum
    locally, and the maxima of all earlier partitions (a table with one row per
    partition) are combined in. Rows with equal ``order`` do not see each other.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part, local, carried = "_mb_part", "_mb_local", "_mb_carried"
    ranged = df.repartitionByRange(n, F.col(order).asc()).withColumn(part, F.spark_partition_id())
    w = Window.partitionBy(part).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    local_df = ranged.withColumn(local, F.max(value).over(w))
    shared_dir(spark)
    local_df = local_df.checkpoint(eager=True)
    part_max = local_df.groupBy(part).agg(F.max(value).alias("_mb_pmax"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carry = part_max.select(part, F.max("_mb_pmax").over(earlier).alias(carried))
    out = local_df.join(carry, part, "left")
    return out.select(*df.columns, F.greatest(local, carried).alias(name))


def ranged(df: DataFrame, by: list[str], order: list[Column], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned on (group, order) keys, tagged with ``_rg_part``.

    The result is checkpointed: the range bounds come from sampling, and every
    later scan must see each row in the same partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in by], *order)
    shared_dir(spark)
    return out.withColumn("_rg_part", F.spark_partition_id()).checkpoint(eager=True)


def scan_preceding(df: DataFrame, by: list[str], order: list[Column], specs: list[tuple[str, str, str, bool]]) -> DataFrame:
    """Running aggregates over the earlier rows of each group, without hot tasks.

    ``df`` comes from :func:`ranged` (it carries ``_rg_part``). Each spec is
    ``(name, kind, column, inclusive)`` with kind ``max``, ``sum`` or ``prev``
    (the value of the previous row, null for a group's first row). Rows are
    ordered by ``order`` within ``by``; the order must be total within a group.
    Each partition's share of a group is scanned locally, the shares' totals of
    the earlier partitions are carried in, and the two are combined.
    """
    part = "_rg_part"
    w = Window.partitionBy(part, *by).orderBy(*order)
    local = df.withColumn("_rg_rn", F.row_number().over(w))
    summary_aggs = []
    for name, kind, col, inclusive in specs:
        frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        if kind == "max":
            local = local.withColumn(f"_l_{name}", F.max(col).over(frame))
            summary_aggs.append(F.max(col).alias(f"_s_{name}"))
        elif kind == "sum":
            local = local.withColumn(f"_l_{name}", F.sum(col).over(frame))
            summary_aggs.append(F.sum(col).alias(f"_s_{name}"))
        elif kind == "prev":
            local = local.withColumn(f"_l_{name}", F.lag(col).over(w))
            summary_aggs.append(F.max_by(col, "_rg_rn").alias(f"_s_{name}"))
        else:
            raise ValueError(kind)
    local = local.checkpoint(eager=True)
    summary = local.groupBy(part, *by).agg(*summary_aggs)
    earlier = Window.partitionBy(*by).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carried_cols = []
    for name, kind, _, _ in specs:
        if kind == "max":
            carried_cols.append(F.max(f"_s_{name}").over(earlier).alias(f"_c_{name}"))
        elif kind == "sum":
            carried_cols.append(F.sum(f"_s_{name}").over(earlier).alias(f"_c_{name}"))
        else:
            carried_cols.append(F.lag(f"_s_{name}").over(Window.partitionBy(*by).orderBy(part)).alias(f"_c_{name}"))
    carry = summary.select(part, *by, *carried_cols).alias("_rg_c")
    m = local.alias("_rg_m")
    cond = [F.col(f"_rg_m.{part}") == F.col(f"_rg_c.{part}")] + [
        F.col(f"_rg_m.{c}").eqNullSafe(F.col(f"_rg_c.{c}")) for c in by]
    joined = m.join(carry, reduce(lambda a, b: a & b, cond), "left")
    out = [F.col(f"_rg_m.{c}") for c in df.columns]
    for name, kind, _, _ in specs:
        lc, cc = F.col(f"_rg_m._l_{name}"), F.col(f"_rg_c._c_{name}")
        if kind == "max":
            out.append(F.greatest(lc, cc).alias(name))
        elif kind == "sum":
            out.append(F.when(lc.isNull() & cc.isNull(), F.lit(None)).otherwise(
                F.coalesce(lc, F.lit(0)) + F.coalesce(cc, F.lit(0))).alias(name))
        else:
            out.append(F.when(F.col("_rg_m._rg_rn") == 1, cc).otherwise(lc).alias(name))
    return joined.select(*out)
