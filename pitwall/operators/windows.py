"""Ordered computations over groups that grow, in blocks, so that no task holds a whole group.

A group is cut into blocks of its order column. What lies before a block is worked out on one row per block, and
only the rows of a block are put in order together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 32


def _with_block(rows: DataFrame, order: str, block: int) -> DataFrame:
    return rows.withColumn("_block", F.floor(F.col(order) / block))


def _join_blocks(rows: DataFrame, blocks: DataFrame, group: list[str]) -> DataFrame:
    """Adds the columns of ``blocks`` to each row of the block; NULL groups match as well."""
    keys = [*group, "_block"]
    renamed = blocks.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = [rows[k].eqNullSafe(renamed[f"_of_{k}"]) for k in keys]
    return rows.join(renamed, same).drop(*[f"_of_{k}" for k in keys])


def running_sum(rows: DataFrame, group: list[str], order: str, value: str, into: str, block: int = BLOCK) -> DataFrame:
    """Adds ``into``: the sum of ``value`` over the rows of the group up to the row's place, equal places included."""
    rows = _with_block(rows, order, block)
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*group, "_block").agg(F.sum(value).alias("_total")).select(
        *group, "_block", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before")
    )
    upto = Window.partitionBy(*group, "_block").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = rows.withColumn(into, F.sum(value).over(upto))
    return _join_blocks(own, blocks, group).withColumn(into, F.col("_before") + F.coalesce(into, F.lit(0))).drop("_block", "_before")


def previous_value(rows: DataFrame, group: list[str], order: str, value: str, into: str, block: int = BLOCK) -> DataFrame:
    """Adds ``into``: ``value`` of the row before in the group, by ``order`` and then ``value``; NULL for the first."""
    rows = _with_block(rows, order, block)
    blocks = rows.groupBy(*group, "_block").agg(F.max(F.struct(order, value)).alias("_last"))
    earlier = F.lag("_last").over(Window.partitionBy(*group).orderBy("_block"))
    blocks = blocks.select(*group, "_block", earlier[value].alias("_before"))
    place = Window.partitionBy(*group, "_block").orderBy(order, value)
    own = rows.withColumns({into: F.lag(value).over(place), "_nth": F.row_number().over(place)})
    return _join_blocks(own, blocks, group).withColumn(into, F.when(F.col("_nth") == 1, F.col("_before")).otherwise(F.col(into))).drop("_block", "_before", "_nth")


def add_rank(rows: DataFrame, group: list[str], descending: list[str], into: str) -> DataFrame:
    """Adds ``into``: the rank in the group, largest first; equal rows share a rank and the next one skips.

    Only the distinct values are put in order, each with its number of rows.
    """
    keys = [*group, *descending]
    above = Window.partitionBy(*group).orderBy(*[F.desc(c) for c in descending]).rowsBetween(Window.unboundedPreceding, -1)
    ranks = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn(into, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int"))
    renamed = ranks.drop("_n").withColumnsRenamed({k: f"_of_{k}" for k in keys})
    return rows.join(renamed, [rows[k].eqNullSafe(renamed[f"_of_{k}"]) for k in keys]).drop(*[f"_of_{k}" for k in keys])
