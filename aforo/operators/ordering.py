"""Order statistics over ``seq`` that never put a whole group in one task.

Admitting rows "in arrival order" needs, per show, the rank of each row by
``seq``; late-row rules need the largest capture time among earlier rows. A
plain window over ``partitionBy(show_id)`` would sort a hot show (a tenth of
a feed, or more) inside a single task.

Groups of up to ``2**(bits + 4)`` rows are ranked by such a window. For larger ones
``seq`` is cut into blocks of ``2**bits`` consecutive values and blocks
into super-blocks of ``2**bits`` blocks. Because ``seq`` is distinct after
de-duplication, every window below holds at most ``2**bits`` rows, except
the top one, which holds one row per non-empty super-block (``2**(2*bits)``
consecutive seq values each): prefix results are assembled from the
super-block prefix, the block prefix inside the super-block, and the row
prefix inside the block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BITS = 16


def _blocks(df: DataFrame, bits: int) -> DataFrame:
    return df.withColumn("_block", F.shiftright(F.col("seq"), bits)).withColumn(
        "_super", F.shiftright(F.col("seq"), 2 * bits)
    )


def large_groups(df: DataFrame, group_cols: Sequence[str], bits: int = DEFAULT_BITS) -> DataFrame:
    """The groups of ``df`` that have too many rows for one task. They are few, as each has so many."""
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1 << (bits + 4)).select(*group_cols)


def rank_by_seq(
    df: DataFrame,
    group_cols: Sequence[str],
    rank_col: str = "seq_rank",
    bits: int = DEFAULT_BITS,
) -> DataFrame:
    """Add ``rank_col``: the 1-based rank of each row's ``seq`` within its group.

    ``seq`` must be distinct within each group. Equivalent to
    ``row_number().over(partitionBy(group_cols).orderBy("seq"))``. ``df`` is read several times.
    """
    g = list(group_cols)
    large = F.broadcast(large_groups(df, g, bits))
    whole = F.row_number().over(Window.partitionBy(*g).orderBy("seq")).cast("long")
    small = df.join(large, g, "left_anti").withColumn(rank_col, whole)
    return small.unionByName(_rank_in_blocks(df.join(large, g, "left_semi"), g, rank_col, bits))


def _rank_in_blocks(df: DataFrame, g: list[str], rank_col: str, bits: int) -> DataFrame:
    """``rank_by_seq`` for groups too large for one task."""
    keyed = _blocks(df, bits)
    per_block = keyed.groupBy(*g, "_super", "_block").agg(F.count(F.lit(1)).alias("_n"))
    per_super = per_block.groupBy(*g, "_super").agg(F.sum("_n").alias("_sn"))
    earlier = Window.unboundedPreceding, -1
    super_off = per_super.select(
        *g,
        "_super",
        F.coalesce(F.sum("_sn").over(Window.partitionBy(*g).orderBy("_super").rowsBetween(*earlier)), F.lit(0)).alias("_soff"),
    )
    block_off = per_block.select(
        *g,
        "_super",
        "_block",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*g, "_super").orderBy("_block").rowsBetween(*earlier)), F.lit(0)
        ).alias("_boff"),
    )
    offsets = block_off.join(super_off, [*g, "_super"]).select(
        *g, "_block", (F.col("_soff") + F.col("_boff")).alias("_offset")
    )
    # Number rows inside each block first: the window's partitioning and sort
    # order then serve the join with the offsets, so rows are sorted only once.
    within = Window.partitionBy(*g, "_block").orderBy("seq")
    return (
        keyed.drop("_super")
        .withColumn("_rn", F.row_number().over(within))
        .join(offsets, [*g, "_block"])
        .withColumn(rank_col, (F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_block", "_offset", "_rn")
    )


def max_before_seq(df: DataFrame, value_col: str, out_col: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows with a smaller ``seq``.

    Null for the first row. Rows with equal ``seq`` are copies, of which one is kept: they
    share a block, so the pass that looks inside blocks drops them too. ``greatest``
    skips nulls, so a missing prefix at either level is simply ignored.
    """
    keyed = _blocks(df, bits)
    per_block = keyed.groupBy("_super", "_block").agg(F.max(value_col).alias("_bmax"))
    per_super = per_block.groupBy("_super").agg(F.max("_bmax").alias("_smax"))
    earlier = Window.unboundedPreceding, -1
    super_prefix = per_super.select(
        "_super", F.max("_smax").over(Window.orderBy("_super").rowsBetween(*earlier)).alias("_sp")
    )
    block_prefix = per_block.select(
        "_super",
        "_block",
        F.max("_bmax").over(Window.partitionBy("_super").orderBy("_block").rowsBetween(*earlier)).alias("_bp"),
    )
    prefix = block_prefix.join(super_prefix, "_super").select(
        "_block", F.greatest("_sp", "_bp").alias("_prefix")
    )
    within = Window.partitionBy("_block").orderBy("seq")
    return (
        keyed.drop("_super")
        .withColumns({
            "_inblock": F.max(value_col).over(within.rangeBetween(*earlier)),
            "_copy": F.row_number().over(within) - F.rank().over(within),
        })
        .filter("_copy = 0")
        .join(prefix, "_block")
        .withColumn(out_col, F.greatest(F.col("_prefix"), F.col("_inblock")))
        .drop("_block", "_prefix", "_inblock", "_copy")
    )

