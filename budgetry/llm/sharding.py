"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from budgetry.sources.tables import materialize

#: Rows of one input partition that share a running sum (a power of two).
BLOCK_BITS = 16


def shard_by_bytes(rows: DataFrame, size: Column, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place in its shard, from 0).

    Rows keep the order in which the input is read.  Each block of at most
    65,536 rows of an input partition is summed, the few block totals get
    a running sum, and with it every row knows how many bytes lie before
    it.  Shards are cut at equal shares of the total, so two shards differ
    by less than two rows' sizes.  ``size`` must be positive; a null size
    counts as 1.  The rows (only the given columns) are stored once, as
    their order must not change between the passes.  Existing ``shard`` and
    ``slot`` columns are replaced; an empty table stays empty.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = materialize(rows.select(
        F.struct(*kept).alias("row"), F.coalesce(size, F.lit(1)).cast("long").alias("bytes"),
        F.monotonically_increasing_id().alias("position"),
    )).withColumn("block", F.shiftright("position", BLOCK_BITS))

    everything, before = Window.partitionBy(), Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("block").agg(F.sum("bytes").alias("block_bytes"), F.count("*").alias("block_rows")).select(
        "block", F.sum("block_bytes").over(everything).alias("total"),
        F.coalesce(F.sum("block_bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("block_rows").over(before), F.lit(0)).alias("rows_before"),
    )
    inside = Window.partitionBy("block").orderBy("position")
    numbered = (
        placed
        .withColumn("bytes_inside", F.sum("bytes").over(inside) - F.col("bytes"))
        .withColumn("rows_inside", F.row_number().over(inside) - 1)
        .join(blocks, "block")
        .select(
            "row", (F.col("rows_before") + F.col("rows_inside")).alias("number"),
            F.expr(f"(bytes_before + bytes_inside) * {int(shards)} div total").cast("int").alias("shard"),
        )
    )
    starts = numbered.groupBy("shard").agg(F.min("number").alias("first"))  # one row per shard
    return numbered.join(F.broadcast(starts), "shard").select(
        "row.*", "shard", (F.col("number") - F.col("first")).alias("slot"))
