"""Dense row numbering without gathering all rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Keys per block when numbering: one window task per block.
DEFAULT_BLOCK = 100_000


def start_offsets(df: DataFrame, key: str, count_col: str, block: int = DEFAULT_BLOCK,
                  alias: str = "__start") -> DataFrame:
    """Add the 0-based position of each key's first row in key order.

    Rows of ``df`` are keys (unique ``key``, integer) that each own
    ``count_col`` rows. Counts are summed per block of keys; block offsets
    come from a running sum over the blocks (a table of size keys/block); keys are then numbered inside their block by a window
    partitioned by block. No step sees more than one block of keys.

    The keys are then dealt to all cores: they are few and small beside the rows
    that they own, which would otherwise all be made where the keys were numbered.
    """
    blocked = df.withColumn("__block", F.floor(F.col(key) / block))
    blocks = blocked.groupBy("__block").agg(F.sum(count_col).alias("__block_rows"))
    offsets = blocks.select(
        "__block",
        (F.sum("__block_rows").over(Window.orderBy("__block")) - F.col("__block_rows"))
        .alias("__offset"))
    inside = Window.partitionBy("__block").orderBy(key)
    return (blocked.join(offsets, "__block")
            .withColumn(alias, F.col("__offset") + F.sum(count_col).over(inside)
                        - F.col(count_col))
            .drop("__block", "__offset")
            .repartition(df.sparkSession.sparkContext.defaultParallelism, key))
