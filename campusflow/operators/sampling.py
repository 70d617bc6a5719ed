"""Repeatable uniform row sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """``n`` rows, each row equally likely; the same seed and input give the same rows.

    Every row gets a pseudo-random 64-bit key from a hash of the seed and the
    row's content, so the draw does not depend on how the input is split into
    partitions. The ``n`` smallest keys are kept with a per-partition top-n, so
    only ``n`` rows per partition reach the final merge; there is no shuffle of
    the table. Identical rows share a key and are interchangeable in the output.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.withColumn("__key", key).orderBy("__key", *df.columns).limit(n).drop("__key")
