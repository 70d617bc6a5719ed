"""Upsert by key: insert new keys, replace existing ones, never delete."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], run_ts: dt.datetime,
           counts: Observation | None = None, ts_column: str = "last_update") -> DataFrame:
    """Every source row stamped with ``run_ts`` plus target rows whose key is absent.

    Source values replace all non-key values of a matching key, also by NULL;
    target rows with keys missing from the source stay unchanged. One full
    outer join on the key gives the rows, and with ``counts`` also the numbers
    of inserted, updated and retained keys, which can be read there once the
    result has been computed. Applying the upsert twice with the same source
    and timestamp gives the same table.
    """
    values = [c for c in target.columns if c not in keys]
    stamped = source.withColumn(ts_column, F.lit(run_ts))
    new = stamped.select(*keys, F.struct(*[F.col(c).cast(target.schema[c].dataType).alias(c)
                                           for c in values]).alias("__new"))
    old = target.select(*keys, F.struct(*values).alias("__old"))
    both = new.join(old, list(keys), "full_outer")
    if counts is not None:
        is_new, is_old = F.col("__new").isNotNull(), F.col("__old").isNotNull()
        both = both.observe(counts, F.count_if(is_new & ~is_old).alias("inserted"),
                            F.count_if(is_new & is_old).alias("updated"),
                            F.count_if(~is_new).alias("retained"))
    return both.select(*keys, F.coalesce("__new", "__old").alias("__row")).select(
        *[F.col(c if c in keys else f"__row.{c}").alias(c) for c in target.columns])
