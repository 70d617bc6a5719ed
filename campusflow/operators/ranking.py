"""Ordering and top-n with NULLs ranked first and explicit tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_n(df: DataFrame, by: str, n: int = 1, tiebreak: Sequence[str] = (),
          nulls_first: bool = True) -> DataFrame:
    """The ``n`` rows with the largest ``by``; ties broken by ``tiebreak`` ascending.

    A NULL ``by`` ranks above every number when ``nulls_first`` (the order a
    relational ``ORDER BY ... DESC`` gives). Runs as a per-partition top-n and
    a final merge of ``n`` rows per partition, never a full sort.
    """
    key = F.col(by).desc_nulls_first() if nulls_first else F.col(by).desc_nulls_last()
    order = [key] + [F.col(c).asc_nulls_last() for c in tiebreak]
    return df.orderBy(*order).limit(n)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows for a look."""
    return df.limit(n)


def text_extreme_by_key(df: DataFrame, key: str, text: str, alias: str | None = None,
                        largest: bool = False) -> DataFrame:
    """(key, text): the smallest (or with ``largest`` the largest) non-NULL text per key.

    MIN and MAX over text keep a variable-width buffer, which Spark aggregates
    by sorting. The rows are first reduced to distinct (key, text) pairs, a
    hash aggregation with both as grouping keys and partial map-side, so the
    sort-based step only sees the few spellings each key carries, not every
    row. Keys whose texts are all NULL get NULL.
    """
    pick = F.max(text) if largest else F.min(text)
    return (df.select(key, text).distinct()
            .groupBy(key).agg(pick.alias(alias or text)))
