"""Seeded pseudo-random draws as column expressions.

A draw is the first 32 bits of ``md5('<seed>:<column>:<id parts>')``, so it
depends only on the seed, the column being generated and the row's ids -- not
on partitioning, task order or the number of executors. Every generated
value is a function of these draws, which makes a generated table repeatable
for a seed at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DRAW_RANGE = 1 << 32


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    return F.lit(c)


def draw(seed: int, column: str, *ids) -> Column:
    """Uniform integer in [0, 2**32) for (seed, column, ids)."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(column),
                      *[_col(i).cast("string") for i in ids])
    return F.conv(F.substr(F.md5(key), F.lit(1), F.lit(8)), 16, 10).cast("bigint")


def uniform_int(seed: int, column: str, ids: Sequence, lo, hi) -> Column:
    """Uniform integer in [lo, hi] (bounds may be columns). Ranges beyond one draw take two."""
    lo, hi = _col(lo), _col(hi)
    span, first = hi - lo + 1, draw(seed, column, *ids)
    wide = first * (1 << 30) + F.shiftright(draw(seed, f"{column}#low", *ids), 2)
    return (lo + F.pmod(F.when(span <= DRAW_RANGE, first).otherwise(wide), span)).cast("bigint")


def uniform_fraction(seed: int, column: str, ids: Sequence) -> Column:
    """Uniform double in [0, 1)."""
    return draw(seed, column, *ids) / F.lit(float(DRAW_RANGE))


def chance(seed: int, column: str, ids: Sequence, p: float) -> Column:
    """True with probability ``p``."""
    return uniform_fraction(seed, column, ids) < F.lit(p)


def choice(seed: int, column: str, ids: Sequence, values: Sequence) -> Column:
    """One of ``values``, uniformly."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(draw(seed, column, *ids), len(values)) + 1).cast("int"))


def weighted(seed: int, column: str, ids: Sequence, values: Sequence,
             weights: Sequence[float]) -> Column:
    """One of ``values`` with the given weights (cumulative thresholds on one draw)."""
    total = float(sum(weights))
    u = uniform_fraction(seed, column, ids)
    acc, expr = 0.0, None
    for value, weight in zip(values[:-1], weights[:-1]):
        acc += weight / total
        expr = (F.when(u < acc, F.lit(value)) if expr is None
                else expr.when(u < acc, F.lit(value)))
    last = F.lit(values[-1])
    return expr.otherwise(last) if expr is not None else last


def date_between(seed: int, column: str, ids: Sequence, start: Column, end: Column) -> Column:
    """Uniform date in [start, end], both inclusive."""
    days = F.datediff(end, start)
    return F.date_add(start, F.pmod(draw(seed, column, *ids), days + 1).cast("int"))


def timestamp_between(seed: int, column: str, ids: Sequence, start: Column,
                      end: Column) -> Column:
    """Uniform timestamp (whole seconds) in [start, end]."""
    s, e = F.unix_timestamp(start), F.unix_timestamp(end)
    return F.timestamp_seconds(s + F.pmod(draw(seed, column, *ids), e - s + 1))


def digits(seed: int, column: str, ids: Sequence, n: int) -> Column:
    """A string of ``n`` decimal digits (one draw per nine digits)."""
    parts = []
    for i, start in enumerate(range(0, n, 9)):
        width = min(9, n - start)
        value = F.pmod(draw(seed, f"{column}#{i}", *ids), 10 ** width).cast("string")
        parts.append(F.lpad(value, width, "0"))
    return F.concat(*parts)
