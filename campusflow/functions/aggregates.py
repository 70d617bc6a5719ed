"""Aggregate expressions that stay in Spark's partial/final hash aggregation."""

from __future__ import annotations

import decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Offsets that turn a 32-bit integer into a non-negative number, and the
# widths of the parts packed into one ranking key by arg_max_nulls_first.
_INT_OFFSET = 2 ** 31
_VALUE_PART = 2 ** 33
_BY_PART = 2 ** 32


def _dec(v: int) -> Column:
    return F.lit(decimal.Decimal(v)).cast("decimal(38,0)")


def peak_key(value: str | Column, by: str | Column) -> Column:
    """A number that is largest for the row with the largest ``by``; a NULL ``by`` ranks above all.

    Both columns are 32-bit integers. Ties go to the smallest ``value``, and a
    NULL ``value`` loses every tie. The ranking (``by`` NULL, then ``by``,
    then the negated ``value``) is packed into one ``decimal(38,0)``, so picking
    a row is a plain MAX over a fixed-width buffer, which runs in hash
    aggregation, partial map-side, and can be carried on with later rows.
    """
    value, by = _col(value), _col(by)
    value_part = F.when(value.isNull(), F.lit(0)).otherwise(
        F.lit(_INT_OFFSET).cast("bigint") - value.cast("bigint"))
    by_part = F.coalesce(by.cast("bigint"), F.lit(0).cast("bigint")) + F.lit(_INT_OFFSET)
    null_part = by.isNull().cast("int")
    return (null_part.cast("decimal(38,0)") * _dec(_BY_PART * _VALUE_PART)
            + by_part.cast("decimal(38,0)") * _dec(_VALUE_PART)
            + value_part.cast("decimal(38,0)"))


def value_of_peak(key: str | Column) -> Column:
    """The ``value`` that :func:`peak_key` packed into the key's low part."""
    low = F.pmod(_col(key), _dec(_VALUE_PART)).cast("bigint")
    return F.when(low > 0, (F.lit(_INT_OFFSET).cast("bigint") - low).cast("int"))


def arg_max_nulls_first(value: str | Column, by: str | Column) -> Column:
    """Value of the row with the largest ``by``, ranked as in :func:`peak_key`."""
    return value_of_peak(F.max(peak_key(value, by)))


# Room for a time in microseconds beside a value in one key.
_TIME_PART = 2 ** 53


def since_key(value: str | Column, at: str | Column) -> Column:
    """A number that is largest for the largest ``value``, and among equal ones for the earliest time.

    The value is a 32-bit integer; NULL gives NULL. Value and time share one
    fixed-width key, as in :func:`peak_key`.
    """
    early = _dec(_TIME_PART - 1) - F.unix_micros(_col(at)).cast("decimal(38,0)")
    return (_col(value).cast("bigint") + F.lit(_INT_OFFSET)).cast("decimal(38,0)") * _dec(_TIME_PART) + early


def value_of_since(key: str | Column) -> Column:
    """The value packed by :func:`since_key`."""
    key = _col(key)
    place = (key - F.pmod(key, _dec(_TIME_PART))) / _dec(_TIME_PART)
    return (place.cast("bigint") - F.lit(_INT_OFFSET)).cast("int")


def time_of_since(key: str | Column) -> Column:
    """The time packed by :func:`since_key`."""
    return F.timestamp_micros(F.lit(_TIME_PART - 1) - F.pmod(_col(key), _dec(_TIME_PART)).cast("bigint"))


def square_sum(c: str | Column) -> Column:
    """Exact sum of the squares of an integer column."""
    c = _col(c).cast("decimal(19,0)")
    return F.sum((c * c).cast("decimal(28,0)"))


def exact_mean(total: str | Column, count: str | Column, scale: int = 2) -> Column:
    """Mean from an integer sum and a count in exact decimal arithmetic, rounded half up."""
    return F.round(_col(total).cast("decimal(38,0)") / F.nullif(_col(count), F.lit(0)), scale)


def consistency_score(total: str | Column, count: str | Column, squares: str | Column) -> Column:
    """Stability of weekly activity: ``1 - least(1, coalesce(sd / nullif(mean, 0), 0))``, rounded half up to 2.

    The sample standard deviation follows from exact sums, so the score doesn't
    depend on the order or grouping of the rows. One observation or a zero mean
    gives 1. Rounding to 10 places first takes off what the root adds to scores
    that lie exactly between two results.
    """
    total, count, squares = _col(total), _col(count), _col(squares)
    n, whole = count.cast("decimal(18,0)"), total.cast("decimal(19,0)")
    spread = (n * squares - whole * whole).cast("double") / F.nullif((count * (count - 1)).cast("double"), F.lit(0.0))
    ratio = F.sqrt(spread) * count / F.nullif(total.cast("double"), F.lit(0.0))
    return F.round(F.round(F.lit(1.0) - F.least(F.lit(1.0), F.coalesce(ratio, F.lit(0.0))), 10), 2)


def sorted_distinct_text(c: str | Column, sep: str = ", ") -> Column:
    """Distinct values sorted by code points and joined with ``sep``."""
    return F.array_join(F.sort_array(F.collect_set(_col(c))), sep)
