"""Column expressions that clean and decode the portal's text-coded columns.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation next to the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-number text (optional sign). ``\z`` anchors at the very end: Java's
# ``$`` would also accept a trailing newline.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Plain decimal text with an optional exponent, after the comma became a point.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Digits only, nothing else (no sign, blank or newline).
DIGITS_ONLY = r"^[0-9]+\z"

# The five per-week average columns exported as text with a decimal comma.
AVERAGE_COLUMNS = (
    "s_all_avg",
    "s_course_viewed_avg",
    "s_q_attempt_viewed_avg",
    "s_a_course_module_viewed_avg",
    "s_a_submission_status_viewed_avg",
)

# Education level and funding base codes with their labels.
EDUCATION_LEVELS = {1: "бакалавриат", 2: "магистратура", 3: "специалитет", 4: "аспирантура"}
FUNDING_BASES = {1: "бюджет", 2: "контракт"}
NOT_GIVEN = "не указано"

# Activity bands over total events: below 100 low, below 300 medium, else high.
ACTIVITY_BOUNDS = (100, 300)
ACTIVITY_LABELS = ("низкая", "средняя", "высокая")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def department_text(c: str | Column) -> Column:
    """Department id text with every '"' removed and spaces trimmed ('' stays '')."""
    return F.trim(F.replace(_col(c), F.lit('"'), F.lit("")))


def parse_int_text(text: str | Column) -> Column:
    """Normalised text -> int; NULL unless it is a whole number that fits an int.

    Blank text never matches the pattern, so it needs no separate test.
    """
    text = _col(text)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def present_but_unparsed(text: str | Column, parsed: str | Column) -> Column:
    """True where normalised text is non-blank but did not parse (never NULL)."""
    text, parsed = _col(text), _col(parsed)
    return F.coalesce(text != "", F.lit(False)) & parsed.isNull()


def average_text(c: str | Column) -> Column:
    """Average text trimmed with the decimal comma turned into a point ('' stays '')."""
    return F.replace(F.trim(_col(c)), F.lit(","), F.lit("."))


def parse_decimal_text(text: str | Column) -> Column:
    """Normalised decimal text -> float; NULL when blank or not a number."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("float"))


def digits_only(c: str | Column) -> Column:
    """Guard: the text is one or more digits and nothing else."""
    return _col(c).rlike(DIGITS_ONLY)


def guarded_int(c: str | Column, pattern: str = DIGITS_ONLY) -> Column:
    """Cast text to int only where the guard holds (never raises when reordered)."""
    c = _col(c)
    return F.when(c.rlike(pattern), c.try_cast("int"))


def decode(c: str | Column, mapping: Mapping, default: str | Column | None = None) -> Column:
    """Code -> label via ``mapping``; unknown codes give ``default``.

    ``default=None`` gives NULL; pass the column itself for a pass-through.
    """
    c = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == F.lit(code), F.lit(label)) if expr is None
                else expr.when(c == F.lit(code), F.lit(label)))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(fallback) if expr is not None else fallback


def band(c: str | Column, bounds: Sequence[float] = ACTIVITY_BOUNDS,
         labels: Sequence[str] = ACTIVITY_LABELS) -> Column:
    """Threshold banding: ``c < bounds[i]`` -> ``labels[i]``, else the last label.

    A NULL value falls through to the last label, as a CASE chain does.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("labels must have one more entry than bounds")
    c = _col(c)
    expr = F.when(c < bounds[0], labels[0])
    for bound, label in zip(bounds[1:], labels[1:-1]):
        expr = expr.when(c < bound, label)
    return expr.otherwise(labels[-1])


def education_level(level: str | Column) -> Column:
    return decode(level, EDUCATION_LEVELS, NOT_GIVEN)


def funding_base(base: str | Column) -> Column:
    return decode(base, FUNDING_BASES, NOT_GIVEN)


def funding_base_label(raw: str | Column) -> Column:
    """Funding base text for display: '1' budget, '2' contract, else the raw text."""
    raw = _col(raw)
    return decode(raw, {"1": FUNDING_BASES[1], "2": FUNDING_BASES[2]}, raw)
