"""Scalar column functions for numbers: rounding and parsing numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_text(c: Column) -> Column:
    """Text without leading and trailing whitespace of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def plain_number(text: Column, kind: str) -> Column:
    """The finite `double` or `bigint` that `text` is the usual form of, else NULL.

    Most numbers are written that way, and need no patterns to be checked.
    """
    value = text.try_cast(kind)
    plain = F.when(value.cast("string") == text, value)
    if kind != "double":
        return plain
    finite = F.when(F.abs(plain) < F.lit(float("inf")), plain)
    return F.coalesce(finite, plain_number(text, "bigint").cast("double"))


def finite_decimal(text: Column, stripped: bool = False) -> Column:
    """The double written by `text`, or NULL unless it is a finite decimal.

    `text` is either the literal text of a JSON number or the content of a
    JSON string; NaN, infinities, overflow such as 1e400, thousands
    separators and words all give NULL.
    """
    t = text if stripped else strip_text(text)
    value = t.try_cast("double")
    ok = t.rlike(DECIMAL_TEXT) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(ok, value)


def whole_number(text: Column, stripped: bool = False) -> Column:
    """The bigint written by `text`, or NULL unless it is a finite whole number.

    `45`, `"45"` and `45.0` give 45; `45.5` and values beyond the bigint range
    give NULL.
    """
    t = text if stripped else strip_text(text)
    # Through decimal, since a double has no room for all 19 digits.
    value = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(38,18)"))
    return F.when(value == F.floor(value), F.floor(value).try_cast("bigint"))
