"""Strict number parsing.

Spark's casts trim whitespace and, outside ANSI mode, truncate decimals.
Payload numbers must instead be plain decimal integers, so every parser
here first checks the text with a regular expression and then uses
``try_cast``, which yields null on overflow in every ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then ASCII digits; leading zeros allowed.
_SIGNED_DECIMAL = r"^[+-]?[0-9]+\z"
_ASCII_DIGITS = r"^[0-9]+\z"


def strict_int(col: Column) -> Column:
    """A signed 32-bit decimal integer, or null when the text is not one."""
    return F.when(col.rlike(_SIGNED_DECIMAL), col.try_cast("int"))


def strict_long(col: Column) -> Column:
    """A signed 64-bit decimal integer, or null when the text is not one."""
    return F.when(col.rlike(_SIGNED_DECIMAL), col.try_cast("bigint"))


def digits_int(col: Column) -> Column:
    """Unsigned ASCII digits as a 32-bit integer; null otherwise or on overflow."""
    return F.when(col.rlike(_ASCII_DIGITS), col.try_cast("int"))


def digits_long(col: Column) -> Column:
    """Unsigned ASCII digits as a 64-bit integer; null otherwise or on overflow."""
    return F.when(col.rlike(_ASCII_DIGITS), col.try_cast("bigint"))
