"""String rules of the log format.

The collectors and the original clients are JVM programs, so "blank" and
"trim" follow the JVM definitions rather than Spark's ``trim``:

* trimming strips every character from U+0000 to U+0020 at both ends
  (Spark's ``trim`` only strips spaces);
* a string is blank when it holds only Java whitespace, which includes
  U+3000 and the other Unicode space separators but not the no-break
  spaces U+00A0, U+2007 and U+202F.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a JVM trim strips: U+0000 through U+0020.
_JTRIM_CHARS = "".join(chr(c) for c in range(0x21))
# Any character that is not Java whitespace.
_NON_WHITESPACE = r"\P{javaWhitespace}"
# A whole string of ASCII digits, at least one.
_ASCII_DIGITS = r"^[0-9]+\z"


def jtrim(col: Column) -> Column:
    """Strip characters U+0000 to U+0020 from both ends."""
    return F.btrim(col, F.lit(_JTRIM_CHARS))


def nonblank(col: Column) -> Column:
    """True when the string holds a character that is not Java whitespace.

    Null input gives false, so a null string counts as blank.
    """
    return F.coalesce(col.rlike(_NON_WHITESPACE), F.lit(False))


def only_digits(col: Column) -> Column:
    """True when the string is one or more ASCII digits and nothing else."""
    return F.coalesce(col.rlike(_ASCII_DIGITS), F.lit(False))


def unescape_record(col: Column) -> Column:
    """Repair over-escaped lines.

    Some clients write every quote as a backslash and a quote, and every
    equals sign as two backslashes followed by ``u003d``.  Both are replaced
    literally, quotes first.  A single-backslash ``\\u003d`` is an ordinary
    JSON escape and is left to the JSON decoder.
    """
    return F.replace(F.replace(col, F.lit('\\"'), F.lit('"')), F.lit("\\\\u003d"), F.lit("="))
