"""Record-level projections shared by the reports.

``with_user`` and friends derive the fields most reports group on from the
warehouse payload map.  A record's user is its map ``user_id`` when that is
only ASCII digits with a value from 1 to 2147483647, read as an integer (so
``007`` is user 7); otherwise the record has no user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.numbers import digits_int, digits_long
from clickflow.functions.payload import warehouse_map
from clickflow.operators.clean import good_records


def user_of(map_col: Column) -> Column:
    """User id of a warehouse map, or null."""
    u = digits_int(map_col["user_id"])
    return F.when(u >= 1, u)


def non_empty(c: Column) -> Column:
    """The value when it is a non-empty string, else null."""
    return F.when(F.length(c) > 0, c)


def map_number(map_col: Column, key: str) -> Column:
    """A map value that is only ASCII digits, as a 64-bit integer."""
    return digits_long(map_col[key])


def mapped_records(raw: DataFrame) -> DataFrame:
    """Good records with their warehouse map in ``map_col`` and ``user_id``."""
    df = warehouse_map(good_records(raw), "line", "map_col")
    return df.withColumn("user_id", user_of(F.col("map_col")))
