"""Column expressions shared by the operators: string rules, payload
dialects, strict number parsing and local-time formatting."""

from clickflow.functions.numbers import digits_int, digits_long, strict_int, strict_long
from clickflow.functions.payload import (
    cut_value_entries,
    cut_value_map,
    filled_cut_value_entries,
    filled_cut_value_map,
    materialize,
    warehouse_map,
)
from clickflow.functions.text import jtrim, nonblank, only_digits, unescape_record
from clickflow.functions.timefmt import local_date, local_datetime_string, local_hour

__all__ = [
    "jtrim",
    "nonblank",
    "only_digits",
    "unescape_record",
    "strict_int",
    "strict_long",
    "digits_int",
    "digits_long",
    "cut_value_entries",
    "filled_cut_value_entries",
    "materialize",
    "warehouse_map",
    "cut_value_map",
    "filled_cut_value_map",
    "local_datetime_string",
    "local_date",
    "local_hour",
]
