"""Payload dialects.

A payload is ``key=value`` tokens joined by ``|`` with no quoting or
escaping.  Three readings of a token are in use:

``first-equals`` (the warehouse reading)
    A token survives when its first ``=`` exists and is not its first
    character.  The key is the text before the first ``=``; the value is
    everything after it, so URL values keep their own ``=`` and ``&``.

``cut-value`` (the login feed and the legacy map tables)
    A token survives when some ``=`` is followed by a character other than
    ``=``.  The key is the text before the first ``=``; the value is the text
    between the first and the second ``=``.  ``=v`` gives the empty key.

``filled cut-value`` (the typed legacy tables)
    The cut-value entries whose value is not blank.

Keys and values are trimmed of U+0000..U+0020.  When a key repeats, the
last surviving token wins.  Keys are case-sensitive.

Maps are built from key and value arrays taken with one regular expression
per line; when a key repeats, only its last entry is kept before the map is
built, so the result does not depend on the session's map-key
de-duplication policy.  :func:`cut_value_entries` lists the surviving
tokens of the cut-value reading, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.text import jtrim, nonblank


def _tokens(line: Column) -> Column:
    return F.split(line, "[|]", -1)


def cut_value_entries(line: Column) -> Column:
    """Entries of the cut-value reading, in token order."""
    positioned = F.transform(_tokens(line), lambda t, i: F.struct(t.alias("tok"), i.alias("pos")))
    kept = F.filter(positioned, lambda x: x["tok"].rlike("=[^=]"))
    return F.transform(
        kept,
        lambda x: F.struct(
            jtrim(F.split_part(x["tok"], F.lit("="), F.lit(1))).alias("key"),
            jtrim(F.split_part(x["tok"], F.lit("="), F.lit(2))).alias("value"),
            x["pos"].alias("pos"),
        ),
    )


def filled_cut_value_entries(line: Column) -> Column:
    """Cut-value entries whose value is not blank, filtered before last-wins."""
    return F.filter(cut_value_entries(line), lambda e: nonblank(e["value"]))


def materialize(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns computed once per row behind a generator.

    Catalyst pushes filters below projections by substituting column
    definitions, which would copy an expensive expression (a JSON parse, a
    sorted entry array used inside a lambda) into every predicate that
    mentions it.  A generator that emits exactly one row per input row is
    a barrier to that substitution, so the expression is evaluated once.
    """
    return df.select("*", F.inline_outer(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def _trim_all(c: Column) -> Column:
    return F.transform(c, jtrim)


# A first-equals token: at least one character before its first "=".
_FIRST_EQUALS_TOKEN = r"(?:^|\|)([^|=]+)=([^|]*)"


def warehouse_map(df: DataFrame, line_col: str = "line", out_col: str = "map_col") -> DataFrame:
    """First-equals map, as loaded into the warehouse tables.

    Keys and values come from one regular expression over the whole line
    (compiled code, no per-token lambda).  When the keys are unique the
    map is built directly; only payloads with a repeated key run the
    last-wins filter, which compares each key with the keys after it.
    """
    line = F.col(line_col)
    keys = _trim_all(F.regexp_extract_all(line, F.lit(_FIRST_EQUALS_TOKEN), 1))
    values = _trim_all(F.regexp_extract_all(line, F.lit(_FIRST_EQUALS_TOKEN), 2))
    return _map_from_key_value_arrays(df, line, keys, values, out_col)


# A token split into the text before its first "=", the text up to the
# next "=" (or the token's end), and the rest of the token.
_CUT_VALUE_TOKEN = r"(?:^|\|)([^|=]*)=([^|=]*)([^|]*)"


def _cut_value_map_fast(df: DataFrame, line_col: str, out_col: str, filled: bool) -> DataFrame:
    """Cut-value map from one regular expression over the line.

    A token survives when some "=" is followed by another character: either
    its first "=" is (the cut value is non-empty) or the rest of the token
    has such an "=".  With ``filled`` the value, once trimmed, must not be
    blank.
    """
    line = F.col(line_col)
    parts = [F.regexp_extract_all(line, F.lit(_CUT_VALUE_TOKEN), g) for g in (1, 2, 3)]
    zipped = F.arrays_zip(parts[0].alias("k"), parts[1].alias("v"), parts[2].alias("r"))

    def keep(e):
        ok = (F.length(e["v"]) > 0) | e["r"].rlike("=[^=]")
        return ok & nonblank(jtrim(e["v"])) if filled else ok

    tmp = f"__cut_{out_col}"
    df = df.withColumn(tmp, F.filter(zipped, keep))
    keys = F.transform(F.col(tmp), lambda e: jtrim(e["k"]))
    values = F.transform(F.col(tmp), lambda e: jtrim(e["v"]))
    return _map_from_key_value_arrays(df, line, keys, values, out_col).drop(tmp)


def _map_from_key_value_arrays(df: DataFrame, line: Column, keys: Column, values: Column, out_col: str) -> DataFrame:
    """Last-wins map of aligned key and value arrays (bound to columns first)."""
    kt, vt = f"__keys_{out_col}", f"__values_{out_col}"
    df = df.withColumn(kt, keys).withColumn(vt, values)
    keys, values = F.col(kt), F.col(vt)
    entries = F.arrays_zip(keys.alias("key"), values.alias("value"))
    last_only = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
    m = (
        F.when(line.isNull(), F.lit(None))
        .when(F.size(F.array_distinct(keys)) == F.size(keys), F.map_from_arrays(keys, values))
        .otherwise(F.map_from_entries(last_only))
    )
    return materialize(df, **{out_col: m}).drop(kt, vt)


def cut_value_map(df: DataFrame, line_col: str = "line", out_col: str = "map_col") -> DataFrame:
    """Cut-value map, as read by the login feed and the legacy map tables."""
    return _cut_value_map_fast(df, line_col, out_col, filled=False)


def filled_cut_value_map(df: DataFrame, line_col: str = "line", out_col: str = "map_col") -> DataFrame:
    """Cut-value map without blank values, as read by the typed tables."""
    return _cut_value_map_fast(df, line_col, out_col, filled=True)
