"""Table projections of routed records: the legacy map tables, the residual
map, and the typed layouts.

Typed layouts are data: each is an ordered list of ``(column, type)`` and
one ``select`` picks every column from the filled cut-value map, parsing
integers strictly.  A record whose winning value for an integer column does
not parse is rejected as a whole with ``bad_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.numbers import strict_int, strict_long
from clickflow.functions.payload import cut_value_map, filled_cut_value_map, warehouse_map
from clickflow.functions.text import nonblank

# Column layouts of the typed legacy tables, in table order.
CLIENT_LAYOUT = [
    ("user_id", "int"), ("guid", "string"), ("application", "string"), ("version", "string"),
    ("platform", "string"), ("object", "string"), ("createtime", "bigint"), ("action_type", "int"),
    ("is_fanhui", "int"), ("scode_id", "string"), ("market_id", "string"), ("screen_direction", "string"),
    ("color", "string"), ("frameid", "string"), ("type", "int"), ("qs_id", "string"),
    ("from_frameid", "string"), ("from_object", "string"), ("from_resourceid", "string"),
    ("to_frameid", "string"), ("to_resourceid", "string"), ("to_scode", "string"), ("target_id", "string"),
]
WEB_LAYOUT = [
    ("user_id", "int"), ("guid", "string"), ("application", "string"), ("version", "string"),
    ("platform", "string"), ("id", "string"), ("createtime", "bigint"), ("opentime", "bigint"),
    ("action_type", "int"), ("is_fanhui", "int"), ("scode_id", "string"), ("market_id", "string"),
    ("screen_direction", "string"), ("color", "string"), ("frameid", "string"), ("task_id", "int"),
    ("qs_id", "string"), ("from_frameid", "string"), ("from_object", "string"), ("from_resourceid", "string"),
    ("to_frameid", "string"), ("to_resourceid", "string"), ("to_scode", "string"), ("order_num", "string"),
    ("activity_id", "string"),
]
VISIT_LAYOUT = [
    ("user_id", "int"), ("guid", "string"), ("access_time", "bigint"), ("offline_time", "bigint"),
    ("download_channel", "string"), ("client_version", "string"), ("phone_model", "string"),
    ("phone_system", "string"), ("system_version", "string"), ("operator", "string"), ("network", "string"),
    ("resolution", "string"), ("screen_height", "string"), ("screen_width", "string"), ("mac", "string"),
    ("ip", "string"), ("imei", "string"), ("iccid", "string"), ("meid", "string"), ("idfa", "string"),
]
LAYOUTS = {"client": CLIENT_LAYOUT, "web": WEB_LAYOUT, "visit": VISIT_LAYOUT}
# Which route feeds each typed layout.
LAYOUT_ROUTES = {"client": "phone_client", "web": "client_web", "visit": "visit"}

_PARSERS = {"int": strict_int, "bigint": strict_long}


def bad_number(entries: Column, layout: str) -> Column:
    """Whether a number column of the layout has an entry that is no such number."""
    bad = F.lit(False)
    for name, typ in LAYOUTS[layout]:
        if typ in _PARSERS:
            bad = bad | (entries[name].isNotNull() & _PARSERS[typ](entries[name]).isNull())
    return bad


def typed_projection(records: DataFrame, layout: str, keep=("hp_stat_date",)) -> DataFrame:
    """Typed rows of ``records`` with a ``reason`` column ('bad_number' or null).

    For the visit layout the ``ip`` column is the record's client IP when
    the payload has a non-blank ``ip`` entry.
    """
    cols = LAYOUTS[layout]
    df = filled_cut_value_map(records, "line", "__m")
    m = F.col("__m")
    out = []
    for name, typ in cols:
        v = m[name]
        if typ == "string":
            c = F.when(v.isNotNull(), F.col("ip")) if (layout == "visit" and name == "ip") else v
        else:
            c = _PARSERS[typ](v)
        out.append(c.alias(name))
    return df.select(*out, *keep, F.when(bad_number(m, layout), F.lit("bad_number")).alias("reason"))


def legacy_cut_map(records: DataFrame) -> DataFrame:
    """Records with the cut-value map in ``map_col``."""
    return cut_value_map(records, "line", "map_col")


def visit_map_ip_override(records: DataFrame) -> DataFrame:
    """Cut-value map whose existing ``ip`` entry takes the client IP (never added)."""
    df = cut_value_map(records, "line", "__m")
    return df.withColumn(
        "map_col", F.transform_values("__m", lambda k, v: F.when(k == "ip", F.col("ip")).otherwise(v))
    ).drop("__m")


def residual_map(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``other_map``: the warehouse map without keys listed in ``dictionary``.

    Dictionary lines are compared exactly (untrimmed, case-sensitive); blank
    keys always stay.  Records repeat few combinations of keys, so the
    dictionary is matched once per combination, in a join of its distinct
    keys, and the records look up their combination.
    """
    df = warehouse_map(records, "line", "__wm").withColumn("__keys", F.array_sort(F.map_keys("__wm")))
    keys = dictionary.select("key").distinct()
    named = df.select("__keys").distinct().select("__keys", F.explode("__keys").alias("key")).where(nonblank(F.col("key")))
    known = named.join(keys, "key", "left_semi").groupBy("__keys").agg(F.collect_set("key").alias("__known"))
    known = known.withColumnRenamed("__keys", "__of")
    listed = F.coalesce("__known", F.array().cast("array<string>"))
    return (
        df.join(known, F.col("__keys") == F.col("__of"), "left")
        .withColumn("other_map", F.map_filter("__wm", lambda k, v: ~F.array_contains(listed, k)))
        .drop("__wm", "__keys", "__of", "__known")
    )


# ---------------------------------------------------------------- named projections


def payload_map_ip(records: DataFrame) -> DataFrame:
    """Warehouse projection: first-equals ``map_col`` plus the client IP as ``sip``.

    A payload ``ip`` key is left as it is; extra columns pass through.
    """
    return warehouse_map(records, "line", "map_col").withColumn("sip", F.col("ip"))


def payload_map_legacy(records: DataFrame) -> DataFrame:
    """Legacy projection without IP: the cut-value ``map_col``."""
    return cut_value_map(records, "line", "map_col")


def payload_map_ip_legacy(records: DataFrame) -> DataFrame:
    """Legacy projection with IP: the cut-value ``map_col`` and ``sip``."""
    return payload_map_legacy(records).withColumn("sip", F.col("ip"))


def payload_residual_map(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``log_str, sip, other_map``: raw payload, IP, and the keys the dictionary lacks."""
    return residual_map(records, dictionary).withColumn("log_str", F.col("line")).withColumn("sip", F.col("ip"))


def typed_client_actions(records: DataFrame) -> DataFrame:
    """Typed client layout (23 columns) with ``reason``."""
    return typed_projection(records, "client")


def typed_web_actions(records: DataFrame) -> DataFrame:
    """Typed web layout (25 columns) with ``reason``."""
    return typed_projection(records, "web")


def typed_visits(records: DataFrame) -> DataFrame:
    """Typed visit layout (20 columns) with ``reason``."""
    return typed_projection(records, "visit")
