"""The three payload dialects on the edge cases of the format."""

import pytest
from pyspark.sql import functions as F

from clickflow.functions.payload import cut_value_map, filled_cut_value_map, warehouse_map

CASES = [
    ("a=1|b=2", {"a": "1", "b": "2"}, {"a": "1", "b": "2"}, {"a": "1", "b": "2"}),
    ("a=1||b=2|", {"a": "1", "b": "2"}, {"a": "1", "b": "2"}, {"a": "1", "b": "2"}),
    (" a = 1 ", {"a": "1"}, {"a": "1"}, {"a": "1"}),
    ("a=\t1\t", {"a": "1"}, {"a": "1"}, {"a": "1"}),
    ("", {}, {}, {}),
    ("a", {}, {}, {}),
    ("a=", {"a": ""}, {}, {}),
    ("a= ", {"a": ""}, {"a": ""}, {}),
    ("=v", {}, {"": "v"}, {"": "v"}),
    (" =v", {"": "v"}, {"": "v"}, {"": "v"}),
    ("a==b", {"a": "=b"}, {"a": ""}, {}),
    ("a==", {"a": "="}, {}, {}),
    ("a=1|a=2", {"a": "2"}, {"a": "2"}, {"a": "2"}),
    ("a=1|a=", {"a": ""}, {"a": "1"}, {"a": "1"}),
    ("a=1|a= ", {"a": ""}, {"a": ""}, {"a": "1"}),
    ("u=/p?x=1&y=0|t=7", {"u": "/p?x=1&y=0", "t": "7"}, {"u": "/p?x", "t": "7"}, {"u": "/p?x", "t": "7"}),
    ("a=　", {"a": "　"}, {"a": "　"}, {}),
    ("GUID=x|guid=y", {"GUID": "x", "guid": "y"}, {"GUID": "x", "guid": "y"}, {"GUID": "x", "guid": "y"}),
    ("k=\x00v\x1f|k2= ", {"k": "v", "k2": " "}, {"k": "v", "k2": " "}, {"k": "v", "k2": " "}),
]


@pytest.fixture(scope="module")
def maps(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "line string")
    df = warehouse_map(df, "line", "a")
    df = cut_value_map(df, "line", "b")
    df = filled_cut_value_map(df, "line", "c")
    return {r["line"]: (r["a"], r["b"], r["c"]) for r in df.collect()}


@pytest.mark.parametrize("line,a,b,c", CASES)
def test_dialects(maps, line, a, b, c):
    assert maps[line] == (a, b, c)


def test_null_line_gives_null_map(spark):
    df = warehouse_map(spark.createDataFrame([(None,)], "line string"))
    assert df.collect()[0]["map_col"] is None


def test_filter_on_map_evaluates_once(spark):
    df = warehouse_map(spark.createDataFrame([("user_id=1|user_id=2",)], "line string"))
    q = df.where(F.col("map_col")["user_id"] == "2")
    plan = q._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 2
    assert q.count() == 1
