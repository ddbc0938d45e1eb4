"""Plan shape of the main jobs: no Python in the hot path, one JSON parse,
no shuffle in the warehouse load of a split input."""

from pyspark.sql import functions as F
from clickflow.plans.warehouse import warehouse_rows
from helpers import env, raw_df


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def split_input(spark):
    lines = [env("user_id=%d|application=web" % i, 1 + i % 4, 1 + i % 2) + "&192.0.2.1" for i in range(200)]
    return raw_df(spark, lines).repartition(4)


def test_warehouse_load_plan(spark):
    raw = split_input(spark)
    base = physical(raw).count("Exchange")
    plan = physical(warehouse_rows(raw))
    assert plan.count("Exchange") == base
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
