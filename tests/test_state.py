"""Stored state by key, and loads that stop at a bad line; every line is made up for the tests."""

import datetime as dt
import random

import pytest
from helpers import env, raw_df

from clickflow.operators.clean import decode_records, quarantine_malformed
from clickflow.plans.warehouse import load_days

SCHEMA = "k string, v int, gone boolean"


def test_a_load_can_stop_at_a_bad_line(spark, tmp_path):
    good, bad = env("a=1", 1, 2) + "&192.0.2.1", "{not json}&192.0.2.1"
    day, root = dt.date(2024, 3, 4), f"{tmp_path}/warehouse"
    load_days(raw_df(spark, [good, " "]), [day], root, on_error="fail")
    before = spark.read.parquet(root).collect()
    assert len(before) == 1
    with pytest.raises(Exception, match="bad_json in 24-03-04 f1.log"):
        load_days(raw_df(spark, [good, good, bad]), [day], root, f"{tmp_path}/rejects", on_error="fail")
    assert spark.read.parquet(root).collect() == before
    load_days(raw_df(spark, [good, good, bad]), [day], root)
    assert spark.read.parquet(root).count() == 2
    with pytest.raises(ValueError):
        quarantine_malformed(decode_records(raw_df(spark, [good])), "ignore")
