"""Rare input that decoding, loading, delivery and streaming must handle; all lines are made up."""

import datetime as dt

import pytest
from helpers import env, raw_df

from clickflow.operators.clean import decode_records
from clickflow.plans import  warehouse


@pytest.mark.parametrize(
    "line",
    [
        "{'line':'a=1'}",
        '{"line":"a=1"}] junk',
        '{"line":"a=1"}{"line":"b=1"}',
        '{"line":"a=1","x":NaN}',
        '{"line":"a=1","source":"-3"}',
    ],
)
def test_only_one_strict_json_object_decodes(spark, line):
    assert decode_records(raw_df(spark, [line + "&192.0.2.1"])).first()["reason"] == "bad_json"


def test_numbers_and_quoted_digits_decode(spark):
    lines = ['{"line":"a=1","source":-3}', '{"line":"a=1","source":"3"}  ']
    assert sorted(r["source"] for r in decode_records(raw_df(spark, lines)).collect()) == [-3, 3]


def table(spark, tmp_path, lines, files=1):
    raw_df(spark, lines).repartition(files).write.parquet(f"{tmp_path}/raw_log_lines.parquet")
    return str(tmp_path)


def test_ingest_restarts_after_rows_were_written_but_not_recorded(spark, tmp_path):
    raw, state, out = raw_df(spark, [env("user_id=1")]), f"{tmp_path}/state", f"{tmp_path}/out"
    warehouse.ingest_new_files(raw, f"{tmp_path}/lost", out)  # its record of files is lost
    warehouse.ingest_new_files(raw, state, out)
    assert warehouse.read_committed(spark, out, state).count() == 1


def test_a_day_without_lines_is_emptied(spark, tmp_path):
    raw, root = raw_df(spark, [env("user_id=1")]), f"{tmp_path}/wh"
    warehouse.backfill_days(raw, dt.date(2024, 3, 5), -1, root)
    warehouse.backfill_days(raw.where("false"), dt.date(2024, 3, 5), -1, root, days_exist=True)
    assert warehouse.read_warehouse_tables(spark, root).count() == 0
