"""Day-partition overwrites, the backfill range, text export and HTTP delivery."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from clickflow.plans.warehouse import backfill_day_list, backfill_days, load_days
from clickflow.sinks.text_export import export_cleaned_text, export_lines
from helpers import env, raw_df

IP = "192.0.2.1"


def day_lines(day_dir, payloads, source=1, log_type=2):
    return [(day_dir, "f.log", dt.datetime(2024, 1, 1), env(p, source, log_type) + "&" + IP) for p in payloads]


def read(spark, root):
    return spark.read.schema("map_col map<string,string>, sip string, route string, hp_stat_date string").parquet(root)


def counts(spark, root):
    return {(r["route"], r["hp_stat_date"]): r["n"] for r in read(spark, root).groupBy("route", "hp_stat_date").agg(F.count("*").alias("n")).collect()}


def test_reload_is_idempotent_and_keeps_other_days(spark, tmp_path):
    root = str(tmp_path / "wh")
    d1 = day_lines("24-01-01", ["a=1", "a=2"]) + day_lines("24-01-02", ["a=3"], log_type=1)
    raw = raw_df(spark, d1)
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    load_days(raw, days, root)
    first = counts(spark, root)
    assert first == {("phone_client", "2024-01-01"): 2, ("visit", "2024-01-02"): 1}
    load_days(raw, days, root)
    assert counts(spark, root) == first
    # Reload only day 2, where the visit route now has no rows.
    raw2 = raw_df(spark, day_lines("24-01-02", ["b=1"], log_type=2))
    load_days(raw2, [dt.date(2024, 1, 2)], root)
    assert counts(spark, root) == {("phone_client", "2024-01-01"): 2, ("phone_client", "2024-01-02"): 1}


def test_missing_day_fails_before_writing(spark, tmp_path):
    root = str(tmp_path / "wh")
    raw = raw_df(spark, day_lines("24-01-01", ["a=1"]))
    with pytest.raises(FileNotFoundError):
        load_days(raw, [dt.date(2024, 1, 1), dt.date(2024, 1, 2)], root)
    assert not os.path.exists(root)


def test_backfill_range():
    assert backfill_day_list(dt.date(2024, 1, 4), -3) == [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    assert backfill_day_list(dt.date(2024, 1, 4), 0) == []
    assert backfill_day_list(dt.date(2024, 1, 4), 2) == []


def test_backfill_writes_requested_days(spark, tmp_path):
    root = str(tmp_path / "wh")
    lines = []
    for d in ["24-01-01", "24-01-02", "24-01-03", "24-01-04"]:
        lines += day_lines(d, ["a=1"])
    days = backfill_days(raw_df(spark, lines), dt.date(2024, 1, 4), -3, root)
    assert len(days) == 3
    assert sorted(d for _, d in counts(spark, root)) == ["2024-01-01", "2024-01-02", "2024-01-03"]


def test_event_time_does_not_move_rows(spark, tmp_path):
    root = str(tmp_path / "wh")
    raw = raw_df(spark, [("24-01-02", "f", dt.datetime(2024, 1, 2), env("a=1", 1, 2, send_time="1000") + "&" + IP)])
    load_days(raw, [dt.date(2024, 1, 2)], root)
    assert list(counts(spark, root)) == [("phone_client", "2024-01-02")]


def test_export_format(spark, tmp_path):
    raw = raw_df(spark, ["oops", env("a=1"), '{"sendTime":"5","source":2,"logType":1}&' + IP, ""])
    got = sorted(r["text"] for r in export_lines(raw, "R").collect())
    assert got == ["R(,,0,0,)", "R(a=1,1540435521,1,1,null)", "R(null,5,2,1,%s)" % IP]
    out = str(tmp_path / "export")
    export_cleaned_text(raw, out, "R")
    assert os.path.isdir(os.path.join(out, "hp_stat_date=2024-03-04"))
    with pytest.raises(Exception):
        export_cleaned_text(raw, out, "R")


def test_incremental_ingest_restart(spark, tmp_path):
    from clickflow.plans.warehouse import ingest_new_files, read_committed

    state, out = str(tmp_path / "state"), str(tmp_path / "wh")
    lines = day_lines("24-01-01", ["a=1", "a=2"])
    lines += [("24-01-01", "g.log.tmp", dt.datetime(2024, 1, 1), env("a=3", 1, 2) + "&" + IP)]
    raw = raw_df(spark, lines)
    seed = spark.createDataFrame([("f.log", "24-01-01", 7, dt.datetime(2024, 1, 1))], "file_name string, day_dir string, run_id bigint, ingested_at timestamp")
    seed.write.parquet(state)
    assert ingest_new_files(raw, state, out, run_id=8) == 1
    assert ingest_new_files(raw, state, out, run_id=9) == 0
    rows = read_committed(spark, out, state).collect()
    assert [(r["file_name"], r["map_col"]["a"]) for r in rows] == [("g.log.tmp", "3")]


def test_merge_job_matches_merged_rows(spark, tmp_path):
    from clickflow.plans.warehouse import merge_into_warehouse, merge_over_prior

    schema = "route string, map_col map<string,string>, sip string, hp_stat_date string"
    prior = spark.createDataFrame(
        [
            ("visit", {"a": "old"}, None, "2023-12-31"),
            ("visit", {"a": "old"}, None, "2023-12-31"),
            ("pc_client", {"a": "stale"}, IP, "2024-01-01"),
            ("phone_client", {"": "x"}, IP, "2024-01-01"),
        ],
        schema,
    )
    raw = raw_df(spark, day_lines("24-01-01", ["a=1", "a=1"]) + day_lines("24-01-02", ["b=2"], log_type=1))
    on_disk = merge_into_warehouse(prior, raw, str(tmp_path / "run"))
    in_plan = merge_over_prior(prior, raw)

    def rows(df):
        return sorted((r.route, tuple(sorted(r.map_col.items())), r.sip, r.hp_stat_date) for r in df.collect())

    assert rows(on_disk) == rows(in_plan)
    assert ("pc_client", (("a", "stale"),), IP, "2024-01-01") not in rows(on_disk)
