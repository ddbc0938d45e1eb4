"""Spark results against the line-at-a-time Python model, on the data tables."""

import collections
import os

import pyarrow.parquet as pq
import pytest

import spec_model as M
from clickflow.operators.projections import VISIT_LAYOUT
from clickflow.plans import  warehouse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(os.path.join(path, "raw_log_lines.parquet")):
        pytest.skip("no raw_log_lines in " + path)
    return path


@pytest.fixture(scope="module")
def model(folder):
    rows = pq.read_table(os.path.join(folder, "raw_log_lines.parquet")).to_pylist()
    decoded = [M.decode(r["raw"], r["day_dir"]) for r in rows]
    return [d for d in decoded if d is not None]


def test_warehouse_rows(spark, folder, model):
    ref = collections.Counter()
    for m in model:
        if m["reason"] is None:
            mp = tuple(sorted(M.first_equals_map(m["line"]).items()))
            for r in M.routes(m):
                ref[(r, mp, m["ip"], m["hp_stat_date"])] += 1
    mine = collections.Counter(
        (r.route, tuple(sorted(r.map_col.items())), r.sip, r.hp_stat_date)
        for r in warehouse.warehouse_daily_load(spark, folder).collect()
    )
    assert mine == ref


def typed_expected(model, layout, keep):
    ref = collections.Counter()
    for m in model:
        if m["reason"] is None and keep(m):
            mp = M.cut_value_map(m["line"], filled=True)
            row, bad = [], False
            for c, typ in layout:
                v = mp.get(c)
                if typ != "string" and v is not None:
                    v = M.strict_int(v, 32 if typ == "int" else 64)
                    bad |= v is None
                if c == "ip" and layout is VISIT_LAYOUT:
                    v = m["ip"] if mp.get("ip") is not None else None
                row.append(v)
            if not bad:
                ref[tuple(row + [m["hp_stat_date"]])] += 1
    return ref
