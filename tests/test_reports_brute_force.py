"""Order-dependent and graph reports against brute-force Python versions
built on the line-level model."""

import collections
import os

import pyarrow.parquet as pq
import pytest

import spec_model as M
from clickflow.plans import identity


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def records(folder):
    rows = pq.read_table(os.path.join(folder, "raw_log_lines.parquet")).to_pylist()
    out = []
    for r in rows:
        d = M.decode(r["raw"], r["day_dir"])
        if d is not None and d["reason"] is None:
            d["map"] = M.first_equals_map(d["line"])
            d["user"] = M.user_of(d["map"])
            out.append(d)
    return out


def digits(v):
    return v is not None and v.isascii() and v.isdigit()


@pytest.fixture(scope="module")
def sequences(records):
    seqs = collections.defaultdict(list)
    for d in records:
        m = d["map"]
        if d["log_type"] == 2 and d["user"] is not None and m.get("frameid") and digits(m.get("createtime")):
            eid = m.get("eid")
            key = (int(m["createtime"]), eid is not None, eid or "", m["frameid"])
            seqs[(d["user"], d["hp_stat_date"])].append(key)
    for k in seqs:
        seqs[k].sort()
    return seqs


def test_identity_clusters(spark, folder, records):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d in records:
        nodes = [("u", d["user"])] if d["user"] is not None else []
        nodes += [(k, d["map"][k]) for k in ("guid", "imei", "idfa") if d["map"].get(k)]
        for n in nodes:
            find(n)
        for n in nodes[1:]:
            parent[find(n)] = find(nodes[0])
    comps = collections.defaultdict(list)
    for n in list(parent):
        if n[0] == "u":
            comps[find(n)].append(n[1])
    ref = {u: (min(us), len(us)) for us in comps.values() for u in us}
    got = {r["user_id"]: (r["cluster_id"], r["n_users"]) for r in identity.identity_clusters(spark, folder).collect()}
    assert got == ref
