"""Legacy projections on hand-written payloads."""

from pyspark.sql import functions as F

from clickflow.operators.projections import residual_map, typed_projection, visit_map_ip_override
from helpers import env, raw_df
from clickflow.operators.clean import good_records

IP = "192.0.2.1"


def recs(spark, payloads, source=3, log_type=2):
    return good_records(raw_df(spark, [env(p, source, log_type) + "&" + IP for p in payloads]))


def test_residual_map_keeps_unlisted_keys(spark):
    payloads = ["user_id=1|GUID=g|x=a=b", " =v|guid =z|url=u", "a=1|a=2|user_id=3"]
    dictionary = spark.createDataFrame([("user_id",), ("guid ",), ("url",), ("user_id",), ("",)], "key string")
    expected = [{"GUID": "g", "x": "a=b"}, {"": "v", "guid": "z"}, {"a": "2"}]
    found = [r["other_map"] for r in residual_map(recs(spark, payloads), dictionary).orderBy("raw").collect()]
    order = sorted(range(3), key=lambda i: env(payloads[i], 3, 2) + "&" + IP)
    assert found == [expected[i] for i in order]


def test_visit_ip_override(spark):
    rows = visit_map_ip_override(recs(spark, ["ip=10.0.0.1", "ip=|a=1", "ip= |a=1"], source=1, log_type=1)).collect()
    got = sorted((r["map_col"].get("ip", "absent"), str(r["map_col"].get("a"))) for r in rows)
    assert got == [("192.0.2.1", "1"), ("192.0.2.1", "None"), ("absent", "1")]


def test_typed_visit_rules(spark):
    df = typed_projection(recs(spark, ["ip=10.0.0.1", "ip= |user_id=007", "user_id=1.5", "user_id=2147483648"], 1, 1), "visit")
    rows = [(r["user_id"], r["ip"], r["reason"]) for r in df.collect()]
    assert (None, IP, None) in rows
    assert (7, None, None) in rows
    assert sum(1 for r in rows if r[2] == "bad_number") == 2


def test_payload_map_ip_keeps_payload_ip(spark):
    from clickflow.operators.projections import payload_map_ip

    r = payload_map_ip(recs(spark, ["ip=10.0.0.1"], 1, 1)).collect()[0]
    assert r["map_col"] == {"ip": "10.0.0.1"} and r["sip"] == IP
