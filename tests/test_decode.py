"""Line cleaning and envelope decoding on hand-written lines."""

from clickflow.operators.clean import classify_lines, decode_records, decode_plain_envelopes
from helpers import env, raw_df

IP = "192.0.2.1"
J = env("user_id=42")


def decode_one(spark, line):
    rows = decode_records(raw_df(spark, [line])).collect()
    assert len(rows) <= 1
    return rows[0].asDict() if rows else None


def test_good_line_with_ip(spark):
    r = decode_one(spark, J + "&" + IP)
    assert (r["line"], r["ip"], r["source"], r["log_type"], r["reason"]) == ("user_id=42", IP, 1, 1, None)
    assert r["send_time"] == "1540435521"
    assert r["hp_stat_date"] == "2024-03-04"


def test_over_escaped_line(spark):
    r = decode_one(spark, '{\\"line\\":\\"user_id\\\\u003d42\\",\\"logType\\":1}&' + IP)
    assert (r["line"], r["ip"], r["reason"]) == ("user_id=42", IP, None)


def test_no_suffix_keeps_null_ip(spark):
    r = decode_one(spark, J)
    assert r["ip"] is None and r["reason"] is None


def test_url_in_payload_survives(spark):
    r = decode_one(spark, env("url=/p?a=1&b=2") + "&" + IP)
    assert r["line"] == "url=/p?a=1&b=2" and r["ip"] == IP
    r = decode_one(spark, env("url=/p?a=1&b=2") + "&")
    assert r["line"] == "url=/p?a=1&b=2" and r["ip"] == ""
    assert decode_one(spark, env("url=/p?a=1&b=2"))["reason"] == "bad_json"


def test_bad_json_cases(spark):
    for line in [J + "&", env("a=1") + "&&" + IP, env('t=\\"x\\"') + "&" + IP, "oops&" + IP, "oops", "null&" + IP,
                 '{"line":"a=1","source":"x","logType":2}&' + IP, J + " trailing&" + IP, J + J + "&" + IP,
                 '[' + J + ']&' + IP, '{"line":"a=1","source":1.5}&' + IP]:
        r = decode_one(spark, line)
        assert r["reason"] == "bad_json", line
        assert r["line"] is None and r["send_time"] is None and r["source"] == 0 and r["log_type"] == 0


def test_reject_keeps_suffix_ip(spark):
    assert decode_one(spark, "oops&" + IP)["ip"] == IP
    assert decode_one(spark, "oops")["ip"] is None


def test_missing_line_and_codes(spark):
    assert decode_one(spark, '{"source":1,"logType":1}&' + IP)["reason"] == "missing_line"
    assert decode_one(spark, '{"line":null,"source":1}&' + IP)["reason"] == "missing_line"
    r = decode_one(spark, '{"line":"a=1"}&' + IP)
    assert (r["source"], r["log_type"], r["reason"]) == (0, 0, None)
    r = decode_one(spark, '{"line":"a=1","source":"2","logType":"2"}&' + IP)
    assert (r["source"], r["log_type"]) == (2, 2)


def test_json_ip_field_is_fallback(spark):
    body = '{"line":"a=1","source":1,"logType":1,"ipStr":"10.1.1.1"}'
    assert decode_one(spark, body)["ip"] == "10.1.1.1"
    assert decode_one(spark, body + "&" + IP)["ip"] == IP


def test_blank_lines_are_dropped(spark):
    for line in ["", "   ", "　", "\t", "&" + IP, "&&", " &x"]:
        assert decode_one(spark, line) is None, repr(line)
    # A no-break space is not whitespace, so the line is kept (and rejected).
    assert decode_one(spark, " ")["reason"] == "bad_json"


def test_classify_keeps_blank_outcome(spark):
    rows = classify_lines(raw_df(spark, ["", J + "&" + IP, "oops"])).collect()
    assert sorted(str(r["outcome"]) for r in rows) == ["None", "bad_json", "blank"]


def test_plain_envelopes_have_no_ip_split(spark):
    rows = decode_plain_envelopes(raw_df(spark, [J, J + "&" + IP, "", '{"source":1}'])).collect()
    assert [r["line"] for r in rows] == ["user_id=42"]
