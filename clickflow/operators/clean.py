"""Cleaning and decoding of raw collector lines.

A line is a JSON envelope ``{"line": payload, "sendTime": s, "source": n,
"logType": n}``, possibly over-escaped, usually followed by ``&`` and the
client IP.  Each line gets an outcome:

``blank``
    its text before the first ``&`` is empty or Java whitespace; dropped.
``bad_json``
    the body is not exactly one JSON object, or a code is not an integer.
``missing_line``
    the object has no ``line`` (or a null one).
null
    a good record.

Everything is built from column expressions.  The body is wrapped in
``[...]`` and decoded as an array of envelopes, which makes the JSON reader
itself reject trailing text, two concatenated objects, ``null`` and arrays,
with one parse per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.payload import materialize
from clickflow.functions.text import nonblank, unescape_record

ENVELOPE_FIELDS = ("line", "sendTime", "source", "logType", "ipStr")
_ENVELOPE_ARRAY = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in ENVELOPE_FIELDS]))

# JSON integer text (as the reader renders numbers into a string field) or a
# quoted string of digits.
_CODE_TEXT = r"^-?[0-9]+\z"

DECODED_COLUMNS = [
    "hp_stat_date",
    "file_name",
    "raw",
    "line",
    "send_time",
    "source",
    "log_type",
    "ip",
    "reason",
]


def directory_day(day_dir: Column) -> Column:
    """``yy-MM-dd`` directory name as ``yyyy-MM-dd``; null when malformed."""
    return F.when(
        day_dir.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{2}\z"),
        F.concat(F.lit("20"), day_dir),
    )


def is_blank_record(raw: Column) -> Column:
    """True when the text before the first ``&`` is empty or whitespace."""
    return ~nonblank(F.substring_index(raw, "&", 1))


def drop_blank_records(df: DataFrame, raw_col: str = "raw") -> DataFrame:
    """Drop blank lines, including lines of only ``&`` characters."""
    return df.where(~is_blank_record(F.col(raw_col)))


def unescape_records(df: DataFrame, raw_col: str = "raw", out_col: str = "text") -> DataFrame:
    """Add ``out_col``: the line with over-escaped quotes and equals signs repaired."""
    return df.withColumn(out_col, unescape_record(F.col(raw_col)))


def split_client_ip(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``body`` and ``ip_suffix``.

    The IP follows the last ``&`` when some ``&`` is followed by a character
    other than ``&``, so ``&`` inside URLs of the payload survives.  The IP
    is neither trimmed nor validated and may be empty.
    """
    text = F.col(text_col)
    ip = F.when(text.rlike("&[^&]"), F.substring_index(text, "&", -1))
    body = F.when(ip.isNull(), text).otherwise(F.left(text, F.length(text) - F.length(ip) - 1))
    return df.withColumn("ip_suffix", ip).withColumn("body", body)


def _valid_code(c: Column) -> Column:
    return c.isNull() | (c.rlike(_CODE_TEXT) & c.try_cast("int").isNotNull())


_END_OF_BODY = "end of the body"


def decode_envelopes(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Add the decoded envelope fields and ``reason``.

    Adds ``env_line, env_send_time, env_source, env_log_type, env_ip`` (the
    decoded values, kept for rejects too) and ``reason``.  Absent or null
    codes are 0.
    """
    # The parser stops at a closing bracket and ignores what follows, so a
    # last element shows that it has read the whole body.
    whole = F.concat(F.lit("["), F.col(body_col), F.lit(f',{{"line":"{_END_OF_BODY}"}}]'))
    parsed = F.from_json(whole, _ENVELOPE_ARRAY, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # The parse sits inside a generator so that filters on the decoded
    # fields cannot be pushed below it, which would copy the JSON parse into
    # every predicate.  The generator emits exactly one row per input row.
    df = materialize(df, __arr=parsed)
    arr = F.col("__arr")
    df = df.withColumn("__env", F.when((F.size(arr) == 2) & (F.get(arr, F.lit(1))["line"] == _END_OF_BODY), arr.getItem(0))).drop("__arr")
    env = F.col("__env")
    # only digits may be quoted; the schema reads both forms as text
    quoted = F.col(body_col).rlike(r'"(source|logType)"\s*:\s*"-')
    negative = F.coalesce(env["source"].startswith("-") | env["logType"].startswith("-"), F.lit(False))
    ok = env.isNotNull() & _valid_code(env["source"]) & _valid_code(env["logType"]) & ~(negative & quoted)
    reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit("bad_json")).when(env["line"].isNull(), F.lit("missing_line"))
    return (
        df.withColumn("reason", reason)
        .withColumn("env_line", env["line"])
        .withColumn("env_send_time", env["sendTime"])
        .withColumn("env_source", F.coalesce(env["source"].try_cast("int"), F.lit(0)))
        .withColumn("env_log_type", F.coalesce(env["logType"].try_cast("int"), F.lit(0)))
        .withColumn("env_ip", env["ipStr"])
        .drop("__env")
    )


def classify_lines(raw: DataFrame) -> DataFrame:
    """Decode every line of ``day_dir, file_name, received_at, raw``.

    Returns one row per input line with ``hp_stat_date, day_dir, file_name,
    received_at, raw``, the outcome column ``outcome`` (``blank``,
    ``bad_json``, ``missing_line`` or null) and the record fields ``line,
    send_time, source, log_type, ip`` as a good record exposes them, plus
    ``ip_suffix`` and the decoded ``env_*`` values that placeholders need.
    Blank lines are not parsed.
    """
    blank = is_blank_record(F.col("raw"))
    df = raw.withColumn("hp_stat_date", directory_day(F.col("day_dir"))).withColumn("__blank", blank)
    df = unescape_records(df, "raw", "__text")
    df = split_client_ip(df, "__text")
    df = df.withColumn("body", F.when(~F.col("__blank"), F.col("body")))
    df = decode_envelopes(df, "body")
    good = F.col("reason").isNull()
    outcome = F.when(F.col("__blank"), F.lit("blank")).otherwise(F.col("reason"))
    return df.select(
        "hp_stat_date",
        "day_dir",
        "file_name",
        "received_at",
        "raw",
        outcome.alias("outcome"),
        F.when(good, F.col("env_line")).alias("line"),
        F.when(good, F.col("env_send_time")).alias("send_time"),
        F.when(good, F.col("env_source")).otherwise(F.lit(0)).alias("source"),
        F.when(good, F.col("env_log_type")).otherwise(F.lit(0)).alias("log_type"),
        F.when(good, F.coalesce(F.col("ip_suffix"), F.col("env_ip"))).otherwise(F.col("ip_suffix")).alias("ip"),
        "ip_suffix",
        "env_line",
        "env_send_time",
        "env_source",
        "env_log_type",
        F.coalesce(F.col("ip_suffix"), F.col("env_ip")).alias("env_ip"),
    )


def decode_records(raw: DataFrame) -> DataFrame:
    """Non-blank lines with ``reason`` (null for good records); see :func:`classify_lines`."""
    outcome = F.col("outcome")
    return classify_lines(raw).where(outcome.isNull() | (outcome != "blank")).withColumnRenamed("outcome", "reason")


def good_records(raw: DataFrame) -> DataFrame:
    """Decoded records with no reject reason."""
    return decode_records(raw).where(F.col("reason").isNull())


def stop_at_rejects(decoded: DataFrame) -> DataFrame:
    """``decoded``, which fails with the reason and file of a reject as soon as a job meets one."""
    said = F.concat_ws(" ", "reason", F.lit("in"), "day_dir", "file_name")
    return decoded.withColumn("reason", F.when(F.col("reason").isNotNull(), F.raise_error(said).cast("string")))


def quarantine_malformed(decoded: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Split decoded records into ``(good, rejects)``.

    Rejects keep their directory day, file and the raw text unchanged, with
    the reason.  A bad line does not stop the load, unless ``on_error`` is
    ``fail``.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error is quarantine or fail, not {on_error}")
    if on_error == "fail":
        decoded = stop_at_rejects(decoded)
    good = decoded.where(F.col("reason").isNull())
    rejects = decoded.where(F.col("reason").isNotNull()).select("hp_stat_date", "file_name", "raw", "reason")
    return good, rejects


def decode_plain_envelopes(raw: DataFrame) -> DataFrame:
    """Decode the older format that has no IP suffix.

    Blank lines are dropped and the two repairs applied; the whole text is
    then one JSON object, so an ``&ip`` suffix makes a line undecodable.
    Undecodable lines and lines whose ``line`` is null are skipped.
    """
    df = raw.withColumn("hp_stat_date", directory_day(F.col("day_dir")))
    df = drop_blank_records(df)
    df = unescape_records(df, "raw", "__text")
    df = decode_envelopes(df, "__text")
    return df.where(F.col("reason").isNull()).select(
        "hp_stat_date",
        "day_dir",
        "file_name",
        "received_at",
        "raw",
        F.col("env_line").alias("line"),
        F.col("env_send_time").alias("send_time"),
        F.col("env_source").alias("source"),
        F.col("env_log_type").alias("log_type"),
        F.col("env_ip").alias("ip"),
    )
