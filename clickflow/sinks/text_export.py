"""Text export of cleaned records.

Every decoded line, placeholders for undecodable ones included, becomes one
labelled text line ``label(line,sendTime,source,logType,ip)`` in which a
null field prints as ``null``.  A ``bad_json`` line prints an empty line and
send time, codes 0 and its IP or an empty string; a ``missing_line`` line
prints ``null`` for the payload and its decoded fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.operators.clean import classify_lines

DEFAULT_LABEL = "Rec"
# A payload may hold line breaks, so a record ends with a record separator and a line break.
RECORD_END = "\x1e\n"


def _shown(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def export_lines(raw: DataFrame, label: str = DEFAULT_LABEL) -> DataFrame:
    """``hp_stat_date, text`` for every non-blank line."""
    df = classify_lines(raw)
    o = F.col("outcome")
    df = df.where(o.isNull() | (o != "blank"))
    bad = F.coalesce(o == "bad_json", F.lit(False))
    line = F.when(bad, F.lit("")).otherwise(F.col("env_line"))
    send = F.when(bad, F.lit("")).otherwise(F.col("env_send_time"))
    source = F.when(bad, F.lit(0)).otherwise(F.col("env_source"))
    log_type = F.when(bad, F.lit(0)).otherwise(F.col("env_log_type"))
    ip = F.when(bad, F.coalesce(F.col("ip_suffix"), F.lit(""))).otherwise(F.col("env_ip"))
    text = F.concat(
        F.lit(label + "("),
        F.concat_ws(",", _shown(line), _shown(send), _shown(source), _shown(log_type), _shown(ip)),
        F.lit(")"),
    )
    return df.select("hp_stat_date", text.alias("text"))


def export_cleaned_text(raw: DataFrame, path: str, label: str = DEFAULT_LABEL) -> None:
    """Write the export as text files, one folder per day; an existing path is an error."""
    rows = export_lines(raw, label).hint("rebalance", "hp_stat_date")
    rows.write.mode("errorifexists").partitionBy("hp_stat_date").option("lineSep", RECORD_END).text(path)
