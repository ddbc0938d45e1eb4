import datetime as dt

from pyspark.sql import functions as F

RAW_SCHEMA = "day_dir string, file_name string, received_at timestamp, raw string"
T0 = dt.datetime(2024, 3, 4, 1, 0, 0)


def raw_df(spark, lines, day_dir="24-03-04", file_name="f1.log"):
    """Raw lines as the collector table holds them; every line is made up for the test."""
    rows = []
    for i, item in enumerate(lines):
        if isinstance(item, tuple):
            rows.append(item)
        else:
            rows.append((day_dir, file_name, T0 + dt.timedelta(seconds=i), item))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def env(payload, source=1, log_type=1, send_time="1540435521"):
    """A JSON envelope around a payload."""
    return '{"line":"%s","sendTime":"%s","source":%d,"logType":%d}' % (payload, send_time, source, log_type)


def as_dicts(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def one_col(df, col):
    return [r[0] for r in df.select(F.col(col)).collect()]
