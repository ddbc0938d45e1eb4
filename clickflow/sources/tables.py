"""Parquet tables of a data folder.

A data folder holds one ``<name>.parquet`` per table.  Readers select only
the documented columns so the scan's ``ReadSchema`` stays narrow, and all
filtering is left to Catalyst, which pushes it into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def raw_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collector lines: ``day_dir, file_name, received_at, raw``."""
    return read_table(spark, data_dir, "raw_log_lines").select("day_dir", "file_name", "received_at", "raw")


def key_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known payload keys of in-app web pages, one untrimmed line each."""
    return read_table(spark, data_dir, "key_dictionary").select("key")


def route_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows already held by the six warehouse tables."""
    return read_table(spark, data_dir, "route_partitions").select("route", "map_col", "sip", "hp_stat_date")


def ingested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that an earlier incremental run recorded as finished."""
    return read_table(spark, data_dir, "ingested_files").select("file_name", "day_dir", "run_id", "ingested_at")


def login_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts of earlier login-message deliveries."""
    return read_table(spark, data_dir, "login_receipts").select(
        "receipt_id", "user_id", "time_login", "http_status", "error", "sent_at"
    )
