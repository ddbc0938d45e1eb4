"""Load files that grow between runs into the warehouse, each line once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.plans.warehouse import WAREHOUSE_COLUMNS, WAREHOUSE_SCHEMA, warehouse_rows
from clickflow.sinks.state import stored_rows
from clickflow.sources.growing_files import PROGRESS, listed_files, unread_files, unread_lines


class GrowingLoad:
    """Warehouse rows and the progress in each file, stored below ``root``.

    Rows count once the progress of their run is recorded, so a run that died
    can be started again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def progress(self) -> DataFrame:
        return stored_rows(self.spark, f"{self.root}/progress", f"{PROGRESS}, run int, attempt string")

    def load(self, folder: str, run: int, attempt: str) -> None:
        """Append the rows of all lines below ``folder`` (``<day>/<file>``) that no run has loaded.

        ``attempt`` is a name that no earlier call had.
        """
        files = unread_files(listed_files(self.spark, folder), self.progress())
        # kept, as the files may grow while they are read
        files.write.parquet(f"{self.root}/files/{attempt}")
        files = self.spark.read.schema(files.schema).parquet(f"{self.root}/files/{attempt}")
        lines = unread_lines(files).withColumn("received_at", F.lit(None).cast("timestamp"))
        marks = {"run": F.lit(run), "attempt": F.lit(attempt)}
        rows = warehouse_rows(lines).withColumns(marks).hint("rebalance", "route", "hp_stat_date")
        rows.write.mode("append").partitionBy("route", "hp_stat_date").parquet(f"{self.root}/warehouse")
        files.drop("path", "start").withColumns(marks).coalesce(1).write.mode("append").parquet(f"{self.root}/progress")

    def rows(self) -> DataFrame:
        """Warehouse rows with the ``run`` that loaded them."""
        written = stored_rows(self.spark, f"{self.root}/warehouse", f"{WAREHOUSE_SCHEMA}, run int, attempt string")
        return written.join(self.progress().select("attempt").distinct(), "attempt", "left_semi").select(*WAREHOUSE_COLUMNS, "run")
