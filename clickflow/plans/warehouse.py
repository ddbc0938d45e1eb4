"""The warehouse load: decoded records routed into six day-partitioned
tables as a first-equals payload map plus the client IP.

Query functions return the rows; :func:`load_days`, :func:`backfill_days`
and :func:`ingest_new_files` write them.  The load itself is narrow (decode,
route, explode) and needs no shuffle; the only driver round trips are the
check that requested days exist and the per-partition row counts, both
bounded by the number of (table, day) pairs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.projections import payload_map_ip
from clickflow.operators.clean import decode_records, directory_day, quarantine_malformed
from clickflow.operators.records import non_empty, user_of
from clickflow.operators.routes import ROUTES, matched_routes
from clickflow.session import ensure_checkpoint_dir, scratch_dir
from clickflow.sinks.partitions import overwrite_days, overwrite_partitions
from clickflow.sources import ingested_files, raw_log_lines, route_partitions
from clickflow.sources.text_logs import day_dir_name

WAREHOUSE_COLUMNS = ["route", "map_col", "sip", "hp_stat_date"]


def warehouse_rows_from_records(good: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Route good records: one row per matching route, with ``map_col`` and ``sip``."""
    df = good.withColumn("__routes", matched_routes()).where(F.size("__routes") > 0)
    df = payload_map_ip(df)
    return df.select(
        F.explode("__routes").alias("route"),
        "map_col",
        "sip",
        "hp_stat_date",
        *extra,
    )


def warehouse_rows(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Warehouse rows of raw lines (all directory days)."""
    good = decode_records(raw).where(F.col("reason").isNull())
    return warehouse_rows_from_records(good, extra)


def daily_fanout(raw: DataFrame) -> DataFrame:
    """Clean a day's lines once and route them: ``route, map_col, sip, hp_stat_date``.

    Blank lines drop out, rejects are left for :func:`quarantine_malformed`,
    and every good record gives one row per matching table.
    """
    return warehouse_rows(raw)


def warehouse_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the six warehouse tables receive for every directory day."""
    return warehouse_rows(raw_log_lines(spark, data_dir))


# ---------------------------------------------------------------- day ranges


def backfill_day_list(as_of: dt.date, diff_day: int) -> list[dt.date]:
    """Days from ``as_of + diff_day`` through ``as_of - 1``; empty when ``diff_day >= 0``."""
    return [as_of + dt.timedelta(days=k) for k in range(diff_day, 0)]


def require_day_dirs(raw: DataFrame, days: Sequence[dt.date]) -> list[str]:
    """Directory names of ``days``; raise before any write if one is missing."""
    wanted = [day_dir_name(d) for d in days]
    if not wanted:
        return []
    present = {r[0] for r in raw.where(F.col("day_dir").isin(wanted)).select("day_dir").distinct().collect()}
    missing = [w for w in wanted if w not in present]
    if missing:
        raise FileNotFoundError(f"no input directory for day(s): {', '.join(missing)}")
    return wanted


def rows_for_days(raw: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    dirs = require_day_dirs(raw, days)
    return warehouse_rows(raw.where(F.col("day_dir").isin(dirs)))


def warehouse_backfill_rows(raw: DataFrame, as_of: dt.date, diff_day: int) -> DataFrame:
    """The rows a backfill writes; no rows when ``diff_day >= 0``."""
    days = backfill_day_list(as_of, diff_day)
    if not days:
        return warehouse_rows(raw.where(F.lit(False)))
    return rows_for_days(raw, days)


BACKFILL_AS_OF = dt.date(2024, 3, 12)
BACKFILL_DIFF_DAY = -4


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a backfill run on 2024-03-12 with offset -4 reloads (2024-03-08..11)."""
    return warehouse_backfill_rows(raw_log_lines(spark, data_dir), BACKFILL_AS_OF, BACKFILL_DIFF_DAY)


# ---------------------------------------------------------------- writing jobs


def load_days(
    raw: DataFrame,
    days: Sequence[dt.date],
    warehouse_root: str,
    quarantine_root: str | None = None,
    days_exist: bool = False,
    on_error: str = "quarantine",
) -> dict:
    """Load day directories into the warehouse, replacing those days' partitions.

    Fails before writing if a day has no lines, unless ``days_exist`` says
    that its directory was found; a day without lines is then emptied.  Decoding runs once per
    day range: the decoded records are persisted (memory, spilling to disk)
    for the warehouse write and the quarantine write, then released.
    With ``on_error='fail'`` an undecodable line stops the load before it replaces anything.
    Returns the emptied partitions of both outputs.
    """
    dirs = [day_dir_name(d) for d in days] if days_exist else require_day_dirs(raw, days)
    if not dirs:
        return {"warehouse_emptied": [], "quarantine_emptied": []}
    iso_days = [d.isoformat() for d in days]
    decoded = decode_records(raw.where(F.col("day_dir").isin(dirs))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, rejects = quarantine_malformed(decoded, on_error)
        rows = warehouse_rows_from_records(good)
        emptied = overwrite_days(rows, warehouse_root, iso_days, ROUTES)
        q_emptied = []
        if quarantine_root is not None:
            q_emptied = overwrite_days(rejects, quarantine_root, iso_days)
    finally:
        decoded.unpersist()
    return {"warehouse_emptied": emptied, "quarantine_emptied": q_emptied}


def backfill_days(
    raw: DataFrame,
    as_of: dt.date,
    diff_day: int,
    warehouse_root: str,
    quarantine_root: str | None = None,
    days_exist: bool = False,
    on_error: str = "quarantine",
) -> list[dt.date]:
    """Reload ``as_of + diff_day`` through yesterday, day by day, with one ``as_of`` for the run."""
    days = backfill_day_list(as_of, diff_day)
    if not days_exist:
        require_day_dirs(raw, days)
    for day in days:
        load_days(raw, [day], warehouse_root, quarantine_root, days_exist=True, on_error=on_error)
    return days


# ---------------------------------------------------------------- merges


def loaded_days(raw: DataFrame) -> list[str]:
    """Directory days present in the input, as ``yyyy-MM-dd`` (bounded by the calendar)."""
    return sorted(
        r[0] for r in raw.select(directory_day(F.col("day_dir")).alias("d")).distinct().collect() if r[0] is not None
    )


def merge_over_prior(prior: DataFrame, raw: DataFrame) -> DataFrame:
    """Prior rows of days that are not reloaded, plus the reloaded days' rows."""
    days = loaded_days(raw)
    kept = prior.where(~F.col("hp_stat_date").isin(days)) if days else prior
    return kept.select(*WAREHOUSE_COLUMNS).unionByName(warehouse_rows(raw).select(*WAREHOUSE_COLUMNS))


WAREHOUSE_SCHEMA = "map_col map<string,string>, sip string, route string, hp_stat_date string"


def read_warehouse_tables(spark: SparkSession, root: str) -> DataFrame:
    """All six tables under ``root`` as ``route, map_col, sip, hp_stat_date``."""
    return spark.read.schema(WAREHOUSE_SCHEMA).parquet(root).select(*WAREHOUSE_COLUMNS)


def seed_warehouse(prior: DataFrame, root: str) -> None:
    """Write existing warehouse rows as the tables' initial state."""
    prior.select("map_col", "sip", "route", "hp_stat_date").hint("rebalance", "route", "hp_stat_date").write.mode(
        "errorifexists"
    ).partitionBy(
        "route", "hp_stat_date"
    ).parquet(root)


def reload_all_days(raw: DataFrame, warehouse_root: str, quarantine_root: str | None = None) -> list[dt.date]:
    """Load every directory day of ``raw`` over the tables under ``warehouse_root``."""
    days = [dt.date.fromisoformat(d) for d in loaded_days(raw)]
    load_days(raw, days, warehouse_root, quarantine_root)
    return days


def merge_into_warehouse(prior: DataFrame, raw: DataFrame, root: str) -> DataFrame:
    """Run the load over a copy of the prior tables and return the result.

    The prior rows are written as the initial tables under ``root``, every
    directory day of ``raw`` is overwritten partition by partition
    (emptying routes with no new rows), and the tables are read back.
    """
    seed_warehouse(prior, f"{root}/warehouse")
    reload_all_days(raw, f"{root}/warehouse", f"{root}/quarantine")
    return read_warehouse_tables(raw.sparkSession, f"{root}/warehouse")


def warehouse_partition_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse tables after every directory day is loaded over the prior state.

    The prior rows of days that are not reloaded, unchanged and with their
    repeats, plus the load's rows; :func:`merge_into_warehouse` produces the
    same tables on storage.
    """
    return merge_over_prior(route_partitions(spark, data_dir), raw_log_lines(spark, data_dir))


# Parts into which the rows of one device are dealt when they are matched with an account's devices.
DEVICE_SHARES = 16


def without_account(rows: DataFrame, account: int) -> DataFrame:
    """``rows`` with ``erased``: whether a row is the account's, or came without a user from one of its devices."""
    user, guid = user_of(F.col("map_col")), non_empty(F.col("map_col")["guid"])
    devices = rows.where(user == account).select(guid.alias("device")).where("device is not null").distinct()
    # Only rows without a user look for their device.  The others stay out of the join, where they would all meet at one key.
    nameless = user.isNull() & guid.isNotNull()
    named = rows.where(~nameless).withColumn("erased", F.coalesce(user == account, F.lit(False)))
    # a busy device's rows are dealt over DEVICE_SHARES parts
    part = F.pmod(F.xxhash64(F.map_values("map_col")), F.lit(DEVICE_SHARES))
    parts = devices.select("device", F.explode(F.sequence(F.lit(0), F.lit(DEVICE_SHARES - 1))).alias("part"), F.lit(True).alias("own"))
    asked = rows.where(nameless).withColumns({"device": guid, "part": part}).join(parts, ["device", "part"], "left")
    return named.unionByName(asked.select(*rows.columns, F.coalesce("own", F.lit(False)).alias("erased")))


def erase_account(spark: SparkSession, root: str, account: int) -> list[tuple[str, str]]:
    """Rewrite the partitions that hold records of the account, and return them as (table, day)."""
    rows = without_account(read_warehouse_tables(spark, root), account)
    touched = [tuple(r) for r in rows.where("erased").select("route", "hp_stat_date").distinct().collect()]
    if touched:
        names = F.concat_ws("/", "route", "hp_stat_date").isin(["/".join(t) for t in touched])
        ensure_checkpoint_dir(spark)
        # the rows are kept apart before their own partitions are overwritten
        kept = rows.where(names & ~F.col("erased")).drop("erased").checkpoint()
        overwrite_partitions(kept, root, ["route", "hp_stat_date"], touched)
    return sorted(touched)


ERASED_ACCOUNT = 1000001


def account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six warehouse tables after the records of account 1000001 were removed."""
    root = scratch_dir(spark, "erasure")
    merge_into_warehouse(route_partitions(spark, data_dir), raw_log_lines(spark, data_dir), root)
    erase_account(spark, f"{root}/warehouse", ERASED_ACCOUNT)
    return read_warehouse_tables(spark, f"{root}/warehouse")


def reload_diff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts before and after a full reload, per replaced (day, table)."""
    raw = raw_log_lines(spark, data_dir)
    days = loaded_days(raw)
    before = (
        route_partitions(spark, data_dir)
        .where(F.col("hp_stat_date").isin(days))
        .groupBy("hp_stat_date", "route")
        .agg(F.count(F.lit(1)).alias("n_before"))
    )
    after = warehouse_rows(raw).groupBy("hp_stat_date", "route").agg(F.count(F.lit(1)).alias("n_after"))
    return (
        before.join(after, ["hp_stat_date", "route"], "full_outer")
        .select(
            "hp_stat_date",
            "route",
            F.coalesce("n_before", F.lit(0)).alias("n_before"),
            F.coalesce("n_after", F.lit(0)).alias("n_after"),
        )
    )


# ---------------------------------------------------------------- incremental


def unfinished_lines(raw: DataFrame, finished: DataFrame) -> DataFrame:
    """Lines of files whose exact name was never recorded as finished.

    The anti join is on file names only; with adaptive execution Spark
    broadcasts the finished-file list when its measured size is small and
    falls back to a shuffle join otherwise.
    """
    names = finished.select("file_name").distinct()
    return raw.join(names, "file_name", "left_anti")


def incremental_rows(raw: DataFrame, finished: DataFrame) -> DataFrame:
    return warehouse_rows(unfinished_lines(raw, finished), extra=["file_name"])


def incremental_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows of the files an interrupted run had not finished.

    Runs the restart job into a fresh folder, seeded with the stopped run's
    file records, and returns the rows this run committed.
    """
    root = scratch_dir(spark, "incremental")
    state, out = f"{root}/ingested_files", f"{root}/warehouse"
    seed = ingested_files(spark, data_dir)
    seed.write.parquet(state)
    ingest_new_files(raw_log_lines(spark, data_dir), state, out)
    rows = spark.read.schema(WAREHOUSE_SCHEMA + ", file_name string, run_id bigint").parquet(out)
    return read_committed_rows(rows, spark.read.parquet(state)).select(*WAREHOUSE_COLUMNS, "file_name")


def ingest_new_files(
    raw: DataFrame,
    state_path: str,
    warehouse_root: str,
    run_id: int | None = None,
    seed_state: DataFrame | None = None,
) -> int:
    """Append the rows of unrecorded files, then record those files.

    Rows carry ``run_id``; :func:`read_committed` shows only rows whose
    (file, run) pair is recorded, so rows of a run that died before
    recording its files stay invisible and a restart duplicates nothing.
    Every attempt needs an id of its own, which is drawn unless given.
    Returns the number of files recorded.
    """
    run_id = uuid.uuid4().int >> 65 if run_id is None else run_id
    spark = raw.sparkSession
    state = _read_state(spark, state_path, seed_state)
    todo = unfinished_lines(raw, state).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        files = todo.groupBy("file_name").agg(F.min("day_dir").alias("day_dir")).persist(StorageLevel.MEMORY_AND_DISK)
        n_files = files.count()
        if n_files == 0:
            return 0
        rows = warehouse_rows(todo, extra=["file_name"]).withColumn("run_id", F.lit(run_id).cast("bigint"))
        rows.hint("rebalance", "route", "hp_stat_date").write.mode("append").partitionBy("route", "hp_stat_date").parquet(
            warehouse_root
        )
        (
            files.withColumn("run_id", F.lit(run_id).cast("bigint"))
            .withColumn("ingested_at", F.current_timestamp())
            .write.mode("append")
            .parquet(state_path)
        )
        files.unpersist()
    finally:
        todo.unpersist()
    return n_files


def _read_state(spark: SparkSession, state_path: str, seed_state: DataFrame | None) -> DataFrame:
    try:
        state = spark.read.parquet(state_path).select("file_name", "day_dir", "run_id", "ingested_at")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":  # an unreadable state must not count as an empty one
            raise
        state = None
    if seed_state is not None:
        seed = seed_state.select("file_name", "day_dir", "run_id", "ingested_at")
        state = seed if state is None else state.unionByName(seed)
    if state is None:
        state = spark.createDataFrame([], "file_name string, day_dir string, run_id bigint, ingested_at timestamp")
    return state


def read_committed(spark: SparkSession, warehouse_root: str, state_path: str) -> DataFrame:
    """Warehouse rows whose (file, run) is recorded in the ingest state."""
    rows = spark.read.schema(WAREHOUSE_SCHEMA + ", file_name string, run_id bigint").parquet(warehouse_root)
    return read_committed_rows(rows, spark.read.parquet(state_path))


def read_committed_rows(rows: DataFrame, state: DataFrame) -> DataFrame:
    return rows.join(state.select("file_name", "run_id").distinct(), ["file_name", "run_id"], "left_semi")
