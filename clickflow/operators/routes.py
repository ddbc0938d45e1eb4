"""Routing of decoded records into the six warehouse tables.

The routes overlap and do not cover the input: the two web routes look only
at the payload text, the four others only at the codes, so one record can
land in up to three tables or in none.  Each route is a predicate over
``line, log_type, source``; :func:`fan_out_routes` emits one row per
matching route with ``explode`` over a compacted array, a narrow operation
with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Route names, in the order the daily load writes them.
ROUTES = ("pc_web", "phone_web", "visit", "phone_client", "pc_client", "client_web")


def route_pc_web(line: Column) -> Column:
    """PC web pages: ``application=browser`` occurs, but not at the very start."""
    return F.instr(line, "application=browser") > 1


def route_phone_web(line: Column) -> Column:
    """Phone browser pages: ``application=web`` anywhere (``webview`` matches too)."""
    return line.contains("application=web")


def route_visit(log_type: Column) -> Column:
    """Visits (app start or end) from any source."""
    return log_type == 1


def route_phone_client(log_type: Column, source: Column) -> Column:
    """Actions from Android or iOS."""
    return (log_type == 2) & source.isin(1, 2)


def route_pc_client(log_type: Column, source: Column) -> Column:
    """Actions from the PC client."""
    return (log_type == 2) & (source == 4)


def route_client_web(log_type: Column, source: Column) -> Column:
    """Actions from web pages embedded in the phone client."""
    return (log_type == 2) & (source == 3)


def route_predicates(
    line: Column | None = None, log_type: Column | None = None, source: Column | None = None
) -> dict[str, Column]:
    line = F.col("line") if line is None else line
    log_type = F.col("log_type") if log_type is None else log_type
    source = F.col("source") if source is None else source
    return {
        "pc_web": route_pc_web(line),
        "phone_web": route_phone_web(line),
        "visit": route_visit(log_type),
        "phone_client": route_phone_client(log_type, source),
        "pc_client": route_pc_client(log_type, source),
        "client_web": route_client_web(log_type, source),
    }


def matched_routes(line: Column | None = None, log_type: Column | None = None, source: Column | None = None) -> Column:
    """Array of the route names a record matches, in write order."""
    preds = route_predicates(line, log_type, source)
    return F.array_compact(F.array(*[F.when(preds[r], F.lit(r)) for r in ROUTES]))


def route_count(line: Column | None = None, log_type: Column | None = None, source: Column | None = None) -> Column:
    """Number of routes a record matches (0 to 3)."""
    preds = route_predicates(line, log_type, source)
    total = F.lit(0)
    for r in ROUTES:
        total = total + F.coalesce(preds[r], F.lit(False)).cast("int")
    return total


def fan_out_routes(records: DataFrame, route_col: str = "route") -> DataFrame:
    """One row per (record, matching route); records with no route vanish."""
    return records.withColumn(route_col, F.explode(matched_routes()))


def keep_route(records: DataFrame, route: str) -> DataFrame:
    """Records of one route."""
    return records.where(route_predicates()[route])
