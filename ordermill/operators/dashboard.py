"""Dashboard figures, the stored daily order summary and the staff directory."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.exprs import MICROS_PER_HOUR, micros_between, sum_micros_to
from ordermill.sources import fs
from ordermill.sources.schemas import DASHBOARD_STATUSES, SCHEMAS

_COUNT_NAMES = ("new_orders", "in_progress_orders", "done_orders", "canceled_orders")


def _status_counts(status):
    return [
        F.count_if(status == s).alias(n) for s, n in zip(DASHBOARD_STATUSES, _COUNT_NAMES)
    ]


def order_status_counts(orders: DataFrame) -> DataFrame:
    """One row: all orders and those in each dashboard status (zeros for no orders)."""
    return orders.agg(F.count(F.lit(1)).alias("total_orders"), *_status_counts(F.col("status"))).select(
        *[F.col(c).cast("long") for c in ("total_orders", *_COUNT_NAMES)]
    )


def user_count(users: DataFrame) -> DataFrame:
    """One row: the number of staff accounts."""
    return users.agg(F.count(F.lit(1)).cast("long").alias("total_users"))


def _completion_micros():
    done = (F.col("status") == "DONE") & F.col("updated_at").isNotNull()
    return F.when(done, micros_between(F.col("created_at"), F.col("updated_at")))


def _avg_completion_hours(micros):
    return sum_micros_to(MICROS_PER_HOUR, micros, F.count(micros))


def avg_completion_hours(orders: DataFrame) -> DataFrame:
    """One row: mean hours from creation to last update over finished orders (or NULL)."""
    return orders.agg(_avg_completion_hours(_completion_micros()).alias("avg_completion_hours"))


def dashboard_stats(orders: DataFrame, users: DataFrame) -> DataFrame:
    """The dashboard record, from a single aggregation over orders and users.

    Both tables are tagged and unioned so one global aggregate (partial on every
    executor) yields the whole record, without a join of single-row results.
    """
    tagged = orders.select(
        F.lit(True).alias("is_order"), "status", "created_at", "updated_at"
    ).unionByName(users.select(F.lit(False).alias("is_order")), allowMissingColumns=True)
    is_order = F.col("is_order")
    status = F.when(is_order, F.col("status"))
    row = tagged.agg(
        F.count_if(is_order).alias("total"),
        *_status_counts(status),
        F.count_if(~is_order).alias("users"),
        _avg_completion_hours(F.when(is_order, _completion_micros())).alias("avg_hours"),
    )
    return row.select(
        F.col("total").cast("long").alias("totalOrders"),
        F.struct(
            *[F.col(n).cast("long").alias(s) for s, n in zip(DASHBOARD_STATUSES, _COUNT_NAMES)]
        ).alias("statusCounts"),
        F.col("users").cast("long").alias("totalUsers"),
        F.col("avg_hours").alias("avgCompletionHours"),
    )


def dashboard_stats_weighted(order_rows: DataFrame, user_rows: DataFrame) -> DataFrame:
    """The dashboard record from rows that each stand for `n` orders or users
    (order rows: status, created_at, updated_at, n; user rows: n)."""
    tagged = order_rows.select(
        F.lit(True).alias("is_order"), "status", "created_at", "updated_at", "n"
    ).unionByName(user_rows.select(F.lit(False).alias("is_order"), "n"), allowMissingColumns=True)
    is_order = F.col("is_order")
    n = F.col("n")
    status = F.when(is_order, F.col("status"))
    micros = F.when(is_order, _completion_micros())
    row = tagged.agg(
        F.sum(F.when(is_order, n)).alias("total"),
        *[F.sum(F.when(status == s, n)).alias(c) for s, c in zip(DASHBOARD_STATUSES, _COUNT_NAMES)],
        F.sum(F.when(~is_order, n)).alias("users"),
        _avg_completion_hours(micros).alias("avg_hours"),
    )
    return row.select(
        F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("totalOrders"),
        F.struct(
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(s) for s, c in zip(DASHBOARD_STATUSES, _COUNT_NAMES)]
        ).alias("statusCounts"),
        F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("totalUsers"),
        F.col("avg_hours").alias("avgCompletionHours"),
    )


def status_distribution(orders: DataFrame) -> DataFrame:
    """Four rows, one per dashboard status in display order, zeros included."""
    counts = order_status_counts(orders)
    stacked = ", ".join(
        f"{i}, '{s}', {n}" for i, (s, n) in enumerate(zip(DASHBOARD_STATUSES, _COUNT_NAMES))
    )
    return (
        counts.selectExpr(f"stack(4, {stacked}) AS (ord, status, orders_count)")
        .orderBy("ord")
        .select("status", F.col("orders_count").cast("long"))
    )


def list_users(users: DataFrame) -> DataFrame:
    """Staff accounts, newest first, without credentials."""
    return users.select("id", "username", "full_name", "role", "created_at").orderBy(
        F.col("created_at").desc_nulls_first(), "id"
    )


def lookup_users(users: DataFrame, names: DataFrame) -> DataFrame:
    """Accounts whose username equals one of `names.username` exactly (each once).

    Requested names are made distinct first (a partial aggregate), so a name asked
    for very many times is one row on the side of the semi join that cannot be split.
    """
    wanted = names.select("username").where(F.col("username").isNotNull()).distinct()
    return users.join(wanted, "username", "left_semi").select("id", "username", "role")


# --- stored daily summary -------------------------------------------------------------

def order_stats_summary(orders: DataFrame) -> DataFrame:
    """Orders per (UTC creation day, exact status); NULL status is its own group."""
    return orders.groupBy(F.to_date("created_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("orders_count")
    )


def refresh_order_stats(orders: DataFrame, path: str) -> str:
    """Rebuild the stored summary in full as a new version under `path`.

    Each refresh writes a complete new version folder and commits it by rename;
    readers always take the newest committed version, so the summary is replaced
    atomically and a reader never sees a half-written one.
    """
    spark = orders.sparkSession
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    target = f"{path.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"
    fs.write_once(order_stats_summary(orders), target)
    return target


def latest_version(spark: SparkSession, path: str) -> str:
    versions = sorted(d for d in fs.list_dirs(spark, path) if d.startswith("version="))
    if not versions:
        raise FileNotFoundError(f"no stored order summary under {path}")
    return f"{path.rstrip('/')}/{versions[-1]}"


def order_stats(spark: SparkSession, path: str) -> DataFrame:
    """The newest stored summary as the dashboard shows it (it may be stale)."""
    return (
        spark.read.schema(SCHEMAS["order_stats"]).parquet(latest_version(spark, path))
        .orderBy("day", F.col("status").asc_nulls_last())
    )
