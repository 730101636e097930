"""Run the sixteen production reports for one `as_of` and write each to its own folder."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators import dashboard as D
from ordermill.operators import reports as R
from ordermill.sources import fs

REPORTS = (
    "order_list", "order_contents", "production_route", "operation_history", "open_steps",
    "status_history", "overdue_orders", "equipment_load", "operation_durations",
    "workshop_summary", "top_products", "order_stats", "overdue_steps",
    "overdue_orders_by_priority", "wip_cost_by_order", "wip_cost_by_workshop",
)


def report_frames(t, as_of, rate: int, summary_path: str) -> dict[str, DataFrame]:
    """The sixteen reports as DataFrames; the stored order summary is refreshed
    first so `order_stats` reads the current version. The join of large tables shared by
    four route reports (steps, lines, orders) is checkpointed, so it runs once for the
    whole bundle; each report looks up the names of products, operations and workshops."""
    D.refresh_order_stats(t.shop_orders, summary_path)
    lines = R.step_lines(t).checkpoint(eager=True)
    return {
        "order_list": R.order_list(t),
        "order_contents": R.order_contents(t),
        "production_route": R.production_route(t, lines),
        "operation_history": R.operation_history(t, lines),
        "open_steps": R.open_steps(t, lines),
        "status_history": R.status_history(t),
        "overdue_orders": R.overdue_orders(t, as_of),
        "equipment_load": R.equipment_load(t),
        "operation_durations": R.operation_durations(t),
        "workshop_summary": R.workshop_summary(t),
        "top_products": R.top_products(t),
        "order_stats": D.order_stats(t.spark, summary_path),
        "overdue_steps": R.overdue_steps(t, as_of, lines),
        "overdue_orders_by_priority": R.overdue_orders_by_priority(t, as_of),
        "wip_cost_by_order": R.wip_cost_by_order(t, rate),
        "wip_cost_by_workshop": R.wip_cost_by_workshop(t, rate),
    }


def report_bundle_export(t, as_of, out_root: str, rate: int = R.DEFAULT_RATE,
                         parallel: int = 4) -> DataFrame:
    """Write every report to `out_root/<report>` (sorted Parquet) and return
    (report, rows), the row count of each written folder.

    The reports are independent, so up to `parallel` of them are written as
    concurrent Spark jobs; small reports then share the cluster instead of queueing.
    """
    spark = t.spark
    frames = report_frames(t, as_of, rate, f"{out_root}/_order_stats")
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        written = list(pool.map(lambda name: fs.write_once(frames[name], f"{out_root}/{name}"), REPORTS))
    if not all(written):
        raise FileExistsError(f"{out_root} already holds reports; give each run a fresh output folder")
    counts = None
    for name in REPORTS:
        c = spark.read.parquet(f"{out_root}/{name}").agg(
            F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows")
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts
