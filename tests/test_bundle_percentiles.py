"""Approximate percentiles within their promised rank error, and the report bundle
as a round trip of the reports it writes."""

import bisect

from pyspark.sql import functions as F

from ordermill.operators import reports as R
from ordermill.operators import shopfloor as SF
from ordermill.plans.report_bundle import REPORTS, report_bundle_export
from ordermill.sources.tables import load_tables

AS_OF = "2025-07-01 00:00:00"


def test_percentiles_within_rank_error(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    got = {r.operation: r for r in SF.operation_duration_percentiles(t.operation_logs, t.route_steps, t.operations).collect()}
    minutes = (
        t.operation_logs.where(F.col("started_at").isNotNull() & F.col("finished_at").isNotNull())
        .join(t.route_steps.select(F.col("id").alias("route_step_id"), "operation_id"), "route_step_id")
        .join(t.operations.select(F.col("id").alias("operation_id"), F.col("name").alias("operation")), "operation_id")
        .select("operation", (F.timestamp_diff("MICROSECOND", "started_at", "finished_at") / 60_000_000.0).alias("m"))
        .groupBy("operation").agg(F.sort_array(F.collect_list("m")).alias("values"))
        .collect()
    )
    assert len(minutes) == len(got)
    for row in minutes:
        values, r = row["values"], got[row.operation]
        n = len(values)
        assert r.done_count == n
        for q, v in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, "the percentile must be one of the durations"
            assert max(lo - q * n, q * n - hi, 0) <= 0.01 * n + 1e-9


def test_report_bundle_round_trip(spark, data_dir, scratch):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    counts = {r.report: r.rows for r in report_bundle_export(t, AS_OF, f"{scratch}/bundle").collect()}
    assert set(counts) == set(REPORTS)
    expected = {
        "order_list": R.order_list(t), "production_route": R.production_route(t),
        "overdue_steps": R.overdue_steps(t, AS_OF), "wip_cost_by_workshop": R.wip_cost_by_workshop(t),
        "equipment_load": R.equipment_load(t),
    }
    for name, df in expected.items():
        written = spark.read.parquet(f"{scratch}/bundle/{name}")
        assert counts[name] == df.count()
        assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
