"""Physical plans stay JVM-side and pair rows only through equi-joins."""

from collections import Counter

import pytest

from ordermill import jobs

# Jobs whose plans are checked without running them (writing jobs run actions while
# being built and are covered by their own tests).
PLANNED = [
    "order_list", "order_contents", "production_route", "operation_history", "open_steps",
    "status_history", "overdue_orders", "overdue_orders_by_priority", "equipment_load",
    "operation_durations", "workshop_summary", "top_products", "overdue_steps", "wip_cost_by_order",
    "wip_cost_by_workshop", "filter_orders_by_status", "search_orders_text", "orders_timeline",
    "order_status_counts", "user_count", "avg_completion_hours", "dashboard_stats",
    "status_distribution", "list_users", "lookup_users", "typed_table_read", "parse_order_requests",
    "validate_order_forms", "validate_order_requests", "normalize_order_requests",
    "request_route_summary", "status_history_dedup", "order_status_as_of", "order_lead_times",
    "equipment_daily_busy_minutes", "equipment_peak_concurrency", "operator_workload",
    "step_plan_vs_actual", "operation_duration_percentiles", "order_current_step",
    "order_route_progress", "customer_order_summary", "orders_by_service",
    "workshop_daily_planned_minutes", "overdue_steps_by_workshop", "referential_integrity_report",
    "step_duration_estimate",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_python_or_pairwise_join(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]


def test_scans_are_pruned_and_filtered(spark, data_dir):
    df = jobs.wip_cost_by_order(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), In(status, [IN_PROGRESS,PLANNED])" in plan \
        or "In(status, [IN_PROGRESS,PLANNED])" in plan
    assert "ReadSchema: struct<id:bigint,status:string>" in plan


@pytest.mark.parametrize("name", sorted(set(PLANNED) | {"sort_orders", "order_search", "duplicate_order_requests",
                                                       "status_transition_counts"}))
def test_jobs_run_on_odd_rows(spark, data_dir, name):
    """Odd rows raise no error, and a second run gives the same rows."""
    first, second = (Counter(map(str, getattr(jobs, name)(spark, f"{data_dir}/odd").collect())) for _ in range(2))
    assert first == second


@pytest.mark.parametrize("name, lookups", [("production_route", 3), ("operation_history", 4), ("status_history", 1), ("order_contents", 2)])
def test_names_are_looked_up_after_rows_are_dealt_out(spark, data_dir, name, lookups):
    plan = getattr(jobs, name)(spark, f"{data_dir}/sf0.1")._jdf.queryExecution().executedPlan().toString()
    above, *below = plan.split("rangepartitioning")
    assert above.count("BroadcastHashJoin") == lookups and len(below) == 1
