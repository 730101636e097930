"""The learned step-duration estimate, measured on steps held out of training."""

from pyspark.sql import functions as F

from ordermill.operators import planning as P
from ordermill.operators.shopfloor import actual_per_step
from ordermill.sources.tables import load_tables


def test_estimate_beats_plan_on_held_out_steps(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    train = t.override(route_steps=t.route_steps.where(F.col("id") % 2 == 0))
    model = P.step_duration_model(train)
    held_out = t.route_steps.where((F.col("id") % 2 == 1) & (F.col("status") == "DONE"))
    actual = actual_per_step(t.operation_logs).where(F.col("timed") > 0).select(
        "route_step_id", (F.col("micros").cast("double") / 60_000_000.0).alias("actual")
    )
    est = P.estimate_step_minutes(held_out, t.operations, model).join(actual, "route_step_id")
    fallback = F.coalesce(F.col("planned_minutes"), F.col("default_minutes")).cast("double")
    row = est.agg(
        F.avg(F.abs(F.col("estimated_minutes") - F.col("actual"))).alias("mae_model"),
        F.avg(F.abs(fallback - F.col("actual"))).alias("mae_plan"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("basis") == "learned_ratio").alias("by_ratio"),
    ).first()
    assert row.n > 1000 and row.by_ratio > row.n / 2
    assert row.mae_model < 0.95 * row.mae_plan


def test_estimate_covers_every_open_step(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/odd")
    est = P.step_duration_estimate(t)
    open_steps = t.route_steps.where(F.col("status").isNotNull() & (F.col("status") != "DONE"))
    assert est.count() == open_steps.count()
    assert est.where(F.col("estimated_minutes").isNull() & (F.col("basis") != "none")).count() == 0


def test_learned_cost_without_samples_equals_planned_cost(spark, data_dir):
    from ordermill.operators import reports as R

    t = load_tables(spark, f"{data_dir}/sf0.01")
    planned = {r.order_id: (r.remaining_minutes, r.remaining_hours, r.nzp_cost_rub)
               for r in R.wip_cost_by_order(t).collect()}
    learned = {r.order_id: (None if r.remaining_minutes is None else int(r.remaining_minutes),
                            r.remaining_hours, r.cost_rub)
               for r in P.wip_cost_by_order_learned(t, prior_weight=1e15).collect()}
    assert learned == planned
    assert P.wip_cost_by_order_learned(t).count() == len(planned)
