"""Streams equal their batch jobs under any split into files, late arrivals and a
restart from the checkpoint."""

from pyspark.sql import functions as F

from ordermill.operators import commands as C
from ordermill.operators import dashboard as D
from ordermill.operators import reports as R
from ordermill.sources.tables import load_tables
from ordermill.streaming import figures as SF
from ordermill.streaming import intake as SI
from ordermill.streaming.common import read_stream, run

from tests import write_batches as W


def split_into_files(df, folder, parts):
    """Write `df` as `parts` files, the later files holding lower seqs than earlier
    ones, so batches arrive out of seq order."""
    buckets = df.withColumn("_b", (parts - 1) - (F.col("seq") % parts)).repartition(1)
    paths = []
    for b in range(parts):
        p = f"{folder}/part-{b:03d}"
        buckets.where(F.col("_b") == b).drop("_b").write.parquet(p)
        paths.append(p)
    return paths


def staged_source(spark, scratch, df, parts):
    """A folder that receives the files one group at a time, as a live source would."""
    import shutil

    staging = f"{scratch}/staging"
    files = split_into_files(df, staging, parts)
    src = f"{scratch}/source"
    import os

    os.makedirs(src)
    def deliver(i):
        for f in os.listdir(files[i]):
            if f.endswith(".parquet"):
                shutil.copy(f"{files[i]}/{f}", f"{src}/p{i:03d}-{f}")
    return src, deliver


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_intake_stream_restart_equals_batch(spark, data_dir, scratch):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    api = t.api_requests
    src, deliver = staged_source(spark, scratch, api, 4)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    deliver(0)
    deliver(1)
    run(SI.start_order_intake(read_stream(spark, src, "api_requests", 1), t.shop_orders, api, out, ckpt))
    deliver(2)
    deliver(3)
    run(SI.start_order_intake(read_stream(spark, src, "api_requests", 1), t.shop_orders, api, out, ckpt))
    got = SI.intake_outcomes(spark, out)
    batch_out, batch_orders = C.order_intake_batch(api, t.shop_orders)
    assert rows(got) == rows(batch_out)
    assert SI.intake_orders(spark, t.shop_orders, out).count() == batch_orders.count()


def test_status_stream_highest_seq_wins(spark, data_dir, scratch):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    api = t.api_requests
    src, deliver = staged_source(spark, scratch, api, 3)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    deliver(0)
    SI.run_all(*SI.start_status_updates(read_stream(spark, src, "api_requests", 1), t.shop_orders, out, ckpt))
    deliver(1)
    deliver(2)
    SI.run_all(*SI.start_status_updates(read_stream(spark, src, "api_requests", 1), t.shop_orders, out, ckpt))
    batch_out, batch_orders = W.status_updates(api, t.shop_orders)
    assert rows(SI.status_outcomes(spark, out)) == rows(batch_out)
    assert rows(SI.status_snapshot(spark, t.shop_orders, out)) == rows(batch_orders)


def test_live_figures_equal_batch(spark, data_dir, scratch):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    api = t.api_requests
    src, deliver = staged_source(spark, scratch, api, 3)
    deliver(0)
    for i in (1, 2):
        run(SF.start_intake_daily_counts(read_stream(spark, src, "api_requests", 1), f"{scratch}/d", f"{scratch}/dc"))
        run(SF.start_dashboard(read_stream(spark, src, "api_requests", 1),
                               f"{scratch}/s", f"{scratch}/sc"))
        deliver(i)
    run(SF.start_intake_daily_counts(read_stream(spark, src, "api_requests", 1), f"{scratch}/d", f"{scratch}/dc"))
    run(SF.start_dashboard(read_stream(spark, src, "api_requests", 1),
                           f"{scratch}/s", f"{scratch}/sc"))
    # Daily counts equal the same counts over the whole table.
    from ordermill.operators.intake import order_form_requests, validate_order_requests

    forms = order_form_requests(api)
    expect = (
        forms.select("seq", F.to_date("received_at").alias("day"))
        .join(validate_order_requests(forms), "seq")
        .groupBy("day").agg(F.count(F.lit(1)).cast("long"), F.count_if(F.col("outcome") == "ok").cast("long"))
    )
    assert rows(SF.intake_daily_counts_now(spark, f"{scratch}/d")) == rows(expect)
    # The dashboard equals the record of the replayed snapshots.
    _, orders, users = C.command_log_replay(api, t.shop_orders, t.users)
    assert rows(SF.dashboard_now(spark, t.shop_orders, t.users, f"{scratch}/s")) == rows(D.dashboard_stats(orders, users))


def test_equipment_load_stream(spark, data_dir, scratch):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    import os
    import shutil

    staging = f"{scratch}/logs_staging"
    t.operation_logs.repartition(3).write.parquet(staging)
    src = f"{scratch}/logs"
    os.makedirs(src)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    for i, f in enumerate(files):
        shutil.copy(f"{staging}/{f}", f"{src}/{f}")
        run(SF.start_equipment_load(read_stream(spark, src, "operation_logs", 1), f"{scratch}/m", f"{scratch}/mc"))
    got = SF.equipment_load_now(spark, t.equipment, t.workshops, f"{scratch}/m")
    assert rows(got) == rows(R.equipment_load(t))
    # Compacting changes nothing for readers, also after further batches.
    from ordermill.streaming.common import compact

    assert compact(spark, f"{scratch}/m/machine_counts", SF.MACHINE_COUNTS, ["equipment_id"]) is not None
    assert rows(SF.equipment_load_now(spark, t.equipment, t.workshops, f"{scratch}/m")) == rows(R.equipment_load(t))
    extra = f"{scratch}/logs_extra"
    first50 = t.operation_logs.orderBy("id").limit(50)
    first50.write.parquet(extra)
    for f in os.listdir(extra):
        if f.endswith(".parquet"):
            shutil.copy(f"{extra}/{f}", f"{src}/again-{f}")
    run(SF.start_equipment_load(read_stream(spark, src, "operation_logs", 1), f"{scratch}/m", f"{scratch}/mc"))
    doubled = t.operation_logs.unionByName(first50)
    expect = R.equipment_load(t.override(operation_logs=doubled))
    assert rows(SF.equipment_load_now(spark, t.equipment, t.workshops, f"{scratch}/m")) == rows(expect)
