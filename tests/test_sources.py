"""Typed reads, JSON export and write-once commits."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ordermill import jobs
from ordermill.sources import fs
from ordermill.sources.export import orders_json_export
from ordermill.sources.tables import read_table

from tests.shop_fixture import frame


def test_typed_read_keeps_values(spark, data_dir):
    df = read_table(spark, f"{data_dir}/sf0.001", "shop_orders")
    assert [f.dataType.simpleString() for f in df.schema.fields][-3:] == ["date", "timestamp_ntz", "timestamp_ntz"]
    assert df.count() == spark.read.parquet(f"{data_dir}/sf0.001/shop_orders.parquet").count()


def test_typed_read_rejects_missing_or_wrong_columns(spark, scratch):
    spark.createDataFrame([(1, "x")], "id long, name string").write.parquet(f"{scratch}/operations")
    with pytest.raises(ValueError, match="missing column default_minutes"):
        read_table(spark, scratch, "operations")
    spark.createDataFrame([("1", "x")], "id string, name string").write.parquet(f"{scratch}/workshops")
    with pytest.raises(ValueError, match="id is string"):
        read_table(spark, scratch, "workshops")


def test_typed_read_checks_every_file(spark, scratch):
    """One file of the folder lacks a column, or holds another type (made-up rows)."""
    good = frame(spark, "shop_orders")
    for name, bad, message in (
        ("lacking", good.drop("due_date"), "missing column due_date"),
        ("retyped", good.withColumn("priority", F.col("priority").cast("string")), "priority is string"),
    ):
        path = f"{scratch}/{name}/shop_orders"
        good.coalesce(1).write.parquet(path)
        assert read_table(spark, f"{scratch}/{name}", "shop_orders").count() == 6
        bad.coalesce(1).write.mode("append").parquet(path)
        with pytest.raises(ValueError, match=message):
            read_table(spark, f"{scratch}/{name}", "shop_orders")


def test_order_summary_is_stale_until_refreshed(spark, scratch):
    orders = frame(spark, "shop_orders")
    orders.where("id < 3").write.parquet(f"{scratch}/shop_orders")

    def stored():
        return [(str(r.day), r.status, r.orders_count) for r in jobs.order_stats(spark, scratch).collect()]

    first = [("2025-03-01", "IN_PROGRESS", 1), ("2025-03-01", "PLANNED", 1)]
    assert stored() == first
    orders.where("id = 3").write.mode("append").parquet(f"{scratch}/shop_orders")
    assert stored() == first
    jobs.order_stats_refresh(spark, scratch)
    assert stored() == [*first, ("2025-03-02", "DONE", 1)]


def test_json_export_keeps_nulls_and_text(spark, scratch):
    orders = frame(spark, "shop_orders")
    out = {r.id: json.loads(r.json) for r in orders_json_export(orders, f"{scratch}/json").collect()}
    assert len(out) == 6
    assert set(out[2]) == {"id", "customer_name", "customer_phone", "customer_email", "services", "message",
                           "status", "created_at"}
    assert out[2]["customer_email"] is None and out[2]["message"] == "50% prepaid"
    assert out[2]["customer_name"] == "Борис"
    assert dt.datetime.fromisoformat(out[1]["created_at"]) == dt.datetime(2025, 3, 1, 9, 0)
    assert out[1]["created_at"].endswith(".000000")


def test_write_once_never_writes_twice(spark, scratch):
    df = spark.range(3)
    assert fs.write_once(df, f"{scratch}/t") is True
    assert fs.write_once(spark.range(10), f"{scratch}/t") is False
    assert spark.read.parquet(f"{scratch}/t").count() == 3
