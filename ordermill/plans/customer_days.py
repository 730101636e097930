"""Distinct customers of any range of days, from one stored summary per day.

A day's summary is a HyperLogLog sketch of its customers. Sketches of several days merge
without counting anybody twice, so any range is answered without reading the orders again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.exprs import ts_literal
from ordermill.sources import fs

PRECISION = 15  # 2^15 registers: 32 KB for a busy day, standard error 0.6%
RANGES = (7, 30, 365)


def store_customer_days(orders: DataFrame, folder: str) -> None:
    """Write one summary per UTC day on which an order was made: day, customers."""
    days = orders.where("created_at IS NOT NULL").groupBy(F.to_date("created_at").alias("day"))
    fs.write_once(days.agg(F.hll_sketch_agg("customer_id", F.lit(PRECISION)).alias("customers")), folder)


def _summaries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("day date, customers binary").parquet(folder)


def customers_between(spark: SparkSession, folder: str, first: str, last: str) -> DataFrame:
    """Distinct customers from day `first` to day `last`, both included, as a single row."""
    chosen = F.col("day").between(ts_literal(first).cast("date"), ts_literal(last).cast("date"))
    merged = _summaries(spark, folder).where(chosen).agg(F.hll_union_agg("customers").alias("customers"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0).cast("long")).alias("customers"))


def _up_to_each_day(days: DataFrame, length: int) -> DataFrame:
    """Summaries of the `length` days that end with each day.

    Merging is free to count a day twice, so spans double (1, 2, 4 days and so on) and a
    last merge of two overlapping spans gives the wanted length: nine merges for a year
    instead of 365.
    """
    span = 1
    while span < length:
        shift = min(span, length - span)
        both = F.explode(F.array("day", F.date_add("day", shift))).alias("day")
        days = days.select(both, "customers").groupBy("day").agg(F.hll_union_agg("customers").alias("customers"))
        span += shift
    return days


def active_customers(spark: SparkSession, folder: str, ranges=RANGES) -> DataFrame:
    """Per day with orders, the distinct customers of the last `ranges` days: day, customers_7 ..."""
    days = _summaries(spark, folder)
    counts = [
        _up_to_each_day(days, length).select("day", F.hll_sketch_estimate("customers").alias(f"customers_{length}"))
        for length in ranges
    ]
    return reduce(lambda left, right: left.join(right, "day"), counts, days.select("day"))
