"""Alerts for phone numbers that send several order forms within minutes.

A burst is a chain of requests from one phone, each at most `gap` after the one before. All
requests of a phone in one slot as long as the gap belong to one chain, so the stream keeps
only the first and last time and the number of requests of each slot as state, and commits
the slots that a micro-batch changes. Readers join neighbouring slots. So a late request can
extend a burst or join two, and a phone with very many requests is spread over many keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions import json_fields as J
from ordermill.functions.exprs import micros_between, ts_literal
from ordermill.operators.customers import phone_key
from ordermill.sources.schemas import ROUTE_ORDER_FORM
from ordermill.streaming.common import read_latest_by_key
from ordermill.streaming.figures import start_keyed

GAP_MINUTES = 10
MINUTE, DAY = 60_000_000, 86_400_000_000

SLOTS = T.StructType([
    T.StructField("phone", T.StringType()), *(T.StructField(name, T.LongType()) for name in ("slot", "first", "last", "requests")),
])


def start_request_bursts(
    requests: DataFrame, out_root: str, checkpoint: str, gap_minutes: int = GAP_MINUTES, available_now: bool = True, interval: str | None = None
):
    """Follow the order forms of every phone over a stream of requests. Phones with fewer than
    five digits are left out; whether a form is otherwise valid does not matter."""
    forms = J.with_body_fields(requests.where(F.col("route") == ROUTE_ORDER_FORM), ("tel",))
    phone = F.when(J.is_object(), phone_key(J.field_as_sent("tel")))
    calls = forms.select(phone.alias("phone"), micros_between(ts_literal("1970-01-01"), F.col("received_at")).alias("at"))
    slots = calls.where(F.col("phone").isNotNull()).groupBy("phone", F.floor(F.col("at") / (gap_minutes * MINUTE)).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("requests")
    )
    return start_keyed(slots, f"{out_root}/slots", checkpoint, available_now, interval)


def _joined(chains: DataFrame, key: list[str], gap: int) -> DataFrame:
    """Chains of one key that are at most `gap` apart as one."""
    ordered = Window.partitionBy(*key).orderBy("first", "last")
    end = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(end.isNull() | (F.col("first") > end + gap), 1).otherwise(0)
    numbered = chains.withColumn("opens", opens).withColumn("burst", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*key, "burst").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests")
    ).drop("burst")


def request_bursts_now(spark: SparkSession, out_root: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Bursts of two or more requests so far: phone, first_at, last_at, requests.

    Slots are joined within each day first. Only chains that come close to midnight can go on
    in the next day, so a phone with very many requests has few rows to join across days."""
    gap, columns = gap_minutes * MINUTE, ["phone", "first", "last", "requests"]
    slots = read_latest_by_key(spark, f"{out_root}/slots", SLOTS, ["phone", "slot"]).withColumn("day", F.floor(F.col("first") / DAY))
    daily = _joined(slots, ["phone", "day"], gap)
    inside = (F.col("first") - F.col("day") * DAY > gap) & ((F.col("day") + 1) * DAY - F.col("last") > gap)
    across = _joined(daily.where(~inside), ["phone"], gap)
    moment = {name: F.timestamp_add("MICROSECOND", F.col(name), ts_literal("1970-01-01")) for name in ("first", "last")}
    return daily.where(inside).select(*columns).unionByName(across.select(*columns)).where("requests > 1").select(
        "phone", moment["first"].alias("first_at"), moment["last"].alias("last_at"), "requests"
    )
