"""Which orders come from the same customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.components import connected_components
from ordermill.functions.exprs import js_trim

MIN_PHONE_DIGITS = 5


def phone_key(phone: Column) -> Column:
    """Digits of a phone number, with the trunk prefix 8 written as 7; NULL if too short."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    national = (F.length(digits) == 11) & digits.startswith("8")
    digits = F.when(national, F.concat(F.lit("7"), F.substring(digits, 2, 10))).otherwise(digits)
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def email_key(email: Column) -> Column:
    """Trimmed, lower-case address; NULL unless one @ has text on both sides."""
    address = F.lower(js_trim(email))
    return F.when(address.rlike(r"\A[^@]+@[^@]+\z"), address)


def customer_identity_resolution(orders: DataFrame) -> DataFrame:
    """The person behind each order. Orders that share an account, a phone or an e-mail
    are linked, and a person is all orders connected through any chain of links.

    Each order is linked to the first order with the same contact, not to all of them, so
    a contact with very many orders adds one link per order.
    """
    keys = F.array(
        F.struct(F.lit("account").alias("kind"), F.col("customer_id").cast("string").alias("value")),
        F.struct(F.lit("phone").alias("kind"), phone_key(F.col("customer_phone")).alias("value")),
        F.struct(F.lit("email").alias("kind"), email_key(F.col("customer_email")).alias("value")),
    )
    contacts = orders.select("id", F.explode(keys).alias("key")).where("key.value IS NOT NULL")
    first = contacts.groupBy("key").agg(F.min("id").alias("first_id"))
    links = contacts.join(first, "key").select(F.col("id").alias("a"), F.col("first_id").alias("b"))
    people = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("person_id"))
    found = orders.select("id", "customer_id").join(people, "id", "left").select(
        F.col("id").alias("order_id"), F.coalesce("person_id", "id").alias("person_id"), F.col("customer_id").alias("own"),
    )
    persons = found.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("person_orders"),
        # The only account, if there is just one.
        F.when(F.min("own") == F.max("own"), F.min("own")).alias("account"),
    )
    return found.join(persons, "person_id").select(
        "order_id", "person_id", F.coalesce("own", "account").alias("customer_id"), "person_orders"
    )
