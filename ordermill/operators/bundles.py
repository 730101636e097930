"""Products that customers order together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_ORDERS = 3
ONE_IN = 5_000


def product_bundles(t, min_orders: int = MIN_ORDERS, one_in: int = ONE_IN) -> DataFrame:
    """Sets of two or more product names that at least `min_orders` orders, and one in
    `one_in` of all orders with products, hold together.

    Columns: products (sorted), orders, lift: how many times more orders hold the set than
    if products were chosen independently. Sets are mined by parallel FP-growth, which
    splits the work by product and never lists the pairs of an order.
    """
    names = t.catalog.where("name IS NOT NULL").select(F.col("id").alias("product_id"), "name")
    named = t.order_items.where("order_id IS NOT NULL").join(names, "product_id")
    contents = named.groupBy("order_id").agg(F.collect_set("name").alias("items")).select("items").checkpoint()
    total = contents.count()
    least = max(min_orders, -(-total // one_in))
    if total < least:
        return t.order_items.sparkSession.createDataFrame([], "products array<string>, orders long, lift double")
    # Half an order below the limit, so that rounding cannot move it.
    sets = FPGrowth(minSupport=(least - 0.5) / total).fit(contents).freqItemsets
    sets = sets.select(F.array_sort("items").alias("products"), F.col("freq").alias("orders")).checkpoint()
    single = sets.where(F.size("products") == 1).select(F.col("products")[0].alias("name"), (F.col("orders") / total).alias("share"))
    members = sets.where(F.size("products") > 1).withColumn("name", F.explode("products")).join(single, "name")
    shares = F.array_sort(F.collect_list("share"))  # in a fixed order, so that reruns agree to the last digit
    chance = F.aggregate(shares, F.lit(float(total)), lambda product, share: product * share)
    return members.groupBy("products", "orders").agg((F.col("orders") / chance).alias("lift"))
