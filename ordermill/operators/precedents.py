"""What finished orders teach about new ones: standard routes, similar orders, delivery dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.exprs import hours_between, ts_literal

FEW_PRODUCTS = 10  # up to 1,023 sets of names an order


def product_standard_routes(t) -> DataFrame:
    """The route most finished lines of a product took, with mean planned minutes per step.

    A line counts if it has steps and all are DONE. Lines are first counted per route, so
    a product with very many lines is combined before it meets its other routes. On a tie
    the route of the newest line wins.
    """
    operations = t.operations.select(F.col("id").alias("operation_id"), "default_minutes")
    minutes = F.coalesce("planned_minutes", "default_minutes", F.lit(0))
    finished = (
        t.route_steps.join(operations, "operation_id", "left")
        .groupBy(F.col("order_item_id").alias("id"))
        .agg(
            F.array_sort(F.collect_list(F.struct("step_no", F.col("id").alias("step"), "operation_id", minutes.alias("minutes")))).alias("steps"),
            F.every(F.col("status").eqNullSafe("DONE")).alias("done"),
        )
        .where("done")
    )
    products = t.catalog.select(F.col("id").alias("product_id"), F.col("name").alias("product"))
    lines = t.order_items.select("id", "product_id").join(products, "product_id").join(finished, "id").select(
        "id", "product", F.col("steps.operation_id").alias("route"), F.col("steps.minutes").alias("minutes")
    )
    routes = lines.groupBy("product", "route").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("newest"))
    standard = routes.groupBy(F.col("product").alias("name")).agg(
        F.max(F.struct("n", "newest", "route")).alias("best"), F.sum("n").alias("product_lines")
    )
    same = F.col("product").eqNullSafe(F.col("name")) & F.col("route").eqNullSafe(F.col("best.route"))
    return (
        lines.join(standard, same)
        .select("product", "product_lines", F.col("best.n").alias("route_lines"), "route", F.posexplode("minutes").alias("at", "minutes"))
        .groupBy("product", "product_lines", "route_lines", "route", "at")
        .agg((F.sum(F.col("minutes").cast("long")) / F.count(F.lit(1))).alias("avg_minutes"))
        .select(
            "product", (F.col("at") + 1).alias("position"), F.get("route", F.col("at")).alias("operation_id"),
            "avg_minutes", "route_lines", "product_lines",
        )
    )


def _contents(t) -> DataFrame:
    """Per NEW or DONE order the distinct product names on it, sorted."""
    orders = t.shop_orders.where(F.col("status").isin("NEW", "DONE")).select(F.col("id").alias("order_id"), "status")
    products = t.catalog.where("name IS NOT NULL").select(F.col("id").alias("product_id"), "name")
    named = t.order_items.join(products, "product_id").join(orders, "order_id")
    return named.groupBy("order_id", "status").agg(F.array_sort(F.collect_set("name")).alias("names"))


def _subsets(names: Column) -> Column:
    """All subsets of a few names but the empty one."""
    start = F.array(F.slice(names, 1, 0))
    every = F.aggregate(names, start, lambda sets, name: F.concat(sets, F.transform(sets, lambda s: F.concat(s, F.array(name)))))
    return F.filter(every, lambda s: F.size(s) > 0)


def _similarity(common: Column) -> Column:
    return common / (F.size("names") + F.col("other_size") - common)


def similar_finished_orders(t, limit: int = 5, few: int = FEW_PRODUCTS) -> DataFrame:
    """For each NEW order the `limit` DONE orders whose products overlap most, by the share
    of common names among all names of the two; the newest of equally similar ones first.

    Of the finished orders with as many products that hold the same common names, only the
    newest `limit` can be among the best. So every set of names keeps that many per order
    size, and a new order looks up each of its own sets: its candidates do not grow with the
    number of finished orders, however popular a product is. Orders with more than `few`
    products have too many sets and are compared by single names instead.
    """
    contents = _contents(t).checkpoint()
    new = contents.where("status = 'NEW'").select("order_id", "names")
    wanted = new.select("names").distinct()
    finished = contents.where("status = 'DONE'").select(F.col("order_id").alias("similar_order_id"), F.col("names").alias("other"))
    finished = finished.withColumn("other_size", F.size("other"))

    newest = Window.partitionBy("common", "other_size").orderBy(F.desc("similar_order_id"))
    sets = finished.where(F.col("other_size") <= few).select("similar_order_id", "other_size", F.explode(_subsets(F.col("other"))).alias("common"))
    sets = sets.withColumn("place", F.row_number().over(newest)).where(F.col("place") <= limit)
    small = F.size("names") <= few
    by_set = wanted.where(small).withColumn("common", F.explode(_subsets(F.col("names")))).join(sets, "common")
    # An order found by some of the common names only gets less than its due, never more.
    by_set = by_set.groupBy("names", "similar_order_id").agg(F.max(_similarity(F.size("common"))).alias("similarity"))

    def by_name(left, right):
        pairs = left.withColumn("name", F.explode("names")).join(right.withColumn("name", F.explode("other")), "name")
        common = pairs.groupBy("names", "similar_order_id", "other_size").agg(F.count(F.lit(1)).alias("common"))
        return common.select("names", "similar_order_id", _similarity(F.col("common")).alias("similarity"))

    found = by_set.unionByName(by_name(wanted.where(~small), finished)).unionByName(
        by_name(wanted.where(small), finished.where(F.col("other_size") > few))
    )
    best = Window.partitionBy("names").orderBy(F.desc("similarity"), F.desc("similar_order_id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    return new.join(ranked, "names").select("order_id", "rank", "similar_order_id", "similarity")


def delivery_date_quotes(t, split, kept: float = 0.9, prior_weight: float = 200) -> DataFrame:
    """A delivery date for every order created from `split` on that a share `kept` of
    orders should meet, learned from orders completed before.

    The quote is the lead time that share of earlier orders stayed within: a weighted mean
    of the figure for orders with about as many production steps (weight n / (n +
    `prior_weight`), n being their number) and the figure for all orders.
    """
    split = ts_literal(split)
    done = t.order_status_history.where((F.col("status") == "DONE") & (F.col("changed_at") < split))
    done = done.groupBy(F.col("order_id").alias("id")).agg(F.min("changed_at").alias("done_at"))
    per_line = t.route_steps.groupBy(F.col("order_item_id").alias("line")).agg(F.count(F.lit(1)).alias("steps"))
    lines = t.order_items.select(F.col("id").alias("line"), F.col("order_id").alias("id"))
    sizes = lines.join(per_line, "line").groupBy("id").agg(F.floor(F.log2(F.sum("steps"))).alias("size"))
    orders = t.shop_orders.select("id", "created_at").join(sizes, "id", "left").withColumn("size", F.coalesce("size", F.lit(-1)))

    known = orders.join(done, "id").select("size", hours_between(F.col("created_at"), F.col("done_at")).alias("hours"))
    within = F.percentile_approx("hours", kept, 10_000)
    by_size = known.groupBy("size").agg(F.count("hours").alias("n"), within.alias("own"))  # one row per doubling of steps
    weight = F.coalesce(F.col("n") / (F.col("n") + F.lit(float(prior_weight))), F.lit(0.0))
    hours = weight * F.coalesce("own", "overall") + (1 - weight) * F.col("overall")
    promised = F.col("created_at") + F.make_dt_interval(secs=(F.col("quoted_hours") * 3600).cast("decimal(18,6)"))
    return (
        orders.where(F.col("created_at") >= split)
        .join(F.broadcast(by_size), "size", "left")
        .crossJoin(F.broadcast(known.agg(within.alias("overall"))))  # a single row
        .withColumn("quoted_hours", hours)
        .select(F.col("id").alias("order_id"), "created_at", "quoted_hours", promised.cast("date").alias("promised_on"))
    )
