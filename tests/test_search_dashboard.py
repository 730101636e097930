"""Search, sort, timeline and dashboard figures on the hand-made shop."""

from ordermill.functions.exprs import like_contains_pattern
from ordermill.operators import dashboard as D
from ordermill.operators import search as S

from tests.shop_fixture import d, shop


def ids(df):
    return [r.id for r in df.collect()]


def test_unknown_status_filters_nothing(spark):
    orders = shop(spark).shop_orders
    assert ids(S.order_search(orders, status="PLANNED")) == [6, 5, 4, 3, 2, 1]
    assert ids(S.order_search(orders, status="NEW")) == [6, 5]


def test_text_search_folds_case_and_keeps_wildcards(spark):
    orders = shop(spark).shop_orders
    assert ids(S.order_search(orders, q="ТОКАР")) == [1]
    assert ids(S.order_search(orders, q="50%")) == [3, 2]
    assert ids(S.order_search(orders, q="50\\%")) == [2]
    assert ids(S.order_search(orders, q="  \t")) == [6, 5, 4, 3, 2, 1]


def test_like_pattern_escapes():
    assert like_contains_pattern("a\\b") == "%ab%"
    assert like_contains_pattern("50\\%") == "%50\\%%"
    assert like_contains_pattern("x\\") == "%x\\\\%"


def test_sort_positions(spark):
    orders = shop(spark).shop_orders
    rows = S.sort_orders(orders, "customer_name", "ASC").collect()
    assert [(r.customer_name, r.pos) for r in rows][:3] == [("Acme", 1), ("Acme", 2), ("Acme", 3)]
    assert [r.id for r in rows] == [1, 3, 6, 5, 2, 4]
    rows = S.sort_orders(orders, "nonsense", "sideways").collect()
    assert [r.id for r in rows] == [6, 5, 4, 3, 2, 1] and [r.pos for r in rows] == [1, 2, 3, 4, 5, 6]


def test_positions_are_global_across_partitions(spark):
    from pyspark.sql import functions as F

    from ordermill.functions.positions import with_position

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.col("id"))
    rows = with_position(df, [F.col("k"), F.col("id")], partitions=7).collect()
    got = sorted((r.k, r.pos) for r in rows)
    assert got == [(k, k + 1) for k in range(5000)]


def test_positions_with_one_shared_sort_key(spark):
    from pyspark.sql import functions as F

    from ordermill.functions.positions import with_position

    df = spark.range(0, 3000).select(F.lit("same").alias("name"), (F.col("id") * 7 % 3000).alias("id"))
    rows = with_position(df, [F.col("name"), F.col("id")], partitions=6).collect()
    assert sorted((r.id, r.pos) for r in rows) == [(i, i + 1) for i in range(3000)]


def test_timeline_counts_sum_to_search_size(spark):
    orders = shop(spark).shop_orders
    rows = [tuple(r) for r in S.orders_timeline(orders).collect()]
    assert rows == [(d("03-01"), 2), (d("03-02"), 1), (d("03-04"), 3)]
    assert sum(r[1] for r in rows) == S.order_search(orders).count()


def test_dashboard_record(spark):
    t = shop(spark)
    row = D.dashboard_stats(t.shop_orders, t.users).first()
    assert row.totalOrders == 6 and row.totalUsers == 2
    assert tuple(row.statusCounts) == (2, 1, 1, 1)
    assert row.avgCompletionHours == 36.0
    assert [tuple(r) for r in D.status_distribution(t.shop_orders).collect()] == [
        ("NEW", 2), ("IN_PROGRESS", 1), ("DONE", 1), ("CANCELED", 1)]


def test_empty_tables_give_zeros(spark):
    t = shop(spark, shop_orders=[], users=[])
    assert tuple(D.order_status_counts(t.shop_orders).first()) == (0, 0, 0, 0, 0)
    assert D.user_count(t.users).first().total_users == 0
    assert D.avg_completion_hours(t.shop_orders).first()[0] is None
    assert [r.orders_count for r in D.status_distribution(t.shop_orders).collect()] == [0, 0, 0, 0]
    row = D.dashboard_stats(t.shop_orders, t.users).first()
    assert (row.totalOrders, tuple(row.statusCounts), row.totalUsers, row.avgCompletionHours) == (0, (0, 0, 0, 0), 0, None)


def test_list_and_lookup_users(spark):
    t = shop(spark)
    assert [r.id for r in D.list_users(t.users).collect()] == [2, 1]
    names = spark.createDataFrame([("boss",), ("boss",), ("Boss",), ("nobody",)], "username string")
    assert [tuple(r) for r in D.lookup_users(t.users, names).collect()] == [(1, "boss", "ADMIN")]
