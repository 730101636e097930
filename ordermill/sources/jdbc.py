"""The relational database connector: parallel range reads and checked appends.

Reads split a table on its integer id into ranges read by separate tasks (bounds
come from one MIN/MAX query), then cast to the declared schema. Appends refuse to
overwrite: ids that already exist in the target make the job fail before writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.sources import fs
from ordermill.sources.schemas import SCHEMAS, SHOP_TABLES

CONNECTIONS = 16  # simultaneous reads a database is asked to serve


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               connections: int = CONNECTIONS) -> DataFrame:
    """Read `table` over JDBC in parallel ranges of its first declared column, an integer
    id, typed with its declared schema. Rows without that id are read with the first range."""
    props = dict(properties or {})
    declared = SCHEMAS[table]
    key = declared.fields[0].name
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props
    ).first()
    if bounds is None or bounds[0] is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        lo, hi = int(bounds[0]), int(bounds[1])
        df = spark.read.jdbc(
            url, table, column=key, lowerBound=lo, upperBound=hi + 1,
            numPartitions=max(1, min(connections, hi - lo + 1)), properties=props,
        )
    cols = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(cols[f.name.lower()]).cast(f.dataType).alias(f.name) for f in declared.fields])


def snapshot_import(spark: SparkSession, url: str, out_root: str, properties: dict | None = None,
                    tables=SHOP_TABLES) -> DataFrame:
    """Copy the shop's tables into one new Parquet folder each under `out_root` (a new,
    dated snapshot folder; an existing snapshot is never overwritten) and return
    (table, rows) counted from the written files."""
    counts = None
    for name in tables:
        path = f"{out_root.rstrip('/')}/{name}"
        if not fs.write_once(read_table(spark, url, name, properties), path):
            raise FileExistsError(f"snapshot folder {path} already exists")
        c = spark.read.schema(SCHEMAS[name]).parquet(path).agg(
            F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows")
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


def append_rows(rows: DataFrame, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Append rows to a database table and return them as read back.

    Fails before writing when any new id already exists in the target; existing rows
    are untouched (the insert is an append, never an overwrite).
    """
    spark = rows.sparkSession
    props = dict(properties or {})
    existing = read_table(spark, url, table, props).select("id")
    clash = rows.select("id").join(existing, "id", "left_semi").limit(1).collect()
    if clash:
        raise ValueError(f"id {clash[0]['id']} already exists in {table}")
    rows.select(*[f.name for f in SCHEMAS[table].fields]).write.jdbc(url, table, mode="append", properties=props)
    return read_table(spark, url, table, props).join(rows.select("id"), "id", "left_semi")


def append_orders(new_orders: DataFrame, url: str, table: str = "shop_orders",
                  properties: dict | None = None) -> DataFrame:
    """Append newly accepted orders (e.g. from order intake) to the orders table."""
    return append_rows(new_orders, url, table, properties)


class JdbcTable:
    """One table of the operational database: typed parallel reads and checked appends."""

    def __init__(self, spark: SparkSession, url: str, name: str, properties: dict | None = None):
        self.spark, self.url, self.name, self.properties = spark, url, name, dict(properties or {})

    def read(self, connections: int = CONNECTIONS) -> DataFrame:
        return read_table(self.spark, self.url, self.name, self.properties, connections)

    def append(self, rows: DataFrame) -> DataFrame:
        return append_rows(rows, self.url, self.name, self.properties)


def jdbc_table(spark: SparkSession, url: str, name: str, properties: dict | None = None) -> JdbcTable:
    """A handle on one database table with `.read()` and `.append(rows)`."""
    return JdbcTable(spark, url, name, properties)
