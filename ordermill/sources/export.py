"""JSON export of order lists, one object per line with every field present."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.sources import fs
from ordermill.sources.schemas import LIST_COLUMNS

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def export_json(df: DataFrame, path: str) -> None:
    """Write each row as one JSON object per line; NULL fields are written as null."""
    fs.write_once(df, path, fmt="json", options=JSON_OPTIONS)


def orders_json_export(orders: DataFrame, path: str) -> DataFrame:
    """Export orders (or a search result) with the order-list fields, and read the
    lines back as (id, json)."""
    export_json(orders.select(*LIST_COLUMNS), path)
    lines = orders.sparkSession.read.text(path)
    return lines.select(
        F.get_json_object("value", "$.id").cast("long").alias("id"), F.col("value").alias("json")
    )
