"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Re-hang the neighbours of each node on its smallest neighbour: the larger ones in a
    large-star step, the smaller ones and the node itself in a small-star step. Minima are
    aggregated before the join, so a node with very many links is never gathered."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        both = both.unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    else:
        both = both.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
    hung = both.join(lowest, "u")
    if large:
        moved = hung.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = hung.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            lowest.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for each node of `links` (columns a and b, of one ordered type).

    Links may repeat, point either way or join a node to itself; nodes linked only to
    themselves are left out. Steps alternate until the links no longer change, which takes
    a number of rounds that grows with the logarithm of the largest component.

    Columns: node, component.
    """
    def state(df):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    before = state(links)
    while before[0]:
        links = _star(_star(links, large=True), large=False).checkpoint()
        now = state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
