"""Hard negatives for training embedding models, by exact search with shared candidate lists.

Anchors that point in similar directions form a cluster. For a cluster the candidates are
sorted once by an upper bound on their inner product with any of its members, from the
angles to the cluster's centre. Every member walks down that list and stops at the first
candidate whose bound can no longer change the member's result: what it has is certified.

Candidates are stored in blocks in the shared folder. A task takes one cluster and goes
through the blocks, carrying over what its members have found, so that it holds one block at
a time and nothing but results is shuffled, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ordermill.llm.arrays import array_folder, load, save
from ordermill.llm.texts import drawn

SCALE = 256        # components are rounded down to whole steps of one in so many
CLUSTERED = 64     # anchors per cluster, on average
CENTRES = 1024     # clusters per label, at most
SAMPLE = 4096      # anchors that the cluster directions are learnt from, at most about
MEMBERS = 512      # anchors searched for together, about
BLOCK = 1 << 16    # candidates held at once
STEP = 2048        # candidates that the members walk past at once
SLACK = 1e-6       # of a cosine, for rounding


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def directions(vectors: np.ndarray, count: int, turns: int = 10) -> np.ndarray:
    """Unit vectors in the middle of `count` clusters, by k-means on angles."""
    points = _unit(vectors)
    centres = points[np.linspace(0, len(points) - 1, count).astype(int)]
    for _ in range(turns):
        sums = np.zeros_like(centres)
        np.add.at(sums, np.argmax(points @ centres.T, axis=1), points)
        centres = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, _unit(sums), centres)
    return centres


@dataclass
class Search:
    """The best candidates so far of some queries, in order of score and then id. Scores
    outside `low` to `high` don't count. Several queries may share an anchor."""

    vectors: np.ndarray  # of the anchors
    names: np.ndarray    # ids of the anchors, which never find themselves
    anchor: np.ndarray   # of each query
    low: np.ndarray
    high: np.ndarray
    keep: int

    def __post_init__(self) -> None:
        self.score = np.full((len(self.anchor), self.keep), -np.inf)
        self.found = np.full((len(self.anchor), self.keep), np.iinfo(np.int64).max)
        length, points = np.linalg.norm(self.vectors, axis=1), _unit(self.vectors)
        self.length = length[self.anchor]
        self.centre = _unit(points.sum(axis=0))
        self.width = np.arccos(np.clip(points[length > 0] @ self.centre, -1, 1)).max(initial=0)

    def walk(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Go through a block of candidates as far as any can still matter."""
        length = np.linalg.norm(vectors, axis=1)
        angle = np.arccos(np.clip(vectors @ self.centre / np.where(length > 0, length, 1), -1, 1))
        bound = length * (np.cos(np.maximum(angle - self.width, 0)) + SLACK)
        order = np.lexsort((ids, -bound))
        for at in range(0, len(ids), STEP):
            # The next candidate's bound is the highest that is left.
            live = np.flatnonzero(self.length * bound[order[at]] >= np.maximum(self.low, self.score[:, -1]))
            if not len(live):
                return
            part = order[at:at + STEP]
            self._compare(live, ids[part], vectors[part])

    def _compare(self, live: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        own, back = np.unique(self.anchor[live], return_inverse=True)
        scores = (self.vectors[own] @ vectors.T)[back]
        last, last_id = self.score[live, -1:], self.found[live, -1:]
        better = (scores > last) | ((scores == last) & (ids < last_id))
        better &= (scores >= self.low[live, None]) & (scores <= self.high[live, None]) & (ids != self.names[self.anchor[live], None])
        if len(ids) > self.keep:  # no more of them than can stay, but for ties
            better &= scores >= np.partition(np.where(better, scores, -np.inf), -self.keep, axis=1)[:, -self.keep, None]
        row, column = np.nonzero(better)
        rows = np.r_[np.repeat(np.arange(len(live)), self.keep), row]
        score = np.r_[self.score[live].ravel(), scores[row, column]]
        found = np.r_[self.found[live].ravel(), ids[column]]
        order = np.lexsort((found, -score, rows))
        rows = rows[order]
        order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < self.keep]
        self.score[live], self.found[live] = score[order].reshape(-1, self.keep), found[order].reshape(-1, self.keep)


def _store(candidates: DataFrame, folder: str) -> list[tuple[int, int]]:
    """Save the candidates in blocks; returns the partition and number of each block."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partition, held, size, blocks = TaskContext.get().partitionId(), [], 0, 0
        for batch in chain(batches, [None]):
            if batch is not None and len(batch):
                held.append(batch)
                size += len(batch)
            if size >= BLOCK or batch is None and size:
                rows = pd.concat(held)
                for name in ("vec_id", "label"):
                    save(folder, f"{name}-{partition}", blocks, rows[name].to_numpy())
                save(folder, f"vector-{partition}", blocks, np.stack(rows["vector"]))
                yield pd.DataFrame({"partition": [partition], "block": [blocks]})
                held, size, blocks = [], 0, blocks + 1

    return [tuple(r) for r in candidates.mapInPandas(write, "partition long, block long").collect()]


def _prepared(vectors: DataFrame, vector: str, scale: int) -> DataFrame:
    """Usable rows, with components as whole numbers and all vectors of one length."""
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    padding = F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector"))
    return rows.withColumn("vector", F.concat("vector", padding))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, vector: str = "embedding", positives: int = 5, negatives: int = 10,
    percent: tuple[int, int] = (30, 90), scale: int = SCALE,
) -> DataFrame:
    """For each anchor its `positives` nearest vectors of the same label, and for each of
    those the `negatives` nearest of other labels among those whose score is within
    `percent` of the positive's: close enough to be hard, too far to be missed positives.

    `is_anchor` is an expression of vec_id. A score is the inner product of the vectors with
    components rounded down to 1 / `scale`, in whole numbers, exact below 2^53; ties go to
    the smaller vec_id. Rows without id, label or vector, or with a missing or infinite
    component, take no part. Missing components at the end of shorter vectors count as zero.
    Repeated candidates count each, but none with the anchor's own id. Without anchors the
    result is empty. Other columns are not read.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    spark = vectors.sparkSession
    rows = _prepared(vectors, vector, scale)
    anchors = rows.where(is_anchor).checkpoint()
    folder = array_folder(spark, "vectors")
    blocks = _store(rows, folder)

    def search(members: pd.DataFrame) -> pd.DataFrame:
        ids, own = members["vec_id"].to_numpy(), np.stack(members["vector"])

        def found(anchor: np.ndarray, low: np.ndarray, high: np.ndarray, keep: int, same_label: bool) -> tuple:
            """Query, id and score of what is found, the best first."""
            queries = Search(own, ids, anchor, low, high, keep)
            for partition, block in blocks:
                rows = np.flatnonzero((load(folder, f"label-{partition}", block) == members["label"].iloc[0]) == same_label)
                if len(rows):
                    queries.walk(load(folder, f"vec_id-{partition}", block)[rows], load(folder, f"vector-{partition}", block)[rows])
            query, rank = np.nonzero(queries.score > -np.inf)
            return query, rank + 1, queries.found[query, rank], queries.score[query, rank]

        everywhere = np.full(len(ids), np.inf)
        anchor, _, positive, score = found(np.arange(len(ids)), -everywhere, everywhere, positives, True)
        # Scores are whole numbers, so the limits are rounded to whole numbers inwards.
        low, high = -(-percent[0] * score // 100), percent[1] * score // 100
        query, rank, negative, negative_score = found(anchor, low, high, negatives, False)
        return pd.DataFrame({
            "anchor_id": ids[anchor[query]], "positive_id": positive[query], "rank": rank, "negative_id": negative,
            "positive_score": score[query].astype(np.int64), "negative_score": negative_score.astype(np.int64),
        })

    return _clustered(anchors).applyInPandas(
        search, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )


def _clustered(anchors: DataFrame) -> GroupedData:
    """Anchors in groups of one label and similar direction; large groups are split."""
    count = anchors.count()
    some = anchors.where(drawn(F.xxhash64("vec_id"), count, SAMPLE)).select("vector").toPandas()["vector"]
    centres = directions(np.stack(some), min(-(-count // CLUSTERED), CENTRES, len(some))) if len(some) else np.zeros((1, 1))

    @F.pandas_udf("int")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            yield pd.Series(np.argmax(np.stack(vectors) @ centres.T, axis=1) if len(vectors) else [], dtype="int32")

    placed = anchors.withColumn("centre", nearest("vector")).checkpoint()
    sizes = placed.groupBy("label", "centre").agg(F.ceil(F.count(F.lit(1)) / MEMBERS).alias("pieces"))
    pieces = placed.join(sizes, ["label", "centre"]).withColumn("piece", F.pmod(F.xxhash64("vec_id"), "pieces"))
    tasks = min(max(sizes.agg(F.sum("pieces")).first()[0] or 1, 1), 10_000)
    return pieces.repartition(tasks, "label", "centre", "piece").groupBy("label", "centre", "piece")
