"""Mined negatives against a search through all pairs. All vectors are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, centre string, piece string"


def _plain(rows, every):
    usable = [
        (i, label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    vectors = np.array([v + [0] * (8 - len(v)) for _, _, v in usable], dtype=object)
    out = []
    for (anchor, own, _), vector in zip(usable, vectors):
        if anchor % every:
            continue
        ranked = sorted((-int(s), i, label) for s, (i, label, _) in zip(vectors @ vector, usable) if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == own][:5]:
            fitting = [r for r in ranked if r[2] != own and 30 * -score <= 100 * -r[0] <= 90 * -score]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fitting[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("block, step, members", [(1 << 16, 2048, 512), (70, 16, 3)])
def test_equals_search_of_all_pairs(spark, monkeypatch, block, step, members):
    for name, value in (("BLOCK", block), ("STEP", step), ("MEMBERS", members)):
        monkeypatch.setattr(mining, name, value)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 8))
    vectors = (centres[rng.integers(0, 4, 900)] + rng.normal(size=(900, 8)) * 0.6) / 4
    rows = [(i, v.tolist(), int(rng.integers(0, 4)), "x", "y") for i, v in enumerate(vectors)]
    rows += [(i, vectors[0].tolist(), i % 3, "x", "y") for i in range(1000, 1300)]  # one very common vector
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf"), *[0.0] * 7], [None, *[1.0] * 7], [0.5, 0.25], [300.0] * 8]
    rows += [(2000 + 10 * i, v, 1, "x", "y") for i, v in enumerate(odd)]
    rows += [(3000, vectors[1].tolist(), None, "x", "y"), (None, vectors[1].tolist(), 1, "x", "y")]
    got = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == _plain(rows, 10)


def test_without_anchors(spark):
    none = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, [1.0], 1, "x", "y")], SCHEMA)
    for vectors in (none, one):
        assert mining.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect() == []
    assert mining.hard_negatives(one, F.lit(True)).collect() == []
