"""Arrays in the shared folder."""

import os
import resource
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm.arrays import Counts, Keys, array_folder, by_shard, load, save, save_counts, save_keys, shard_count


@pytest.mark.parametrize("count", [0, 1, 7, 9, 5000])
def test_keys_are_found(scratch, count):
    rng = np.random.default_rng(count)
    keys = np.unique(rng.integers(0, 1 << 64, count, dtype=np.uint64))
    if count > 1:
        keys[[0, -1]] = 0, (1 << 64) - 1
    save_keys(scratch, "k", 0, keys)
    others = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
    at, found = Keys(scratch, "k", 0).find(np.concatenate([others, keys]))
    assert not found[:3000].any() and found[3000:].all()
    assert (at[3000:] == np.arange(len(keys))).all()


def test_more_shards_than_files_may_be_open(scratch):
    for i in range(200):
        save(scratch, "n", i, np.array([i, 2 * i]))
    read = f"from ordermill.llm.arrays import load; print(sum(int(load({scratch!r}, 'n', i)[1]) for i in range(200)))"
    found = subprocess.run(
        [sys.executable, "-c", read], capture_output=True, text=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)},
        preexec_fn=lambda: resource.setrlimit(resource.RLIMIT_NOFILE, (100, 100)),
    )
    assert found.stdout.strip() == str(200 * 199), found.stderr


def test_rows_of_counts_take_a_byte_each(scratch):
    rng = np.random.default_rng(5)
    rows = rng.geometric(0.8, (200_000, 1)) + np.arange(5)
    rows[[0, 7, -1]] = [[2**40, 1, 0, 0, 0], [0, 0, 0, 0, 2**62], [255, 256, 0, 254, 1]]
    save_counts(scratch, "rows", 0, rows)
    places = rng.permutation(len(rows))
    assert (Counts(scratch, "rows", 0)[places] == rows[places]).all()
    assert os.path.getsize(f"{scratch}/rows-0.npy") < 1.1 * len(rows)


def test_missing_file_is_an_error(spark, scratch):
    save(scratch, "values", 0, np.arange(3))
    assert load(scratch, "values", 0).tolist() == [0, 1, 2]
    with pytest.raises(FileNotFoundError):
        load(scratch, "values", 1)


def test_every_shard_has_a_file(spark):
    folder = array_folder(spark, "test")

    def store(shard, rows):
        save(folder, "n", shard, rows["n"].to_numpy())
        return rows

    by_shard(spark.range(4).select((F.col("id") * 2).alias("shard"), F.col("id").alias("n")), 8, store, "shard long, n long")
    assert [load(folder, "n", i).tolist() for i in range(8)] == [[0], [], [1], [], [2], [], [3], []]
    os.remove(f"{folder}/n-3.npy")  # written above; not opened by any worker yet
    seen = spark.range(1).mapInPandas(lambda batches: (b.assign(id=len(load(folder, "n", 3))) for b in batches), "id long")
    with pytest.raises(Exception, match="FileNotFoundError"):
        seen.collect()


def test_shards_follow_the_text_and_not_the_session(spark):
    few, many = (spark.range(n).select(F.repeat(F.lit("x"), 1000).cast("binary").alias("text")) for n in (10, 1000))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert (shard_count(few, 50_000), shard_count(many, 50_000), shard_count(few.limit(0), 50_000)) == (1, 21, 1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
