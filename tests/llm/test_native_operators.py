"""Exact duplicates, sharding and mixing against plain Python versions. All texts are made up."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from ordermill.llm.exact_dedup import exact_duplicates
from ordermill.llm.mixing import mix_sources
from ordermill.llm.sharding import assign_shards

SCHEMA = "doc_id long, text string, source string, row string, size string, shard string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", "y", "z") for i, t, s in rows], SCHEMA)


def _sample():
    rows = [(i, f"Text {i % 7} É", "a") for i in range(40)]
    rows += [(100 + i, "SAME words here", "b") for i in range(60)]
    rows += [(200, None, None), (201, "", "b"), (None, "only null id", "c"), (203, "é", "c"), (204, "É", None)]
    rows += [(205, "w " * 30000, "a"), (100, "SAME words here", "b"), (206, "same WORDS here", "b")]
    return rows


def _fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("counters", [16, 4096])
def test_exact_duplicates(spark, counters):
    rows = _sample()
    got = exact_duplicates(_docs(spark, rows), counters=counters).collect()
    assert len(got) == len(rows)
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[_fold(t)].append(i)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    kept = Counter()
    for r in got:
        ids = by_hash[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        assert not r.kept or r.doc_id == r.keep_id
        kept[r.text_sha256] += r.kept
    assert set(kept.values()) == {1} and len(kept) == len(groups)


def test_shards(spark):
    rows = _sample() + [(i, "filler", "a") for i in range(1000, 3000)]
    got = assign_shards(_docs(spark, rows), 8).collect()
    expected = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == expected
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) == set(range(8)) and max(map(len, slots.values())) < 1.5 * len(rows) / 8
    moved = sum(r.grown_shard == 8 for r in got)
    assert 0.5 * len(rows) / 9 < moved < 1.5 * len(rows) / 9
    again = {r.doc_id: r.shard for r in assign_shards(_docs(spark, rows[::-1]), 8).collect()}
    assert all(again[r.doc_id] == r.shard for r in got)


def _targets(sizes, cap=3):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, full, target = sum(sizes.values()), set(), {}
    while True:  # reshare what exceeds the limits until nothing does
        free = sum(weight[s] for s in names if s not in full)
        left = total - sum(cap * sizes[s] for s in full)
        target = {s: cap * sizes[s] if s in full else left * weight[s] / free for s in names}
        over = {s for s in names if s not in full and target[s] > cap * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix(spark):
    rows = [(i, "word " * (i * 37 % 400 + 1), ["big", "small", "tiny", "z"][min(3, i % 11 % 5)]) for i in range(1500)]
    rows += [(2000 + i, "just five words of text", "big") for i in range(500)]
    rows += [(3000, None, "empty"), (3001, "lost and found", None), (3001, "lost and found", None), (None, "", "z")]
    got = mix_sources(_docs(spark, rows)).collect()
    sizes = defaultdict(int)
    for _, t, s in rows:
        sizes[s] += len((t or "").split())
    targets, taken = _targets(sizes), defaultdict(int)
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((i, len((t or "").split())) for i, t, _ in rows)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6 * max(1, r.target)
        assert 0 <= r.taken <= 3 * r["size"] and r.taken == r.copies * r["size"]
        taken[r.source] += r.taken
    for s, t in targets.items():
        assert abs(taken[s] - t) <= max(0.01 * t, 3), (s, taken[s], t)
    again = {(r.doc_id, r.taken) for r in mix_sources(_docs(spark, rows[::-1])).collect()}
    assert again == {(r.doc_id, r.taken) for r in got}


def test_empty_tables(spark):
    empty = _docs(spark, [(1, "a", "b")]).where("doc_id > 1")
    assert exact_duplicates(empty).count() == assign_shards(empty, 4).count() == mix_sources(empty).count() == 0
