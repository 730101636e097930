"""Importance resampling against a version that spells out every feature. All texts are made up."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from ordermill.llm import resampling
from ordermill.llm.resampling import joined_crc, resampled

SCHEMA = "doc_id long, text string, score string, place string, w string"


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % 10000 for r in runs]


def _plain(docs, target, percent=5):
    source, aim = (Counter(b for t in texts for b in _features(t)[1]) for texts in ([r[1] for r in docs], target))
    s, t, rows = sum(source.values()), sum(aim.values()), []
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * (s + 10000) / ((source[b] + 1) * (t + 10000))))
    for doc, text, *_ in docs:
        n, buckets = _features(text)
        weight = sum(map(gain, buckets))
        h = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append((doc, n, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    rank = {id(r): i for i, r in enumerate(able[:percent * len(able) // 100], 1)}
    return Counter((r[0], *r[2:], rank.get(id(r))) for r in rows)


def _documents():
    rng = random.Random(3)
    words = [*"the a of Über naïve x1 42 код слово zz".split(), "long" * 40, *(f"w{i}" for i in range(300))]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "  ", ", ", "\n", "-", " \t. "]) for _ in range(n))
    docs = [(i, text(rng.randint(0, 60)), "x", "y", "z") for i in range(600)]
    docs += [(i, docs[0][1], "x", "y", "z") for i in range(700, 760)]  # copies
    docs += [(800, None, "x", "y", "z"), (801, "", "x", "y", "z"), (802, "...", "x", "y", "z"), (None, text(50), "x", "y", "z")]
    docs += [docs[5], (803, text(40_000), "x", "y", "z"), (804, "y" * 50_000, "x", "y", "z")]
    return docs, [text(30) for _ in range(20)] + [None, "", "the of the of " * 30]


@pytest.mark.parametrize("chunk, share", [(1 << 20, 250_000), (100, 5)])
def test_matches_spelled_out_features(spark, monkeypatch, chunk, share):
    monkeypatch.setattr(resampling, "CHUNK", chunk)
    monkeypatch.setattr(resampling.frequent_words, "__defaults__", (share,))
    docs, target = _documents()
    if chunk == 100:
        scanner = resampling.Scanner([b"the", b"of", b"w1"])
        for text in [d[1] for d in docs]:
            buckets = Counter(b for scan in scanner.scan([text.encode() if text else None]) for b in scan.bucket.tolist())
            assert buckets == Counter(_features(text)[1])
    got = resampled(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(0, t, "", "", "") for t in target], SCHEMA))
    assert Counter(map(tuple, got.collect())) == _plain(docs, target)


def test_empty_tables(spark):
    docs, _ = _documents()
    none = spark.createDataFrame([], SCHEMA)
    assert resampled(none, none).collect() == []
    assert Counter(map(tuple, resampled(spark.createDataFrame(docs, SCHEMA), none).collect())) == _plain(docs, [])


def test_joined_crc():
    rng = random.Random(1)
    pairs = [(rng.randbytes(rng.randint(0, 9)), rng.randbytes(rng.choice([0, 1, 7, 300, 70_000]))) for _ in range(200)]
    left, right = (np.array([crc32(p[i]) for p in pairs], np.uint32) for i in (0, 1))
    assert joined_crc(left, right, np.array([len(b) for _, b in pairs])).tolist() == [crc32(a + b) for a, b in pairs]
