"""SimHash groups against brute force. All texts are made up."""

import random
import re

import pytest
import xxhash

from ordermill.llm import simhash
from ordermill.llm.simhash import fingerprint, near_duplicates


def _fingerprint(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, radius):
    label = list(range(len(prints)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                label[max(root(i), root(j))] = min(root(i), root(j))
    return [root(i) for i in range(len(prints))]


def _texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "Über", "a b"]
    texts = [None, "", " \t\n", "one", "One two", "one two three", "x" * 100000]
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.randint(1, 400))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):  # near copies, each edited a little more
            words[rng.randrange(len(words))] = "edited"
            texts.append("\n".join(words).upper() if rng.random() < 0.2 else " ".join(words))
    return texts + texts[20:25]


@pytest.mark.parametrize("radius, slice", [(2, 1 << 15), (6, 1 << 15), (2, 3), (6, 3)])
def test_groups(spark, monkeypatch, radius, slice):
    monkeypatch.setattr(simhash, "SLICE", slice)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, fp long")
    got = {r.doc_id: r for r in near_duplicates(docs, radius=radius).collect()}
    prints = [_fingerprint(t, 3) for t in texts]
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == _components(prints, radius)
    assert len(set(_components(prints, radius))) < len(set(prints))


def test_long_text_and_empty_table(spark):
    text = " ".join(f"w{i % 977}" for i in range(30000))
    assert fingerprint(text.encode(), 3) == _fingerprint(text, 3)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    ids = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (None, "c d")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(ids).collect()) == [(0, 0), (0, 4), (4, 4), (4, 4)]


def test_no_task_gets_a_whole_full_tile(spark, monkeypatch):
    """Many fingerprints with equal bit counts share one tile."""
    rng, sizes = random.Random(8), []
    monkeypatch.setattr(simhash, "SLICE", 100)
    monkeypatch.setattr(simhash, "_compare_tile", lambda tile, radius: tile.assign(a=len(tile), b=0)[["a", "b"]].head(1))
    prints = {sum(1 << (i * 21 + b) for i in range(3) for b in rng.sample(range(21), 10)) for _ in range(3000)}
    tiles = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 2, blocks=3).collect()
    assert len(tiles) > 400 and max(t.a for t in tiles) < 300
