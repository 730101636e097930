"""Benchmark search against brute force. All texts are made up."""

import hashlib
import random
import re

import pytest

from ordermill.llm.decontamination import find_contamination


def _words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def _expected(text, items, window=10):
    words, hit, found = _words(text), set(), set()
    for item, body in items:
        pattern = _words(body)
        n = min(window, len(pattern))
        for i in range(len(pattern) - n + 1 if pattern else 0):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == pattern[i:i + n]:
                    hit |= set(range(j, j + n))
                    found |= {str(item)} if item is not None else set()
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_matches_brute_force(spark, block_bytes):
    rng = random.Random(5)
    vocabulary = ["Alpha", "beta", "é", "x1", "the", "of", "Ünder"]
    items = [(i, ", ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 9, 10, 11, 30])))) for i in range(3, 20)]
    items = [(i, t) for i, t in items if len(_words(t)) > 2]
    items += [(20, None), (21, "--"), (4, "unique single item"), (None, "without any id"), (22, "solo")]
    texts = [None, "", "?!", "SOLO", "a solo part", "unique single item twice unique single item", "without any id here"]
    for _ in range(60):
        words = rng.choices(vocabulary + ["zeta", "eta"], k=rng.randint(0, 80))
        at = rng.randint(0, len(words))
        words[at:at] = (rng.choice(items)[1] or "").split()[: rng.randint(5, 40)]
        texts.append(" - ".join(words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, match string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in find_contamination(docs, bench, block_bytes=block_bytes).collect()}
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == _expected(t, items), t


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert [r.n_hit for r in find_contamination(docs, bench.where("item_id > 1")).collect()] == [0]
    assert find_contamination(docs.where("doc_id > 1"), bench).count() == 0
