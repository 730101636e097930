"""The language model against a plain Python version. All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ordermill.llm import ngram_model
from ordermill.llm.arrays import Counts, save_counts
from ordermill.llm.ngram_model import _discounts, _key, _order, chunks, language_model


def _tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def _scores(rows):
    train = [_tokens(t) for i, t in rows if i % 5]
    words = Counter(w for t in train for w in t)
    triples = Counter(x for t in train for x in zip(["\n"] + t, t, t[1:]))
    pairs = Counter((b, c) for _, b, c in triples) + Counter(("\n", t[0]) for t in train)
    before, after = Counter(b for _, b in pairs), {}
    for (*context, _), n in [*pairs.items(), *triples.items()]:
        after.setdefault(tuple(context), []).append(n)

    def discount(counts):
        d = _discounts(*[sum(c == k for c in counts) for k in (1, 2, 3, 4)])
        return lambda c: d[min(c, 3) - 1] if c else 0

    dt, dp, dw = (discount(x.values()) for x in (triples, pairs, before))
    reserve = sum(map(dw, before.values())) / len(pairs)
    out = {}
    for i, text in rows:
        tokens, score = _tokens(text), 0
        for at, c in enumerate(tokens):
            run = (["\n"] + tokens)[max(at - 1, 0):at + 2]
            p = (before[c] - dw(before[c])) / len(pairs) + reserve / (len(words) + 1)
            for seen, d, part in ((pairs, dp, tuple(run[-2:])), (triples, dt, tuple(run))):
                if len(part) == (2 if seen is pairs else 3) and part[:-1] in after:
                    n, often = sum(after[part[:-1]]), seen[part]
                    p = (often - d(often)) / n + sum(map(d, after[part[:-1]])) / n * p
            score += math.log10(p)
        base = sum(math.log10((words[w] + 1) / (words.total() + len(words) + 1)) for w in tokens)
        out[i] = len(tokens), sum(w in words for w in tokens), words.total(), base, score
    return out


def test_matches_plain_version(spark):
    rng = random.Random(2)
    vocabulary = [f"w{int(rng.expovariate(0.03))}" for _ in range(300)] + ["É", "The"]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(200)]
    rows += [(200, "never seen words"), (201, None), (202, "\t \n"), (203, "the " * 20000), (205, None)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, score int")
    got = language_model(docs, F.col("doc_id") % 5 == 0).collect()
    expected = _scores(rows)
    assert len(got) == len(rows)
    for r in got:
        n, known, total, base, score = expected[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isclose(r.score, score, rel_tol=1e-9)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(0, "some words")], "doc_id long, text string")
    assert language_model(docs.where("doc_id > 0"), F.lit(False)).count() == 0
    untrained = language_model(docs, F.lit(True)).first()
    assert untrained.train_tokens == untrained.n_known == 0 and untrained.score == untrained.base_score == 0


def test_counts_beyond_32_bits(scratch):
    values = np.array([0, 1, 254, 255, 256, 2**32 - 1, 2**32, 2**32 + 5, 3, 2**62])
    save_counts(scratch, "n", 0, values)
    places = np.array([9, 0, 7, 7, 3, 8, 6, 5, 4, 2, 1])
    assert Counts(scratch, "n", 0)[places].tolist() == values[places].tolist()


def test_more_than_32_bits_of_words():
    first, second = np.array([1, 0, 2**32, 0]), np.array([0, 2**32, 1, 2**32 + 1])
    assert len(set(_key(first, second).tolist())) == 4


def test_tokens_of_odd_texts():
    long = "x" * 63
    texts = [
        "A b\x0bA\x0c\rc\x1cd", None, "", " \t\n", f"{long} {long}x {long}xx {long}xy {long}XX",
        "a\0 a \0a É é 12345678 123456789 12345678\0", "b",
    ]
    (hashes, codes, sizes), = chunks([t and t.encode() for t in texts])
    expected = [w for t in texts for w in _tokens(t)]
    assert sizes.tolist() == [len(_tokens(t)) for t in texts]
    assert len(set(hashes.tolist())) == len(hashes) == len(set(expected))
    assert len(set(zip(codes.tolist(), expected))) == len(hashes)


def test_common_words_are_hashed_together(monkeypatch):
    alone = []
    monkeypatch.setattr(ngram_model.xxhash, "xxh64_intdigest", lambda word: alone.append(word) or len(alone))
    list(chunks([b"some words and one of seventy bytes " + b"y" * 70] * 2))
    assert set(alone) == {b"y" * 70}


def test_order_of_keys_that_share_leading_bits():
    keys = np.array([2**63 + 5, 3, 2**63 + 1, 0, 2**63 + 3, 2**63 + 1, 2**64 - 1], np.uint64)
    assert keys[_order(keys)].tolist() == sorted(keys.tolist())
    assert _order(keys[:0]).tolist() == []


def test_fluent_only_pair_by_pair(spark):
    texts = ["red cats sleep", "big cats hunt"] * 20 + ["red cats hunt", "red cats sleep"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model(docs, F.col("doc_id") >= 40).collect()}
    assert score[41] > score[40] + 0.5
