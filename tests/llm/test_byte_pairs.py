"""Token ids against the reference encoder of the vocabularies. All texts are made up."""

import os
import random

import numpy as np
import pytest
import tiktoken

from ordermill.llm import byte_pairs
from ordermill.llm.byte_pairs import PATTERN, Encoder, read_ranks, tokenized

SCHEMA = "doc_id long, text string, ids string, decoded string, n_tokens string"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _reference(ranks, texts):
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return [np.array(ids, "<u4").tobytes() for ids in encoding.encode_ordinary_batch(texts)]


def test_documents_and_round_trip(spark, path):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abAB aa  \t\n'sdé😀1²͸中文ааж", k=rng.randint(0, 60))) for _ in range(3000)]
    texts += ["", "word " * 200_000, "a" * 300_000, " " * 50_000 + "x", "<|endoftext|>", "it's we'll IT'S", "same", "same"]
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts)] + [(None, None, "x", "y", "z"), (7, texts[7], "x", "y", "z")]
    got = tokenized(spark.createDataFrame(rows, SCHEMA), path).collect()
    ids = _reference(read_ranks(path), [r[1] or "" for r in rows])
    expected = sorted((-1 if r[0] is None else r[0], len(i) // 4, i, (r[1] or "").encode()) for r, i in zip(rows, ids))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, bytes(r.ids), bytes(r.decoded)) for r in got) == expected


def test_empty_table(spark, path):
    assert tokenized(spark.createDataFrame([], SCHEMA), path).collect() == []


@pytest.mark.parametrize("seed", range(20))
def test_any_order_of_ranks(seed):
    """Vocabularies in which a merge can make an earlier one possible again."""
    rng = random.Random(seed)
    tokens = sorted({"".join(rng.choices("abc", k=rng.randint(2, 6))).encode() for _ in range(150)})
    rng.shuffle(tokens)
    ranks = {token: rank for rank, token in enumerate([*(bytes([b]) for b in range(256)), *tokens])}
    words = ["".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(2000)] + ["abc" * 500]
    assert Encoder(ranks).encode(words) == _reference(ranks, words)


def test_words_are_forgotten_and_cut(path, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KNOWN_WORDS", 50)
    monkeypatch.setattr(byte_pairs, "REPLAY_BYTES", 64)
    monkeypatch.setattr(byte_pairs, "WORDS_AT_ONCE", 16)
    ranks, rng = read_ranks(path), random.Random(9)
    encoder = Encoder(ranks)
    for _ in range(5):
        texts = ["".join(rng.choices("qzxj vk1 ", k=200)) for _ in range(20)]
        assert encoder.encode(texts) == _reference(ranks, texts)
