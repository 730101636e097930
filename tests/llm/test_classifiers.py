"""Toxicity and quality models on held-out documents. All texts and insults are made up."""

import random

import pytest
from pyspark.sql import functions as F

from ordermill.llm.quality import quality_scores
from ordermill.llm.toxicity import SpanTagger, toxicity_scores

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score int"


def _documents():
    rng = random.Random(7)
    vocabulary = [f"{a}{b}" for a in ("ta", "lo", "mi", "ké", "su") for b in ("ra", "n", "ble", "to", "x", "vi")]
    docs, labels = [], []
    for i in range(1200):
        words = rng.choices(vocabulary, k=rng.randint(20, 80))
        toxic, good = int(rng.random() < 0.2), int(rng.random() > 0.2)
        if toxic:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(["Grobnik!", "snarfel", "Zwackel" + rng.choice(vocabulary)]))
        if not good:
            words = [w + "$$$" for w in words] if i % 2 else words[:2] * 30
        text = " ".join(words)
        docs.append((i, text, "en", f"s{i % 5}", len(text), 0))
        labels.append((i, good, toxic))
    docs += [(5000, None, None, None, None, 0), (5001, "", "en", "s1", 0, 0), (None, "snarfel", "xx", "new", 7, 0)]
    docs += [(5002, "tara " * 50000 + "snarfel", "en", "s1", 1, 0), docs[0]]
    labels += [(None, 1, 1), (7, None, None), (5000, None, 0), (9, labels[9][1], labels[9][2])]
    return docs, labels


@pytest.fixture(scope="module")
def tables(spark):
    docs, labels = _documents()
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), docs, labels


def test_toxicity(tables):
    docs, labels, rows, known = tables
    got = toxicity_scores(docs, labels, F.col("doc_id") % 3 != 1).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    truth, texts = {i: t for i, _, t in known if i is not None and t is not None}, {i: t for i, t, *_ in rows}
    held = [r for r in got if r.doc_id in truth and r.doc_id % 3 == 1]
    assert sum(r.predicted == truth[r.doc_id] for r in held) > 0.97 * len(held)
    for r in held:
        for s in r.spans:
            assert texts[r.doc_id][s["start"]:s["end"]].lower().startswith(("grobnik", "snarfel", "zwackel"))
    odd = {r.doc_id: r.predicted for r in got if r.doc_id is None or r.doc_id >= 5000}
    assert odd == {5000: 0, 5001: 0, None: 1, 5002: 1}


def test_marginals_match_enumeration():
    import itertools

    import numpy as np

    tagger = SpanTagger([b"bad ", b"worse "])
    tagger.emit, tagger.step = np.array([-1.0, 2.0, 0.5]), np.array([[0.3, -0.5], [-0.2, 0.8]])
    tagger.prepare()
    for text in ("bad", "a bad b", "a b c worse d bad", "worse bad a a a"):
        words = text.encode().split()
        ids, total, toxic = tagger.cues_of(words), 0.0, np.zeros(len(words))
        for states in itertools.product((0, 1), repeat=len(words)):
            score = sum(tagger.emit[i] for i, y in zip(ids, states) if y)
            weight = np.exp(score + sum(tagger.step[a, b] for a, b in zip(states, states[1:])))
            total, toxic = total + weight, toxic + weight * np.array(states)
        at, found = tagger.marginals(words)
        assert np.allclose(found, (toxic / total)[at])


def test_quality(tables):
    docs, labels, rows, known = tables
    got = quality_scores(docs, labels.where("doc_id % 3 <> 1")).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    truth = {i: q for i, q, _ in known if i is not None and i % 3 == 1 and q is not None}
    assert sum(r.keep == bool(truth[r.doc_id]) for r in got if r.doc_id in truth) > 0.97 * len(truth)


def test_words_tell_quality(spark):
    """Texts of one shape that differ in their words only; the metadata says nothing."""
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "bdfgklmn" for b in ("aro", "ilu", "emi", "oda")]
    docs, labels = [], []
    for i in range(1500):
        good = rng.randrange(2)
        text = " ".join(rng.choices(words[:20] if good else words[12:], k=rng.randint(15, 40)))
        docs.append((i, text, "en", "s", 1, 0))
        labels.append((i, good, 0))
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = quality_scores(spark.createDataFrame(docs, DOCS), known.where("doc_id % 3 <> 1")).collect()
    held = [r for r in got if r.doc_id % 3 == 1]
    assert sum((r.text_score >= 0.5) == labels[r.doc_id][1] for r in held) > 0.95 * len(held)


def test_word_evidence_matches_plain_counts():
    import math

    import numpy as np

    from ordermill.llm import quality as Q

    texts = [b"good plain text", b"plain text", b"BUY now buy", b"", b"buy text", b"good now"]
    labels = np.array([1, 1, 0, 0, -1, -1])
    packed = np.stack([np.frombuffer(Q.word_buckets(t), np.uint8) for t in texts])
    held = [set(np.flatnonzero(np.unpackbits(row))) for row in packed]
    assert [len(h) for h in held] == [5, 3, 4, 0, 3, 3]  # words and pairs, no two in one bucket here
    _, found = Q.learn_words(packed, labels)
    for i, own in enumerate(held):
        others = [(h, y) for j, (h, y) in enumerate(zip(held, labels)) if j != i and y >= 0]

        def share(bucket, label):
            of_label = [h for h, y in others if y == label]
            return (sum(bucket in h for h in of_label) + 1) / (len(of_label) + 2)

        plain = [math.log(share(b, 1) / share(b, 0)) for b in own]
        assert found[i] == pytest.approx(sum(plain) / max(len(plain), 1))


def test_repeated_id_is_one_sample_row(tables):
    from ordermill.llm.quality import fit_quality

    docs, labels, *_ = tables
    many = docs.unionByName(docs.where("doc_id = 8").crossJoin(docs.sparkSession.range(3000).select("id")).drop("id"))
    once, often = (fit_quality(d, labels, ["lang", "source", "n_chars"]) for d in (docs, many))
    assert (once.blend == often.blend).all() and (once.text.weights == often.text.weights).all()


def test_sample_size_at_any_number_of_rows(spark):
    from ordermill.llm.texts import drawn

    ids = spark.range(100_000)
    assert 7_600 < ids.where(drawn(F.xxhash64("id"), 100_000, 8_000)).count() < 8_400
    assert ids.where(drawn(F.xxhash64("id"), 8_000, 8_000)).count() == 100_000
    # Of 10^12 rows, those with the lowest 8,000 * 2^64 / 10^12 hashes.
    hashes = spark.createDataFrame([(-2**63,), (-2**63 + 147_000_000_000,), (-2**63 + 148_000_000_000,), (0,)], "h long")
    assert [r[0] for r in hashes.select(drawn(F.col("h"), 10**12, 8_000)).collect()] == [True, True, False, False]


def test_empty_tables(tables):
    docs, labels, *_ = tables
    none = docs.where("doc_id < 0")
    assert toxicity_scores(none, labels, F.lit(True)).count() == quality_scores(none, labels).count() == 0
    assert {r.predicted for r in toxicity_scores(docs, labels.where("doc_id < 0"), F.lit(True)).collect()} == {0}
    with pytest.raises(ValueError, match="labels"):
        quality_scores(docs, labels.where("doc_id < 0"))
