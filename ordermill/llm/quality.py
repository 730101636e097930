"""Quality classifier by co-training.

Two logistic models look at a document separately: one at its text (its shape, and which
words and word pairs it holds), one at its metadata.
Both start from the labelled documents. In each round either model labels the unlabelled
documents it is most sure of and hands them to the other as training data. At the end a
calibration on labelled documents that neither model has seen weighs the two views, and
the combined model scores every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.regression import logistic
from ordermill.llm.texts import drawn

SAMPLE = 8000      # labelled documents, and unlabelled ones, that the models are fitted on at most about
KEEP_FROM = 0.5    # score from which a document stays; held-out errors hardly change from 0.2 to 0.8
ROUNDS = 3
CONFIDENT = 0.95   # probability from which a pseudo-label is handed over
BINS = 8
WORD_BUCKETS = 8192  # words and pairs are told apart by a hash; a document takes 1 KB, however long
_ALNUM = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())


def text_features(text: bytes | None) -> list[float]:
    """Shape of a text: repetition, symbols, case and lengths, each as a ratio."""
    text = text or b""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    counts = Counter(words)
    lines = text.split(b"\n")
    ends = sum(not (w[-1] in _ALNUM or w[-1:] in b".,;:!?)'\"") for w in counts)
    return [
        float(np.log1p(len(words))),
        len(counts) / n,
        max(counts.values(), default=0) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        len(text.translate(None, _ALNUM + b" \n")) / size,
        sum(map(text.count, _UPPER)) / size,
        sum(map(text.count, _DIGITS)) / size,
        size / n,
        ends / max(len(counts), 1),
        len(set(lines)) / len(lines),
        sum(w.isupper() for w in counts) / max(len(counts), 1),
        text.count(b"!!") / n,
    ]


_UPPER = [bytes([b]) for b in range(65, 91)]
_DIGITS = [bytes([b]) for b in range(48, 58)]


def word_buckets(text: bytes | None) -> bytes:
    """The hash buckets of a text's words and pairs of neighbouring words, one bit each."""
    hashes = np.fromiter(map(crc32, (text or b"").lower().split()), np.uint64)
    held = np.zeros(WORD_BUCKETS, bool)
    held[hashes % WORD_BUCKETS] = True
    held[(hashes[:-1] * np.uint64(31) + hashes[1:]) % np.uint64(65521) % WORD_BUCKETS] = True
    return np.packbits(held).tobytes()


def _log_odds(good: np.ndarray, n_good: int, bad: np.ndarray, n_bad: int) -> np.ndarray:
    return np.log((good + 1) / (n_good + 2)) - np.log((bad + 1) / (n_bad + 2))


def evidence(words: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Mean log odds of good quality over the buckets of each document."""
    found = np.zeros(len(words))
    for start in range(0, len(words), 512):  # unpacked bits take 8 times the room
        bits = np.unpackbits(words[start:start + 512], axis=1)
        found[start:start + 512] = bits @ odds / np.maximum(bits.sum(axis=1), 1)
    return found


def learn_words(words: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of good quality per bucket, and the evidence of every document. That of a
    labelled one leaves its own label out, as if it had not been seen."""
    counts = [np.zeros(WORD_BUCKETS), np.zeros(WORD_BUCKETS)]
    for label in (0, 1):
        rows = words[labels == label]
        for start in range(0, len(rows), 512):
            counts[label] += np.unpackbits(rows[start:start + 512], axis=1).sum(axis=0)
    (bad, good), n_bad, n_good = counts, (labels == 0).sum(), (labels == 1).sum()
    odds = _log_odds(good, n_good, bad, n_bad)
    found = np.zeros(len(words))
    found[labels < 0] = evidence(words[labels < 0], odds)
    found[labels == 1] = evidence(words[labels == 1], _log_odds(np.maximum(good - 1, 0), n_good - 1, bad, n_bad))
    found[labels == 0] = evidence(words[labels == 0], _log_odds(good, n_good, np.maximum(bad - 1, 0), n_bad - 1))
    return odds, found


@dataclass
class View:
    """Logistic regression on features cut into quantile bins."""

    cuts: np.ndarray      # (features, BINS - 1)
    weights: np.ndarray | None = None

    @classmethod
    def of(cls, values: np.ndarray) -> View:
        return cls(np.quantile(values, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T)

    def columns(self, values: np.ndarray) -> np.ndarray:
        """Index of the active weight per row and feature."""
        return np.stack([i * BINS + np.searchsorted(c, values[:, i]) for i, c in enumerate(self.cuts)], axis=1) + 1

    def fit(self, values: np.ndarray, labels: np.ndarray) -> None:
        active = self.columns(values)
        design = np.zeros((len(values), len(self.cuts) * BINS + 1))
        design[:, 0] = 1
        np.put_along_axis(design, active, 1.0, axis=1)
        self.weights = logistic(design, labels)

    def logit(self, values: np.ndarray) -> np.ndarray:
        return self.weights[0] + self.weights[self.columns(values)].sum(axis=1)


@dataclass
class CoTrained:
    text: View
    meta: View
    odds: np.ndarray   # per bucket of words
    blend: np.ndarray  # constant, weight of the text view, weight of the metadata view

    def score(self, text: np.ndarray, words: np.ndarray, meta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities of good quality: by text, by metadata and combined."""
        a, b = self.text.logit(np.column_stack([text, evidence(words, self.odds)])), self.meta.logit(meta)
        both = self.blend[0] + self.blend[1] * a + self.blend[2] * b
        return tuple(1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in (a, b, both))


def co_train(
    text: np.ndarray, words: np.ndarray, meta: np.ndarray, labels: np.ndarray, held: np.ndarray, rounds: int = ROUNDS
) -> CoTrained:
    """Fit both views. `labels` is 1, 0 or, for unlabelled rows, -1; the labelled rows
    marked in `held` are kept for the calibration. What words tell is learned anew in
    every round, from the labels that the text view has by then."""
    known = np.where(held, -1, labels)
    taught = [known.copy(), known.copy()]
    for turn in range(rounds + 1):
        odds, told = learn_words(words, taught[0])
        values = [np.column_stack([text, told]), meta]
        views = [View.of(v) for v in values]
        for view, v, y in zip(views, values, taught):
            view.fit(v[y >= 0], y[y >= 0])
        if turn == rounds:
            break
        for own, other in ((0, 1), (1, 0)):
            p = 1 / (1 + np.exp(-np.clip(views[own].logit(values[own]), -30, 30)))
            free = (labels < 0) & (taught[other] < 0)
            taught[other][free & (p >= CONFIDENT)] = 1
            taught[other][free & (p <= 1 - CONFIDENT)] = 0
    judge = held & (labels >= 0)
    design = np.stack([np.ones(judge.sum()), views[0].logit(values[0][judge]), views[1].logit(meta[judge])], axis=1)
    return CoTrained(*views, odds, logistic(design, labels[judge], penalty=0.01) if judge.any() else np.array([0.0, 1.0, 0.0]))


def _metadata(columns: Sequence[str], docs: DataFrame, prefix: str = "") -> list:
    """Numbers as they are; other values as a few hash buckets, so any value has a place.
    `prefix` leads to the columns of `docs` if they lie in a struct."""
    numeric = {"byte", "short", "int", "long", "float", "double", "tinyint", "smallint", "bigint"}
    found = []
    for name in columns:
        if dict(docs.dtypes)[name] in numeric:
            found.append(F.coalesce(F.col(prefix + name).cast("double"), F.lit(-1.0)))
        else:
            text = F.coalesce(F.col(prefix + name).cast("string"), F.lit(""))
            found += [((F.xxhash64(text, F.lit(i)) % 8 + 8) % 8).cast("double") for i in range(3)]
    return found


def _packed(words) -> np.ndarray:
    return np.frombuffer(b"".join(words), np.uint8).reshape(-1, WORD_BUCKETS // 8)


def _text_features(text: Column) -> Column:
    @F.pandas_udf("struct<shape: array<double>, words: binary>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame({"shape": [text_features(t) for t in texts], "words": [word_buckets(t) for t in texts]})

    return features(text.cast("binary")).alias("text")


def fit_quality(docs: DataFrame, labels: DataFrame, metadata: Sequence[str], limit: int = SAMPLE) -> CoTrained:
    """Co-train on about `limit` labelled and `limit` unlabelled documents, chosen by a
    hash of the id."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    known = known.groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))

    def some(df):
        return df.where(drawn(F.xxhash64("doc_id", F.lit("quality")), df.count(), limit))

    others = some(docs.select("doc_id").distinct()).join(known, "doc_id", "left_anti").withColumn("quality", F.lit(-1))
    chosen = F.broadcast(some(known).unionByName(others))  # at most about twice `limit` rows
    # Features are made after the join, and one row is kept per id, however often it repeats.
    inputs = docs.select("doc_id", F.struct("text", *metadata).alias("doc")).join(chosen, "doc_id")
    features = F.struct(_text_features(F.col("doc.text")), F.array(*_metadata(metadata, docs, "doc.")).alias("meta"))
    sample = inputs.groupBy("doc_id", "quality").agg(F.min(features).alias("features"))
    sample = sample.select("doc_id", "quality", "features.text.*", "features.meta").toPandas().sort_values("doc_id")
    if not (sample["quality"] >= 0).any():
        raise ValueError("quality labels are needed to fit the classifier")
    held = pd.util.hash_array(sample["doc_id"].to_numpy()) % 4 == 0
    return co_train(np.stack(sample["shape"]), _packed(sample["words"]), np.stack(sample["meta"]), sample["quality"].to_numpy(), held)


def add_quality(
    docs: DataFrame, labels: DataFrame, name: str, metadata: Sequence[str] = ("lang", "source", "n_chars"), limit: int = SAMPLE
) -> DataFrame:
    """`docs` with a struct column `name`: text_score, meta_score and score, each the
    probability of good quality.

    Labels without an id or a value are passed over; of several for one id the lowest
    counts. Null texts count as empty and null metadata as a value of its own. Very long
    texts are read whole; the more words, the less one of them tells. An empty
    table stays empty; without any label the classifier cannot be fitted, an error.
    """
    if not docs.head(1):
        return docs.withColumn(name, F.lit(None).cast("struct<text_score: double, meta_score: double, score: double>"))
    shared = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels, metadata, limit))

    @F.pandas_udf("struct<text_score: double, meta_score: double, score: double>")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, meta in batches:
            if len(texts):
                features = np.array([text_features(t) for t in texts])
                words = _packed(map(word_buckets, texts))
                yield pd.DataFrame(np.stack(shared.value.score(features, words, np.stack(meta)), axis=1), columns=["text_score", "meta_score", "score"])
            else:
                yield pd.DataFrame({"text_score": [], "meta_score": [], "score": []}, dtype=float)

    return docs.withColumn(name, score(F.col("text").cast("binary"), F.array(*_metadata(metadata, docs))))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = KEEP_FROM, limit: int = SAMPLE) -> DataFrame:
    """Quality of every document by both views, and whether it stays: `keep` is true if
    the combined score reaches `threshold`. See `add_quality` for odd rows.

    Columns: doc_id, text_score, meta_score, score, keep.
    """
    scored = add_quality(docs.select("doc_id", "text", "lang", "source", "n_chars"), labels, "quality", limit=limit)
    return scored.select("doc_id", "quality.*", (F.col("quality.score") >= threshold).alias("keep"))
