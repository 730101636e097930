"""Toxicity by a linear-chain conditional random field over words.

Only documents are labelled, so token labels are derived first. A word, or a word
beginning (inflected and compound insults share one), is a cue if it occurs in clearly
more different contexts in toxic training documents than in others. A word with a cue
inside a toxic document is a toxic token. Counting contexts keeps words of a much-copied
document from becoming cues. The field learns from these tokens how strongly each cue
speaks for a toxic span and how spans continue.

Scoring runs forward-backward over every word of a document. Stretches without cues
multiply the same 2 x 2 matrix, so their power is taken in closed form, which is exact for
any length. The marginals of all words with a cue combine to the document's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.decontamination import words_of
from ordermill.llm.regression import logistic
from ordermill.llm.texts import drawn

TRAINING_DOCUMENTS = 8000  # labelled documents the model is fitted on, at most about
CUE_ODDS = 1.0             # a cue's log-odds of toxic against other contexts exceed this
CUE_Z = 2.5                # by so many standard errors
BEGINNINGS = range(4, 10)  # bytes of a word that may be a cue; the space that ends it counts
SEGMENT = 32               # words per training sequence
_TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def parts_of(word: bytes) -> set[bytes]:
    """A word and its beginnings, as cues are written."""
    whole = word + b" "
    return {whole, *(whole[:n] for n in BEGINNINGS)}


class SpanTagger:
    """Two states per word, 0 clean and 1 toxic. `emit[i]` is the score of state 1 for a
    word whose strongest cue is number i (0: none), `step[a, b]` that of moving from state
    a to b. `cues` come strongest first."""

    def __init__(self, cues: list[bytes]):
        self.index = {cue: i + 1 for i, cue in enumerate(cues)}
        self.known: dict[bytes, int] = {}
        self.emit = np.zeros(len(cues) + 1)
        self.step = np.zeros((2, 2))
        self.floor = 0.0  # probability that a document without cues is toxic
        self.scale = np.array([0.0, 1.0])  # from the combined marginals' log-odds to the score's

    def cues_of(self, words: list[bytes]) -> list[int]:
        """Number of each word's strongest cue."""
        known = self.known
        if len(known) > 300_000:  # bounded memory, whatever the vocabulary
            known.clear()
        for word in set(words).difference(known):
            found = [self.index[part] for part in parts_of(word) if part in self.index]
            known[word] = min(found, default=0)
        return [known[word] for word in words]

    def fit(self, words: np.ndarray, labels: np.ndarray, weights: np.ndarray, rounds: int = 300) -> None:
        """Maximise the conditional likelihood of `labels` (sequences in rows) by Adam steps."""
        size = len(self.emit)
        moment, square = np.zeros(size + 4), np.zeros(size + 4)
        n, length = words.shape
        for t in range(1, rounds + 1):
            potential = np.exp(np.clip(self.emit[words], -30, 30))
            unary = np.stack([np.ones_like(potential), potential], axis=2)
            move = np.exp(np.clip(self.step, -30, 30))
            ahead, behind = np.empty((n, length, 2)), np.ones((n, length, 2))
            ahead[:, 0] = unary[:, 0] / unary[:, 0].sum(axis=1, keepdims=True)
            for i in range(1, length):
                now = (ahead[:, i - 1] @ move) * unary[:, i]
                ahead[:, i] = now / now.sum(axis=1, keepdims=True)
            for i in range(length - 2, -1, -1):
                now = (behind[:, i + 1] * unary[:, i + 1]) @ move.T
                behind[:, i] = now / now.sum(axis=1, keepdims=True)
            both = ahead * behind
            toxic = both[:, :, 1] / both.sum(axis=2)
            pairs = ahead[:, :-1, :, None] * move * (unary * behind)[:, 1:, None, :]
            pairs /= pairs.sum(axis=(2, 3), keepdims=True)
            gradient = np.bincount(words.ravel(), ((labels - toxic) * weights[:, None]).ravel(), size)
            seen = np.bincount((2 * labels[:, :-1] + labels[:, 1:]).ravel().astype(int), np.repeat(weights, length - 1), 4)
            moves = seen - (pairs * weights[:, None, None, None]).sum(axis=(0, 1)).ravel()
            gradient = np.concatenate([gradient, moves]) - 0.1 * np.concatenate([self.emit, self.step.ravel()])
            moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
            change = 0.1 * (moment / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
            self.emit += change[:size]
            self.step += change[size:].reshape(2, 2)

    def prepare(self) -> None:
        """Split the matrix of a word without evidence into its two eigenvectors."""
        plain = np.exp(self.step) * np.exp([0.0, self.emit[0]])
        values, vectors = np.linalg.eig(plain)
        order = np.argsort(-values.real)
        values, vectors = values.real[order], vectors.real[:, order]
        inverse = np.linalg.inv(vectors)
        self.ratio = values[1] / values[0]
        self.lasting = np.outer(vectors[:, 0], inverse[0])
        self.fading = np.outer(vectors[:, 1], inverse[1])

    def _run(self, length: int) -> np.ndarray:
        """The effect of `length` words without evidence, up to a constant factor."""
        return self.lasting + self.ratio**length * self.fading

    def marginals(self, words: list[bytes]) -> tuple[list[int], np.ndarray]:
        """Positions of the words with a cue and their probabilities of being toxic."""
        cues = self.cues_of(words)
        at = [i for i, cue in enumerate(cues) if cue]
        if not at:
            return at, np.zeros(0)
        unary = np.exp([[0.0, self.emit[cues[i]]] for i in at])
        move = np.exp(self.step)
        # Before the first word there is no move, so its run starts from the plain scores.
        first = np.ones(2) if at[0] == 0 else np.array([1.0, np.exp(self.emit[0])]) @ self._run(at[0] - 1) @ move
        ahead, behind = [first * unary[0]], [self._run(len(words) - 1 - at[-1]) @ np.ones(2)]
        links = [self._run(b - a - 1) @ move for a, b in zip(at, at[1:])]
        for link, scores in zip(links, unary[1:]):
            now = (ahead[-1] @ link) * scores
            ahead.append(now / now.sum())
        for link, scores in zip(links[::-1], unary[:0:-1]):
            now = link @ (scores * behind[-1])
            behind.append(now / now.sum())
        both = np.array(ahead) * np.array(behind[::-1])
        return at, both[:, 1] / both.sum(axis=1)

    def evidence(self, toxic: np.ndarray) -> float:
        """Log-odds that at least one word is toxic, given the marginals."""
        clean = min(max((1 - self.floor) * float(np.prod(1 - toxic)), 1e-6), 1 - 1e-6)
        return float(np.log(1 - clean) - np.log(clean))

    def score(self, text: bytes | None) -> tuple[float, list[dict]]:
        """Probability that the text is toxic, and the character offsets of toxic words."""
        words = words_of(text)
        at, toxic = self.marginals(words)
        score = float(1 / (1 + np.exp(-self.scale @ [1.0, self.evidence(toxic)])))
        bad = {i for i, p in zip(at, toxic) if p >= 0.5}
        if not bad:
            return score, []
        tokens = [(m.start(), m.end()) for i, m in enumerate(_TOKEN.finditer(text)) if i in bad]
        return score, [
            {"start": (start := len(text[:a].decode(errors="replace"))), "end": start + len(text[a:b].decode(errors="replace"))}
            for a, b in tokens
        ]


def _cues(sample: DataFrame) -> list[bytes]:
    """Words and beginnings with clearly more distinct contexts in toxic documents than in
    others, the most telling first."""
    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = words_of(text)
                around = list(zip([b""] + words[:-1], words, words[1:] + [b""]))
                frame = pd.DataFrame({"word": words, "context": [b" ".join(c) for c in around]}).drop_duplicates()
                yield frame.assign(toxic=toxic)

    seen = sample.mapInPandas(contexts, "word binary, context binary, toxic int")
    seen = seen.groupBy("word", F.xxhash64("context").alias("context")).agg(F.max("toxic").alias("toxic"))
    toxic, other = F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    words = seen.groupBy("word").agg(toxic, other).checkpoint()
    bad, good = words.agg(F.sum("bad"), F.sum("good")).first()
    whole = F.concat("word", F.lit(b" "))
    parts = F.array_distinct(F.array(whole, *[F.substring(whole, 1, n) for n in BEGINNINGS]))
    counts = words.select(F.explode(parts).alias("cue"), "bad", "good").groupBy("cue").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")
    )
    odds = F.ln((F.col("bad") + 0.5) / ((bad or 0) + 1.0)) - F.ln((F.col("good") + 0.5) / ((good or 0) + 1.0))
    error = F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    strong = counts.select("cue", (odds - CUE_Z * error).alias("sure")).where(F.col("sure") > CUE_ODDS)
    return [bytes(row.cue) for row in strong.orderBy(F.desc("sure"), "cue").collect()]


def fit_tagger(docs: DataFrame, labels: DataFrame, training: Column, limit: int = TRAINING_DOCUMENTS) -> SpanTagger:
    """Fit the field on about `limit` labelled documents for which `training` (an
    expression of doc_id) holds, chosen by a hash of the id."""
    labelled = labels.where(training & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    labelled = labelled.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = labelled.where(drawn(F.xxhash64("doc_id"), labelled.count(), limit))
    # One text per id, however often an id repeats, so the sample stays small.
    texts = docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    sample = texts.select(F.col("text").cast("binary").alias("text"), "toxic").checkpoint()
    tagger = SpanTagger(_cues(sample))

    rows, labels_of, plain, without = [], [], 0, [0, 0]
    for text, toxic in sample.toLocalIterator():
        ids = tagger.cues_of(words_of(bytes(text) if text is not None else None))
        if not any(ids):
            without[toxic] += 1
        padded = np.array(ids + [0] * (-len(ids) % SEGMENT), np.int64).reshape(-1, SEGMENT)
        marked = padded.any(axis=1)
        plain += int((~marked).sum())
        rows.append(padded[marked])
        labels_of.append((padded[marked] > 0) * toxic)
    # All segments without cues are alike: one row stands for them.
    words = np.concatenate([np.zeros((1, SEGMENT), np.int64), *rows])
    marks = np.concatenate([np.zeros((1, SEGMENT), np.int64), *labels_of])
    tagger.fit(words, marks, np.concatenate([[max(plain, 1.0)], np.ones(len(words) - 1)]))
    tagger.prepare()
    tagger.floor = (without[1] + 0.5) / (sum(without) + 10)
    judged = [
        (tagger.evidence(tagger.marginals(words_of(bytes(text) if text is not None else None))[1]), toxic)
        for text, toxic in sample.toLocalIterator()
    ]
    if judged:
        evidence, truth = np.array(judged).T
        tagger.scale = logistic(np.stack([np.ones_like(evidence), evidence], axis=1), truth, penalty=0.01)
    return tagger


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, training: Column, threshold: float = 0.7, limit: int = TRAINING_DOCUMENTS
) -> DataFrame:
    """Toxicity of every document: score (0 to 1), predicted (score at least `threshold`)
    and the character offsets of its toxic words.

    `training` says, as an expression of doc_id, which labels may be learned from; a
    label without an id or a value is passed over, and of several for one id the highest
    counts. A null or empty text gets the score of documents without cues.
    Repeated documents come out once each. Columns of `docs` other than doc_id and text
    are not read. Without labels every score is low; no documents give an empty result.

    Columns: doc_id, score, predicted, spans.
    """
    docs = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(fit_tagger(docs, labels, training, limit))

    @F.pandas_udf("struct<score: double, spans: array<struct<start: long, end: long>>>")
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.score(t) for t in texts], columns=["score", "spans"])

    scored = docs.select("doc_id", tag(F.col("text").cast("binary")).alias("found"))
    score = F.col("found.score")
    return scored.select("doc_id", score.alias("score"), (score >= threshold).cast("int").alias("predicted"), "found.spans")
