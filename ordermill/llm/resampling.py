"""Choosing documents that look like a target collection, by importance resampling.

Words, pairs and triples of words are counted in buckets, over all documents and over the
target. A bucket that is more frequent in the target has a gain; a document's weight is
the sum of its gains, and documents are drawn without replacement by weight plus noise.

A feature's bucket is the CRC-32 of its text. The frequent words stand in an Aho-Corasick
automaton, each between delimiters and with its CRC and length; one scan of a text emits
them in order, and the CRC of a pair or triple is composed from those of its words, so that
no feature is ever spelled out. Words that are not in the automaton get theirs on the spot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.positions import with_position
from ordermill.llm.texts import TO_WORDS, fold_ascii

BUCKETS = 10_000
SHARE = 250_000    # a word is in the automaton if it fills one in so many bytes of all texts
LONGEST = 64       # bytes of a word in it
CHUNK = 1 << 20    # bytes of text scanned at once


def _zero_bytes() -> np.ndarray:
    """For 1, 2, 4 ... zero bytes behind a text: what each byte of its CRC turns into."""
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = np.where(values & 1, values >> 1 ^ np.uint32(0xEDB88320), values >> 1)
    step = np.stack([values, *(np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(3))])
    steps = [step]
    while len(steps) < 31:
        steps.append(np.stack([_moved(steps[-1], column) for column in steps[-1]]))
    return np.stack(steps)


def _moved(step: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return step[0][crc & 255] ^ step[1][crc >> 8 & 255] ^ step[2][crc >> 16 & 255] ^ step[3][crc >> 24]


_ZERO_BYTES = _zero_bytes()


def joined_crc(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of joined texts from those of their parts; `length` is that of the right part."""
    left = left.copy()
    for power in range(int(length.max(initial=0)).bit_length()):
        rows = np.flatnonzero(length >> power & 1)
        left[rows] = _moved(_ZERO_BYTES[power], left[rows])
    return left ^ right


@dataclass
class Scan:
    """Features of some texts: text number and bucket of each, single words first."""

    row: np.ndarray
    bucket: np.ndarray
    words: int


class Scanner:
    """An automaton over delimited words, with the CRC and length of each."""

    def __init__(self, words: list[bytes]):
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, word in enumerate(words):
            self.automaton.add_word(f" {word.decode('latin-1')} ", i)
        if words:
            self.automaton.make_automaton()
        self.crc = np.array([crc32(w) for w in words], np.uint32)
        self.spaced = np.array([crc32(b" " + w) for w in words], np.uint32)

    def scan(self, texts) -> Iterator[Scan]:
        """Features of the texts, about `CHUNK` bytes at a time."""
        held, size = [], 0
        for row, text in enumerate(texts):
            for part in _parts(text):
                held.append((row, *part))
                size += len(part[0])
                if size >= CHUNK:
                    yield self._features(held)
                    held, size = [], 0
        if held:
            yield self._features(held)

    def _features(self, parts: list[tuple[int, bytes, int]]) -> Scan:
        data = b" %b " % b" ".join(text for _, text, _ in parts)
        letters = np.frombuffer(data, np.uint8) != 32
        start, end = (np.flatnonzero(x) + 1 for x in (~letters[:-1] & letters[1:], letters[:-1] & ~letters[1:]))
        offset = np.cumsum([1] + [len(text) + 1 for _, text, _ in parts[:-1]])
        part = np.searchsorted(offset, start, side="right") - 1

        entry = np.full(len(start), -1)
        if len(self.crc):
            ends, entries = np.fromiter(chain.from_iterable(self.automaton.iter(data.decode("latin-1"))), np.int64).reshape(-1, 2).T
            entry[np.searchsorted(end, ends)] = entries
        crc, spaced = np.zeros((2, len(start)), np.uint32)
        known, others = np.flatnonzero(entry >= 0), np.flatnonzero(entry < 0)
        crc[known], spaced[known] = self.crc[entry[known]], self.spaced[entry[known]]
        words = [data[a - 1:b] for a, b in zip(start[others].tolist(), end[others].tolist())]
        crc[others], spaced[others] = [crc32(w[1:]) for w in words], [crc32(w) for w in words]

        # A feature counts where it ends, if that word is not repeated from the part before.
        row, repeated = np.array([(r, n) for r, _, n in parts]).T
        new = np.arange(len(start)) - np.searchsorted(part, part) >= repeated[part]
        rows, buckets, length = [row[part[new]]], [crc[new]], end - start + 1
        for more in (1, 2):
            crc = joined_crc(crc[:-1], spaced[more:], length[more:])
            inside = new[more:] & (part[more:] == part[:-more])
            rows.append(row[part[more:][inside]])
            buckets.append(crc[inside])
        return Scan(np.concatenate(rows), np.concatenate(buckets) % BUCKETS, len(rows[0]))


def _parts(text: bytes | None) -> Iterator[tuple[bytes, int]]:
    """A text as words between spaces. Long texts are cut between words, and every part but
    the first repeats the two words before it; their number comes with it."""
    text, start, last = (text or b"").translate(TO_WORDS), 0, []
    while start < len(text):
        end = text.find(b" ", start + CHUNK)
        end = len(text) if end < 0 else end
        part = b" ".join([*last, text[start:end]])
        yield part, len(last)
        start, last = end, part.rsplit(None, 2)[-2:] if end < len(text) else []


def frequent_words(docs: DataFrame, share: int = SHARE) -> list[bytes]:
    """The words that fill at least one in `share` bytes of all texts, so that there can be no
    more than `share` of them. The others are no different but for the time they take."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    words = F.explode(F.split(fold_ascii(F.col("text")), "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"))
    counts = docs.select(words.alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    length = F.octet_length("word")
    frequent = counts.where(length.between(1, LONGEST) & (F.col("n") * length * share >= size)).select("word")
    return [r.word.encode() for r in frequent.collect()]


def bucket_counts(docs: DataFrame, scanner: Broadcast) -> np.ndarray:
    """Occurrences of the features of all texts by bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scan, total = Scanner(scanner.value), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for found in scan.scan(batch["text"]):
                total += np.bincount(found.bucket, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    found = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the source,
    each count raised by one, rounded down."""
    s, t = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(source.tolist(), target.tolist())])


def _noise(seed: int) -> Column:
    """Gumbel noise of a document in thousandths, fixed by the seed and its id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Weight of every document, and which are drawn: `percent` of those with at least
    `min_words` words, by weight and noise.

    `rank` counts the drawn documents from the best score down, ties in order of doc_id,
    and is null for the rest. A null or empty text has no features and weight 0. Repeated
    rows are counted and drawn each; a document without an id gets the noise of an empty
    one and comes last in a tie. Texts of any length are read whole. An empty target leaves
    the choice to the documents' own frequencies; no documents give an empty result. Of
    both tables only doc_id and text are read.

    Columns: doc_id, n_features, weight, score, rank.
    """
    context = docs.sparkSession.sparkContext
    scanner = context.broadcast(frequent_words(docs))  # at most SHARE words of LONGEST bytes
    gains = context.broadcast(bucket_gains(bucket_counts(docs, scanner), bucket_counts(target, scanner)))

    @F.pandas_udf("struct<n_features: long, n_words: long, weight: long>")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scan = Scanner(scanner.value)
        for texts in batches:
            sums = np.zeros((3, len(texts)), np.int64)
            for found in scan.scan(texts):
                for total, rows, values in zip(sums, (found.row, found.row[:found.words], found.row), (1, 1, gains.value[found.bucket])):
                    np.add.at(total, rows, values)
            yield pd.DataFrame(dict(zip(("n_features", "n_words", "weight"), sums)))

    found = docs.select("doc_id", weigh(F.col("text").cast("binary")).alias("w")).select("doc_id", "w.*")
    found = found.withColumn("score", F.col("weight") + _noise(seed)).checkpoint()
    enough = F.col("n_words") >= min_words
    drawn = found.where(enough).count() * percent // 100
    placed = with_position(found, [F.desc(enough), F.desc("score"), F.asc_nulls_last("doc_id")], "place")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
