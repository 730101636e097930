"""Byte-level BPE: texts to token ids and back, by replaying merges over many words at once.

A vocabulary gives every token, a string of bytes, its rank, and the rank is its id. Texts
are cut into words by the vocabulary's pattern, and each distinct word is encoded once:
all new words of a batch lie in one row of symbols, an inverted index leads from each
token that two neighbours can form to the places where they stand, and the merges are
applied in the order of their ranks. A merge touches only the pairs to its left and right.
"""

from __future__ import annotations

import base64
import functools
import itertools
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

# The words of the 50k vocabularies: contractions, letters, numbers and signs with the space before them, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REPLAY_BYTES = 1 << 21     # bytes of distinct words replayed together
KNOWN_WORDS = 500_000      # encoded words that a task remembers
WORDS_AT_ONCE = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and its rank a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


class Merges:
    """Which tokens two neighbouring tokens form, for a whole vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        # Of single bytes, and of two; 256 stands between words and forms nothing.
        self.single = np.array([*(ranks[bytes([b])] for b in range(256)), -1], np.int32)
        self.double = np.full((257, 257), -1, np.int32)
        self.double[:256, :256] = np.reshape([ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)], (256, 256))
        pairs = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items() for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks
        ]
        first, second, formed = np.array(pairs, np.int32).reshape(-1, 3).T
        # The tokens that each token forms with a right and with a left neighbour, by neighbour.
        self.right, self.left = self._by(first, second, formed), self._by(second, first, formed)
        # Tokens that form one of lower rank: after such a merge, an earlier rule may apply again.
        self.returns = set(np.r_[first[formed < first], second[formed < second]].tolist())

    @staticmethod
    def _by(own: np.ndarray, other: np.ndarray, formed: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        order = np.lexsort((other, own))
        own, other, formed = own[order], other[order], formed[order]
        tokens, starts = np.unique(own, return_index=True)
        return dict(zip(tokens.tolist(), zip(np.split(other, starts[1:]), np.split(formed, starts[1:]))))

    @staticmethod
    def formed(side: dict, token: int, neighbours: np.ndarray) -> np.ndarray:
        """What `token` forms with each neighbour on one side; -1 if nothing."""
        if token not in side:
            return np.full(len(neighbours), -1, np.int32)
        others, tokens = side[token]
        at = np.minimum(np.searchsorted(others, neighbours), len(others) - 1)
        return np.where(others[at] == neighbours, tokens[at], -1)


def _apart(places: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which merges of a sorted list to make when some overlap, as in "aaa": every second of
    a chain, from the left."""
    chained = np.r_[False, others[:-1] == places[1:]]
    start = np.maximum.accumulate(np.where(chained, 0, np.arange(len(places))))
    return (np.arange(len(places)) - start) % 2 == 0


def replay(words: list[bytes], merges: Merges) -> list[np.ndarray]:
    """Token ids of each word: of all neighbours that form a token, those of the lowest rank
    merge first, from left to right."""
    if not words:
        return []
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes + 1) - 1
    codes = np.insert(np.frombuffer(b"".join(words), np.uint8).astype(np.int16), np.cumsum(sizes), 256)
    symbols = merges.single[codes]
    before, after = np.arange(-1, len(codes) - 1, dtype=np.int32), np.arange(1, len(codes) + 1, dtype=np.int32)
    formed = np.full(len(symbols), -1, np.int32)  # by each symbol and the one to its right
    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def add(places: np.ndarray, tokens: np.ndarray) -> None:
        formed[places] = tokens
        places, tokens = places[tokens >= 0], tokens[tokens >= 0]
        if not len(places):
            return
        order = np.argsort(tokens, kind="stable")
        places, tokens = places[order], tokens[order]
        starts = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]]).tolist()
        for start, end in zip(starts, [*starts[1:], len(tokens)]):
            token = int(tokens[start])
            if token not in index:
                index[token] = []
                heappush(queue, token)
            index[token].append(places[start:end])

    def unhindered(token: int, places: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Which merges come before any in the same word that forms a token of lower rank."""
        joined = np.r_[False, after[others[:-1]] == places[1:]]
        left = merges.formed(merges.left, token, np.where(joined, token, symbols[before[places]]))
        right = merges.formed(merges.right, token, symbols[after[others]])
        low = ((left >= 0) & (left < token)) | ((right >= 0) & (right < token))
        earlier, word = np.cumsum(low) - low, np.searchsorted(ends, places)
        return earlier == earlier[np.searchsorted(word, word)]

    add(np.arange(len(codes) - 1, dtype=np.int32), merges.double[codes[:-1], codes[1:]])
    while queue:
        token = heappop(queue)
        places = np.unique(np.concatenate(index.pop(token)))
        places = places[formed[places] == token]  # the others have merged with another neighbour
        found, others = places, after[places]
        if (others[:-1] == places[1:]).any():
            keep = _apart(places, others)
            places, others = places[keep], others[keep]
        if token in merges.returns and len(places) > 1:
            keep = unhindered(token, places, others)
            if not keep.all():
                places, others = places[keep], others[keep]
                later = np.setdiff1d(found, places)
                add(later, formed[later])
        right = after[others]
        symbols[places], symbols[others], formed[others] = token, -2, -1
        after[places], before[right] = right, places
        left = before[places]
        add(places, merges.formed(merges.right, token, symbols[right]))
        left = left[left >= 0]
        add(left, merges.formed(merges.left, token, symbols[left]))

    kept = symbols >= 0
    return np.split(symbols[kept], np.cumsum(np.add.reduceat(kept, ends - sizes))[:-1])


_splitter = Split(Regex(PATTERN), "isolated")
_words = regex.compile(PATTERN)


def split_words(text: str) -> Iterator[list[str]]:
    """The matches of `PATTERN`, some at a time.

    Characters newer than Python's own tables are letters to some pattern libraries and
    not to others; texts that hold any are cut by the library the vocabularies come with."""
    if any(unicodedata.category(c) == "Cn" for c in set(text)):
        yield [word for word, _ in _splitter.pre_tokenize_str(text)]
    elif len(text) < 8 * WORDS_AT_ONCE:
        yield _words.findall(text)
    else:
        matches = _words.finditer(text)
        while part := [m[0] for m in itertools.islice(matches, WORDS_AT_ONCE)]:
            yield part


class Encoder:
    """Encodes batches of texts and remembers the words it has met; decodes ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merges = Merges(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = defaultdict(itertools.count().__next__)
        self.ids: list[bytes] = []  # of each word, as little-endian 32-bit numbers

    def encode(self, texts) -> list[bytes]:
        if len(self.number) > KNOWN_WORDS:
            self.forget()
        number = self.number.__getitem__
        numbered = [[np.fromiter(map(number, part), np.uint32, len(part)) for part in split_words(t)] if t else [] for t in texts]
        self._learn([w.encode() for w in itertools.islice(self.number, len(self.ids), None)])
        ids = self.ids.__getitem__
        return [b"".join(b"".join(map(ids, part.tolist())) for part in parts) for parts in numbered]

    def _learn(self, words: list[bytes]) -> None:
        """Add the ids of new words. A word that is a token as a whole needs no merges."""
        ranks, start = self.merges.ranks, len(self.ids)
        self.ids += [ranks[w].to_bytes(4, "little") if w in ranks else b"" for w in words]
        part, size = [], 0
        for at, word in enumerate(words, start):
            if not self.ids[at]:
                part.append((at, word))
                size += len(word)
            if part and (size >= REPLAY_BYTES or at + 1 == len(self.ids)):
                for (place, _), ids in zip(part, replay([w for _, w in part], self.merges)):
                    self.ids[place] = ids.astype("<u4").tobytes()
                part, size = [], 0


    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@functools.lru_cache(maxsize=1)
def _encoder(ranks: Broadcast) -> Encoder:
    """A worker's encoder; the words it knows serve the next task too."""
    return Encoder(ranks.value)


def shared_ranks(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary for all tasks. Its size is that of the file, whatever the texts."""
    return spark.sparkContext.broadcast(read_ranks(path))


def encoded(text: Column, ranks: Broadcast) -> Column:
    """Token ids of a text as binary: little-endian unsigned 32-bit numbers, as training
    jobs read them. Strings of special tokens are ordinary text. A null text is empty and
    has no ids. Texts of any length are encoded whole."""
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(_encoder(ranks).encode(texts), dtype=object)

    return encode(text)


def decoded(ids: Column, ranks: Broadcast) -> Column:
    """The bytes that token ids (as from `encoded`) stand for; null counts as no ids. An id
    that the vocabulary doesn't have is an error."""
    @F.pandas_udf("binary")
    def decode(batch: pd.Series) -> pd.Series:
        return pd.Series([_encoder(ranks).decode(ids) for ids in batch], dtype=object)

    return decode(ids)


def tokenized(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """Token ids of every document, and the bytes that they decode to.

    `path` leads to a file of ranks. Repeated rows come out once each; an empty table gives
    an empty result. Other columns of `docs` are not read. See `encoded` for odd texts.

    Columns: doc_id, n_tokens, ids, decoded.
    """
    ranks = shared_ranks(docs.sparkSession, path)

    @F.pandas_udf("struct<ids: binary, decoded: binary>")
    def both(texts: pd.Series) -> pd.DataFrame:  # in one function, so in one worker per task
        ids = _encoder(ranks).encode(texts)
        return pd.DataFrame({"ids": ids, "decoded": map(_encoder(ranks).decode, ids)}, dtype=object)

    found = docs.select("doc_id", both(text_col).alias("t")).select("doc_id", "t.*")
    return found.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids", "decoded")
