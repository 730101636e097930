"""Removal of long repeated passages with a logarithmic family of suffix arrays.

A byte goes if a string of `length` bytes that covers it also starts somewhere else. Only
the first `length` bytes of a suffix matter for that, so suffixes are kept in the order of
a 64-bit hash of those bytes: equal strings are neighbours and comparing takes one step.

Most suffixes cannot repeat and are never indexed. Every window of `length` bytes names as
its anchor the 64-byte string in it with the smallest hash; equal windows have equal
anchors. Windows that share an anchor form one stretch of text, and stretches are counted:
- a stretch found twice as a whole repeats in full, and needs no index;
- an anchor found in one stretch only cannot repeat;
- windows of the remaining stretches are dealt out by hash and indexed. A task sorts each
  incoming batch into a suffix array, merge-scans it against the arrays it already has,
  and merges arrays of equal size, so that it keeps a logarithmic number of them.

What repeats in part of a stretch is returned per text as ranges of bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import array_folder, by_shard, load, merge_counts, save, shard_count, shard_of

ANCHOR = 64
CHUNK = 2 << 20        # bytes of text hashed at once
BATCH = 1 << 19        # suffixes per new suffix array
SHARD_BYTES = 16 << 20 # text per shard of the arrays
_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xBF58476D1CE4E5B9)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring strings from their hashes."""
    mixed = left * _MULTIPLY + right
    mixed ^= mixed >> np.uint64(29)
    mixed *= _FINISH
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _window_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the `length` and of the `ANCHOR` bytes from each position on, as far as
    there are that many. Strings of 1, 2, 4 ... bytes are joined to the length."""
    power, size, at = (data.astype(np.uint64) + np.uint64(1)) * _MULTIPLY, 1, 0
    whole = anchors = None
    while size <= length:
        if size == ANCHOR:
            anchors = power
        if length & size:
            part = power[at:]
            whole = part if whole is None else _join(whole[:len(part)], part[:len(whole)])
            at += size
        power, size = _join(power[:-size], power[size:]) if len(power) > size else power[:0], 2 * size
    return whole, anchors


@dataclass
class Stretches:
    """Stretches of windows with one anchor: text number, first and last window start,
    hash of the anchor, hash of the whole stretch; and the hash of every window."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    window: np.ndarray
    offset: np.ndarray  # where each text begins


def stretches(texts: list[bytes], length: int) -> Stretches | None:
    """The stretches of texts that are at least `length` bytes long."""
    sizes = np.array([len(t) for t in texts])
    offset = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return None
    window, grams = _window_hashes(data, length)
    # The smallest anchor hash in each window, the leftmost of equal ones: hash bits above,
    # position below. Minima over 1, 2, 4 ... positions are joined to the window's width.
    low, width, span = np.uint64(24), length - ANCHOR + 1, 1
    best = (grams >> low << low) | np.arange(len(grams), dtype=np.uint64)
    while 2 * span <= width:
        best, span = np.minimum(best[:-span], best[span:]), 2 * span
    best = np.minimum(best[:len(window)], best[width - span:][:len(window)])
    anchor = (best & np.uint64((1 << 24) - 1)).astype(np.int64)

    owner = np.repeat(np.arange(len(texts)), sizes)[:len(window)]
    inside = np.arange(len(window)) + length <= (offset + sizes)[owner]
    change = np.r_[True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])]
    first = np.flatnonzero(change)
    last = np.r_[first[1:], len(window)] - 1
    first, last = first[inside[first]], last[inside[first]]
    content = _join(_join(window[first], window[last]), (last - first).astype(np.uint64))
    # Anchors are small hashes by choice; hashed once more, they spread over all shards.
    names = _join(grams[anchor[first]], grams[anchor[first]])
    return Stretches(owner[first], first, last, names, content, window, offset)


def _chunks(texts, length: int) -> Iterator[tuple[np.ndarray, Stretches]]:
    """Row numbers and stretches of the texts, about `CHUNK` bytes at a time. A longer text
    is cut into overlapping parts with the same windows; see `_parts`."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        for part in _parts(text or b"", length):
            rows.append((row, part[0]))
            parts.append(part[1])
            size += len(part[1])
            if size >= CHUNK:
                yield np.array(rows), stretches(parts, length)
                rows, parts, size = [], [], 0
    if size >= length:
        yield np.array(rows), stretches(parts, length)


def _parts(text: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    for start in range(0, len(text) - length + 1, CHUNK):
        yield start, text[start:start + CHUNK + length - 1]


def text_key(text: bytes | None) -> int:
    return xxhash.xxh64_intdigest(text or b"", 7)


class SuffixIndex:
    """Suffix arrays of geometrically growing size over hashed suffixes."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # hashes in order, owners

    def add(self, hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Index a batch. Returns the owners of all suffixes, new and old, that are now
        known to repeat; those are no longer kept as owners and not returned again."""
        order = np.argsort(hashes, kind="stable")
        hashes, owners = hashes[order], owners[order]
        same = np.r_[False, hashes[1:] == hashes[:-1]]
        repeats = same | np.r_[same[1:], False]
        found = []
        for values, held in self.levels:  # merge-scan: both sides are in order
            at = np.minimum(np.searchsorted(values, hashes), len(values) - 1)
            match = values[at] == hashes
            repeats |= match
            known = np.unique(at[match])
            found.append(held[known])
            held[known] = NOBODY
        found.append(owners[repeats])
        owners = np.where(repeats, NOBODY, owners)
        new = hashes[~same], owners[~same]
        while self.levels and len(self.levels[-1][0]) <= 2 * len(new[0]):
            older = self.levels.pop()
            values = np.concatenate([older[0], new[0]])
            order = np.argsort(values, kind="stable")  # two sorted runs: one merge
            values, held = values[order], np.concatenate([older[1], new[1]])[order]
            first = np.r_[True, values[1:] != values[:-1]]
            new = values[first], np.where(np.r_[~first[1:], False], NOBODY, held)[first]
        if len(new[0]):
            self.levels.append(new)
        found = np.concatenate(found)
        return found[found["key"] != 0]


OWNER = np.dtype([("key", np.uint64), ("start", np.int64)])
NOBODY = np.zeros((), OWNER)  # key 0 stands for a suffix whose owners are settled


def _classify(texts: DataFrame, folder: str, shards: int, length: int) -> None:
    """Save two sorted arrays: hashes of stretches that occur twice or more (`whole`), and
    of anchors that occur in different stretches (`shared`)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, s in _chunks(batch["text"], length):
                content, n = np.unique(s.content, return_counts=True)
                yield rows_of(content, np.minimum(n, 2), False)
                # Two different stretches show that an anchor is shared; more need not travel.
                order = np.lexsort((s.content, s.anchor))
                anchor, content = s.anchor[order], s.content[order]
                edge = np.r_[True, anchor[1:] != anchor[:-1], True]
                ends = np.unique(np.r_[np.flatnonzero(edge[:-1]), np.flatnonzero(edge[1:])])
                yield rows_of(anchor[ends], content[ends].view(np.int64), True)

    def rows_of(keys: np.ndarray, values: np.ndarray, anchors: bool) -> pd.DataFrame:
        return pd.DataFrame({"shard": shard_of(keys, shards), "key": keys.view(np.int64), "value": values, "anchors": anchors})

    def store(shard: int, rows: pd.DataFrame) -> pd.DataFrame:
        seen = rows[~rows["anchors"]]
        content, n = merge_counts(seen["key"].to_numpy().view(np.uint64), seen["value"].to_numpy())
        save(folder, "whole", shard, content[n > 1])
        different = rows[rows["anchors"]].drop_duplicates(["key", "value"])
        anchors, n = np.unique(different["key"].to_numpy().view(np.uint64), return_counts=True)
        save(folder, "shared", shard, anchors[n > 1])
        return pd.DataFrame({"anchors": [len(anchors)]})

    found = texts.mapInPandas(count, "shard long, key long, value long, anchors boolean")
    by_shard(found, shards, store, "anchors long")


def _marked(folder: str, shards: int, s: Stretches) -> tuple[np.ndarray, np.ndarray]:
    """Whether each stretch repeats as a whole, and whether its anchor is shared."""
    whole, shared = np.zeros(len(s.anchor), bool), np.zeros(len(s.anchor), bool)
    for name, keys, out in (("whole", s.content, whole), ("shared", s.anchor, shared)):
        home = shard_of(keys, shards)
        for shard in np.unique(home):
            rows, values = np.flatnonzero(home == shard), load(folder, name, int(shard))
            if len(values):
                at = np.minimum(np.searchsorted(values, keys[rows]), len(values) - 1)
                out[rows] = values[at] == keys[rows]
    return whole, shared


def _combine(suffixes: pd.DataFrame) -> pd.DataFrame:
    """Settle suffixes that repeat among themselves before they are dealt out: they are
    `sure`, travel under a hash of their own place, and leave one ownerless suffix for
    others to find. So no task receives a very common suffix from every document."""
    sure = suffixes.duplicated("hash", keep=False)
    common = suffixes[sure].drop_duplicates("hash").assign(key=0, start=0, sure=False)
    settled = suffixes[sure & (suffixes["key"] != 0)]
    return pd.concat([
        suffixes[~sure].assign(sure=False), common,
        _sure(settled["key"].to_numpy().view(np.uint64), settled["start"].to_numpy()),
    ])


def _sure(keys: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
    """Rows for windows known to repeat."""
    place = _join(keys, starts.astype(np.uint64))
    return pd.DataFrame({"hash": place.view(np.int64), "key": keys.view(np.int64), "start": starts, "sure": True})


def _index(texts: DataFrame, folder: str, shards: int, length: int) -> None:
    """Find the windows that repeat in part of a stretch, and save their ranges by text."""
    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = np.array([text_key(t) for t in batch["text"]], np.uint64)
            for rows, s in _chunks(batch["text"], length):
                whole, shared = _marked(folder, shards, s)
                row, part = rows[s.text].T
                ends = [(x - s.offset[s.text] + part)[whole] for x in (s.first, s.last)]
                yield _sure(np.tile(keys[row][whole], 2), np.concatenate(ends))
                settled = np.zeros(len(whole), bool)  # one of each is enough for others to find
                settled[np.unique(np.where(whole, s.content, 0), return_index=True)[1]] = True
                take = np.flatnonzero(shared & (~whole | settled))
                sizes = s.last[take] - s.first[take] + 1
                which = np.repeat(take, sizes)
                at = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + s.first[which]
                row, part = rows[s.text[which]].T if len(which) else (which, which)
                yield _combine(pd.DataFrame({
                    "hash": s.window[at].view(np.int64),
                    "key": np.where(whole[which], np.uint64(0), keys[row]).view(np.int64),
                    "start": np.where(whole[which], 0, at - s.offset[s.text[which]] + part),
                }))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, held, size = SuffixIndex(), [], 0

        def added():
            rows = pd.concat(held)
            owners = np.empty(len(rows), OWNER)
            owners["key"], owners["start"] = rows["key"].to_numpy().view(np.uint64), rows["start"]
            found = index.add(rows["hash"].to_numpy().view(np.uint64), owners)
            return pd.DataFrame({"key": found["key"].view(np.int64), "start": found["start"]})

        for batch in batches:
            yield batch.loc[batch["sure"], ["key", "start"]]
            held.append(batch[~batch["sure"]])
            size += len(held[-1])
            if size >= BATCH:
                yield added()
                held, size = [], 0
        if size:
            yield added()

    def store(shard: int, rows: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(rows["key"].to_numpy().view(np.uint64), kind="stable")
        for name in ("key", "low", "high"):
            save(folder, f"range_{name}", shard, rows[name].to_numpy()[order])
        return pd.DataFrame({"ranges": [len(rows)]})

    dealt = texts.mapInPandas(suffixes, "hash long, key long, start long, sure boolean").repartition(shards, "hash")
    repeated = dealt.mapInPandas(search, "key long, start long")
    # Windows that start within `length` bytes of each other cover one run of bytes.
    block = F.floor(F.col("start") / length)
    ranges = repeated.groupBy("key", block.alias("block")).agg(F.min("start").alias("low"), (F.max("start") + length).alias("high"))
    ranges = ranges.withColumn("shard", F.shiftright(F.shiftrightunsigned("key", 40) * shards, 24))
    by_shard(ranges, shards, store, "ranges long")


def repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each document without the bytes that belong to a repeated string of `length` bytes.

    Texts are taken as UTF-8 and strings never cross documents. Repeats inside one
    document count, overlapping ones too, and so do repeated rows. A null text is empty
    and nothing is removed from texts shorter than `length`. Only doc_id and text are
    read. An empty table gives an empty result. Strings are compared by 64-bit hashes.

    Columns: doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans, kept (the remaining
    bytes).
    """
    if length < ANCHOR:
        raise ValueError(f"length must be at least {ANCHOR}")
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    folder, shards = array_folder(docs.sparkSession, "passages"), shard_count(docs, SHARD_BYTES)
    _classify(docs.select("text"), folder, shards, length)
    _index(docs.select("text"), folder, shards, length)

    def removed(texts: pd.Series) -> list[list[tuple[int, int]]]:
        """Ranges of bytes to remove from each text, in order and merged."""
        ranges: list[list[tuple[int, int]]] = [[] for _ in texts]
        keys = np.array([text_key(t) for t in texts], np.uint64)
        home = shard_of(keys, shards)
        for shard in np.unique(home):
            known = load(folder, "range_key", int(shard)).view(np.uint64)
            low, high = load(folder, "range_low", int(shard)), load(folder, "range_high", int(shard))
            for i in np.flatnonzero(home == shard):
                a, b = np.searchsorted(known, keys[i]), np.searchsorted(known, keys[i], side="right")
                ranges[i] += zip(low[a:b].tolist(), high[a:b].tolist())
        merged = []
        for found in ranges:
            runs: list[tuple[int, int]] = []
            for low, high in sorted(found):
                if runs and low <= runs[-1][1]:
                    runs[-1] = runs[-1][0], max(high, runs[-1][1])
                else:
                    runs.append((low, high))
            merged.append(runs)
        return merged

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(batch["doc_id"], batch["text"], removed(batch["text"])):
                text = text or b""
                edges = [0, *(x for run in runs for x in run), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                spans = [{"start": a, "end": b} for a, b in runs]
                rows.append((doc, len(text), len(text) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), spans, kept))
            out = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans", "kept"])
            yield out.astype({"doc_id": batch["doc_id"].dtype})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(
        clean, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
        "spans array<struct<start: long, end: long>>, kept binary",
    )
