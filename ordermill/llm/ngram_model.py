"""Text scores from an interpolated, modified Kneser-Ney trigram model.

Spark counts words and runs of three words over the training texts; the counts are kept as
sorted arrays in the shared folder, and workers memory-map them to score every text.
Nothing but a few sums passes through the driver.

A word's number is its place in the sorted word hashes. Pairs and triples are known by a
64-bit hash of their words' numbers; equal hashes are taken as equal runs. A pair counts
once for every distinct word before it, and a pair that starts a text as often as it occurs.

Pairs are dealt to shards by their first word and triples by their middle word; a frequent
word is spread over several shards by the others, in proportion to its share of the tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    Counts, Keys, array_folder, by_shard, counted, find_sorted, load, merge_counts, release_shuffles, save, save_counts, save_keys,
    shard_count, shard_of,
)

END = np.uint64(0)    # in place of a hash: ends every text, and stands before its first word
CHUNK = 3 << 20       # bytes of text handled at once
LONG = 64             # bytes of a word that are hashed together with those of other words
WORDS = 2_000_000     # word counts that a task brings together before it passes them on
SHARD_BYTES = 16 << 20  # text per shard of the arrays
PACKED = "shard long, size long, data binary"
STATS = ["total", "types", "n1", "n2"]  # of what follows a word or pair: sum, entries, entries of one and of two


def chunks(texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tokens of the texts, about `CHUNK` bytes at a time: the hashes of the distinct words,
    each token's index among them, and the number of tokens per text."""
    held, size = [], 0
    for text in texts:
        held.append(text or b"")
        size += len(held[-1]) + 1
        if size >= CHUNK:
            yield _tokens(held)
            held, size = [], 0
    if held:
        yield _tokens(held)


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum([len(t) + 1 for t in texts])
    data = b" ".join([*texts, bytes(8)]).lower()
    letters = np.frombuffer(data, np.uint8)[:-8]
    inside = (letters != 32) & (letters - np.uint8(9) > 4)  # white space is 32 and 9 to 13
    edges = np.flatnonzero(np.diff(inside, prepend=False))  # where words start and end, by turns
    before = np.searchsorted(edges[::2], ends)              # words up to the end of each text
    codes, found = pd.factorize(np.insert(_word_hashes(data, edges[::2], edges[1::2]), before, END))
    return found, codes, np.diff(before, prepend=0) + 1


def _word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of words, eight bytes of each at a time; there are as many behind the last."""
    sizes = ends - starts
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = _key(sizes)
    for at in range(0, min(int(sizes.max(initial=0)), LONG), 8):
        rows = np.flatnonzero(sizes > at)
        beyond = np.maximum(at + 8 - sizes[rows], 0).astype(np.uint64)
        hashes[rows] = _mixed(hashes[rows], eights[starts[rows] + at] << np.uint64(8) * beyond)
    for row in np.flatnonzero(sizes > LONG):
        hashes[row] = xxhash.xxh64_intdigest(data[starts[row]:ends[row]])
    return hashes


@dataclass(frozen=True)
class Model:
    """Where the arrays are, and the sums that belong to them."""

    folder: str
    shards: int
    starts: tuple[int, ...] = ()          # number of the first word of each shard, then their total
    tokens: int = 0
    discounts: tuple[tuple[float, ...], ...] = ()  # of words, pairs and triples
    pair_types: int = 0                   # distinct pairs
    word_backoff: float = 1.0             # share that unigrams leave to the uniform distribution

    @property
    def words(self) -> int:
        return self.starts[-1]

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (-1: unknown) and count of each word."""
        number, count = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        for rows, shard in _groups(shard_of(hashes, self.shards)):
            at, found = find_sorted(load(self.folder, "words", shard), hashes[rows])
            number[rows[found]] = at[found] + self.starts[shard]
            count[rows[found]] = Counts(self.folder, "words", shard)[at[found]]
        return number, count

    def stats(self, number: np.ndarray, name: str, *width: int) -> np.ndarray:
        """What a file has on known words, by number: one value each, or `width` of them; 0
        for unknown ones."""
        out = np.zeros((len(number), *width), np.int64)
        home = np.where(number < 0, -1, np.searchsorted(self.starts, number, side="right") - 1)
        for rows, shard in _groups(home):
            if shard >= 0:
                out[rows] = Counts(self.folder, name, shard)[number[rows] - self.starts[shard]]
        return out

    def home(self, word: np.ndarray, often: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Shard of runs that belong to a word seen `often`; `others` is a hash of the other words."""
        spread = 1 + often // max(self.tokens // (4 * self.shards), 1)
        a, b = ((x >> np.uint64(1)).astype(np.int64) for x in (_key(word), others))
        return (a % self.shards + b % spread) % self.shards

    def find(self, name: str, keys: np.ndarray, homes: np.ndarray, *width: int) -> np.ndarray:
        """The value, or `width` values, of pairs or triples; 0 for those never seen."""
        out = np.zeros((len(keys), *width), np.int64)
        for rows, shard in _groups(homes):
            at, found = Keys(self.folder, name, shard).find(keys[rows])
            out[rows[found]] = Counts(self.folder, name, shard)[at[found]]
        return out


def _groups(shards: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Rows of each shard."""
    order = np.argsort(shards, kind="stable")
    edges = np.flatnonzero(np.diff(shards[order])) + 1
    for rows in np.split(order, edges) if len(order) else ():
        yield rows, int(shards[rows[0]])


def _history(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens two before and one before each. A text's first word follows the end token,
    and before that is nothing (-1)."""
    starts, end = np.cumsum(sizes) - sizes, codes[sizes[0] - 1]
    one = np.r_[end, codes[:-1]]
    two = np.r_[end, one[:-1]]
    two[starts] = -1
    return two, one


def _key(*words: np.ndarray) -> np.ndarray:
    """64-bit hash of runs of words given by number; one word's hashes are all different."""
    key = np.uint64(0)
    for word in words:
        key = _mixed(key, word.astype(np.uint64))
    return key


def _mixed(key: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Hash of what `key` stands for, followed by a number."""
    key = key + number + np.uint64(0x9E3779B97F4A7C15)
    key = (key ^ key >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    key = (key ^ key >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return key ^ key >> np.uint64(31)


def _order(keys: np.ndarray) -> np.ndarray:
    """Rows in order of their keys, numbers from 0 up. Numbers that hold the leading bits of a
    key and its row sort in half the time of `np.argsort`; what the other bits tell is mended."""
    free = np.uint64(64 - int(keys.max(initial=1)).bit_length())
    places = np.uint64(len(keys).bit_length())
    held = keys.astype(np.uint64) << free >> places << places | np.arange(len(keys), dtype=np.uint64)
    held.sort()
    rows = (held & (np.uint64(1) << places) - np.uint64(1)).astype(np.int64)
    found = keys[rows]
    return rows[np.argsort(found, kind="stable")] if (found[1:] < found[:-1]).any() else rows


def _merged(keys: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys in order, a row of each, and the sums of the values of each."""
    order = _order(keys)
    keys = keys[order]
    edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[edges], order[edges], [np.add.reduceat(v[order], edges) if len(edges) else v for v in values]


def _packed(shards: np.ndarray, *columns: np.ndarray) -> pd.DataFrame:
    """The rows of some columns of numbers as one compressed value per shard. Rows in order of
    the first column, kept as differences, and bytes of like weight side by side make it small."""
    order = _order(columns[0].view(np.uint64))
    shards = shards[order].astype(np.min_scalar_type(shards.max(initial=0)))  # small numbers sort faster
    again = np.argsort(shards, kind="stable")
    order, shards = order[again], shards[again].astype(np.int64)
    edges = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]][:len(shards)])
    ends, data = np.r_[edges[1:], len(shards)], []
    for start, end in zip(edges, ends):
        part = np.stack([c[order[start:end]] for c in columns])
        part[0] = np.diff(part[0], prepend=0)
        weights = np.ascontiguousarray(part.view(np.uint8).reshape(len(part), -1, 8).transpose(0, 2, 1))
        data.append(pa.compress(weights, codec="zstd", asbytes=True))
    return pd.DataFrame({"shard": shards[edges], "size": ends[:len(edges)] - edges, "data": data})


def _unpacked(rows: pd.DataFrame, columns: int) -> np.ndarray:
    """The columns of all values."""
    table, end = np.empty((columns, int(rows["size"].sum())), np.int64), 0
    for size, data in zip(rows["size"], rows["data"]):
        weights = np.frombuffer(pa.decompress(data, size * columns * 8, codec="zstd"), np.uint8).reshape(columns, 8, size)
        part = np.ascontiguousarray(weights.transpose(0, 2, 1)).view(np.int64)[:, :, 0]
        table[:, end:end + size] = part
        table[0, end:end + size] = np.cumsum(part[0])
        end += size
    return table


def _following(n: np.ndarray) -> list[np.ndarray]:
    """What an entry seen n times adds to the `STATS` of the word or pair before it."""
    return [n, *((x.astype(np.int64)) for x in (n > 0, n == 1, n == 2))]


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of one, two and more, from the numbers of
    entries seen one to four times; tables too small to tell get three quarters."""
    if not (n1 and n2 and n3 and n4):
        return 0.75, 0.75, 0.75
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(min(max(d, 0.05), k - 0.05) for k, d in enumerate(raw, 1))


def _discounted(counts: np.ndarray, discounts: tuple[float, ...]) -> np.ndarray:
    return counts - np.array((0.0, *discounts))[np.minimum(counts, 3)]


def _count_words(texts: DataFrame, model: Model) -> Model:
    shards, folder = model.shards, model.folder

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for hashes, codes, _ in chunks(batch["text"]):
                held.append((hashes, np.bincount(codes, minlength=len(hashes))))
                size += len(hashes)
                if size >= WORDS:
                    yield together(held)
                    held, size = [], 0
        if held:
            yield together(held)

    def together(held: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        hashes, n = merge_counts(*map(np.concatenate, zip(*held)))
        return _packed(shard_of(hashes, shards), hashes.view(np.int64), n)

    def store(shard: int, rows: pd.DataFrame) -> pd.DataFrame:
        hashes, n = _unpacked(rows, 2)
        hashes, counts = merge_counts(hashes.view(np.uint64), n)
        save(folder, "words", shard, hashes, *counted(counts))
        return pd.DataFrame({"shard": [shard], "words": [len(hashes)], "tokens": [int(counts.sum())]})

    done = by_shard(texts.mapInPandas(count, PACKED), shards, store, "shard long, words long, tokens long")
    sizes = {r.shard: r for r in done.collect()}  # one row per shard
    starts = np.cumsum([0] + [sizes[i].words if i in sizes else 0 for i in range(shards)])
    return Model(folder, shards, tuple(starts.tolist()), sum(r.tokens for r in sizes.values()))


def _count_runs(texts: DataFrame, model: Model) -> None:
    """Count triples, from them pairs, and from those what precedes and follows each word."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for hashes, codes, sizes in chunks(batch["text"]):
                number, often = model.lookup(hashes)
                two, one = _history(codes, sizes)
                number = np.append(number, -1)  # of nothing
                _, at, (n,) = _merged(_key(number[two], number[one], number[codes]), [np.ones(len(codes), np.int64)])
                first, middle, last = number[two[at]], number[one[at]], number[codes[at]]
                yield _packed(model.home(middle, often[one[at]], _key(first, last)), middle, first, last, n)

    def store_triples(shard: int, rows: pd.DataFrame) -> pd.DataFrame:
        middle, first, last, n = _unpacked(rows, 4)
        keys, at, (n,) = _merged(_key(first, middle, last), [n])
        first, middle, last = first[at], middle[at], last[at]
        inner = first >= 0
        save_keys(model.folder, "triples", shard, keys[inner], *counted(n[inner]))
        preceded = pairs_of(middle, last, [np.where(inner, 1, n)])
        followed = pairs_of(first[inner], middle[inner], _following(n[inner]))
        return pd.concat([preceded, followed])

    def pairs_of(first: np.ndarray, second: np.ndarray, values: list[np.ndarray]) -> pd.DataFrame:
        """Either how often pairs count or their `STATS`, with zeros for the other."""
        keys, at, values = _merged(_key(first, second), values)
        first, second, none = first[at], second[at], np.zeros(len(keys), np.int64)
        values = [*values, *[none] * len(STATS)] if len(values) == 1 else [none, *values]
        return _packed(model.home(first, model.stats(first, "words"), _key(second)), first, second, *values)

    def store_pairs(shard: int, rows: pd.DataFrame) -> pd.DataFrame:
        first, second, *values = _unpacked(rows, 3 + len(STATS))
        keys, at, values = _merged(_key(first, second), values)
        save_keys(model.folder, "pairs", shard, keys, *counted(np.stack(values, axis=1)))
        none = np.zeros(len(keys), np.int64)
        followed, preceded = [first[at], none, *_following(values[0])], [second[at], none + 1, *[none] * len(STATS)]
        word, *values = [np.concatenate(x) for x in zip(followed, preceded)]
        _, at, values = _merged(word, values)
        return _packed(np.searchsorted(model.starts, word[at], side="right") - 1, word[at], *values)

    def store_words(shard: int, rows: pd.DataFrame) -> pd.DataFrame:
        word, *values = _unpacked(rows, 2 + len(STATS))
        sums = np.zeros((model.starts[shard + 1] - model.starts[shard], len(values)), np.int64)
        np.add.at(sums, word - model.starts[shard], np.stack(values, axis=1))
        save_counts(model.folder, "around", shard, sums)
        return pd.DataFrame({"shard": [shard]})

    rows = texts.mapInPandas(count, PACKED)
    for store in (store_triples, store_pairs):
        rows = by_shard(rows, model.shards, store, PACKED, keep=False)
    by_shard(rows, model.shards, store_words, "shard long")


def _with_discounts(spark: SparkSession, model: Model) -> Model:
    names = ["around", "pairs", "triples"]  # the first number of each is the count

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """How many entries each array has, and how many of one to four."""
        for batch in batches:
            for shard in batch["id"]:
                for name in names:
                    rows, often = Counts(model.folder, name, shard).distinct()
                    n = rows.reshape(len(rows), -1)[:, 0]
                    kinds = [int(often[x].sum()) for x in (n > 0, n == 1, n == 2, n == 3, n == 4)]
                    yield pd.DataFrame([[name, *kinds]], columns=["name", "entries", "n1", "n2", "n3", "n4"])

    found = spark.range(0, model.shards, 1, model.shards).mapInPandas(tally, "name string, entries long, n1 long, n2 long, n3 long, n4 long")
    sums = {r.name: r[1:] for r in found.groupBy("name").agg(*[F.sum(c) for c in found.columns[1:]]).collect()}
    discounts = tuple(_discounts(*sums[name][1:]) for name in names)
    (preceded, n1, n2, *_), d, pairs = sums["around"], discounts[0], sums["pairs"][0]
    left = d[0] * n1 + d[1] * n2 + d[2] * (preceded - n1 - n2)
    return replace(model, discounts=discounts, pair_types=pairs, word_backoff=left / pairs if pairs else 1.0)


def fit(texts: DataFrame) -> Model:
    """Count the model over the `text` column (binary) of all rows."""
    spark = texts.sparkSession
    model = _count_words(texts, Model(array_folder(spark, "ngrams"), shard_count(texts, SHARD_BYTES)))
    release_shuffles(spark)
    _count_runs(texts, model)
    release_shuffles(spark)
    return _with_discounts(spark, model)


def _interpolated(counts: np.ndarray, discounts: tuple[float, ...], context: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probability after a context with the given `STATS`; after one never seen, the lower order's."""
    total, types, n1, n2 = context.T
    backoff = np.stack([n1, n2, types - n1 - n2], axis=1) @ np.array(discounts)
    return np.where(total > 0, (_discounted(counts, discounts) + backoff * lower) / np.maximum(total, 1), lower)


def score_texts(texts, model: Model) -> pd.DataFrame:
    """n_tokens, n_known, base_score (add-one unigrams) and score of each text."""
    out = []
    for hashes, codes, sizes in chunks(texts):
        number, often = model.lookup(hashes)
        base = np.log10((often + 1) / (model.tokens + model.words + 1))
        words, pairs, triples = model.discounts
        around = model.stats(number, "around", 1 + len(STATS))
        single = model.word_backoff / (model.words + 1) + _discounted(around[:, 0], words) / max(model.pair_types, 1)

        two, one = _history(codes, sizes)
        number = np.append(number, -1)
        first, middle, last = number[two], number[one], number[codes]
        seen = np.flatnonzero((middle >= 0) & (last >= 0))
        pair = np.zeros((len(codes), 1 + len(STATS)), np.int64)
        homes = model.home(middle[seen], often[one[seen]], _key(last[seen]))
        pair[seen] = model.find("pairs", _key(middle[seen], last[seen]), homes, 1 + len(STATS))
        # The pair before a token is the one that ended a token earlier.
        after_pair = np.roll(pair[:, 1:], 1, axis=0)
        after_pair[two < 0] = 0
        seen = np.flatnonzero((after_pair[:, 0] > 0) & (pair[:, 0] > 0))
        triple = np.zeros(len(codes), np.int64)
        a, b, c = first[seen], middle[seen], last[seen]
        triple[seen] = model.find("triples", _key(a, b, c), model.home(b, often[one[seen]], _key(a, c)))
        by_word = _interpolated(pair[:, 0], pairs, around[one, 1:], single[codes])
        chosen = np.log10(_interpolated(triple, triples, after_pair, by_word))

        starts = np.cumsum(sizes) - sizes
        sums = [np.add.reduceat(x, starts) for x in ((often[codes] > 0).astype(np.int64), base[codes], chosen)]
        out.append(pd.DataFrame({"n_tokens": sizes, "n_known": sums[0], "base_score": sums[1], "score": sums[2]}))
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame({n: [] for n in ("n_tokens", "n_known", "base_score", "score")})


def language_model(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text under a model of the texts not `held_out` (an
    expression of doc_id).

    A null text counts as empty and consists of its end token. Repeated rows are counted
    and scored each. Words never seen in training share a small reserve. Columns other
    than doc_id and text are not read. An empty table gives an empty result.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score,
    perplexity.
    """
    docs = docs.select("doc_id", held_out.alias("held_out"), F.col("text").cast("binary").alias("text"))
    model = fit(docs.where(~F.col("held_out")).select("text"))

    @F.pandas_udf("struct<n_tokens: long, n_known: long, base_score: double, score: double>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield score_texts(texts, model)

    found = docs.select("doc_id", "held_out", score("text").alias("s"))
    return found.select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "s.base_score", "s.score", F.pow(F.lit(10.0), -F.col("s.score") / F.col("s.n_tokens")).alias("perplexity"),
    )
