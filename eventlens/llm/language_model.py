"""Bigram language model in a log-frequency Bloom filter.

The counts of all words and word pairs of the training texts are quantised to
powers of two: an n-gram seen ``c`` times puts the items (n-gram, 1) to
(n-gram, 1 + floor(log2 c)) into a Bloom filter.  Scoring probes level after
level until one is missing, which gives the count back within a factor of two,
and smooths the pair frequency with the word frequency.

The filter grows with the number of n-grams and is built in regions, one per
range of hash values, so no task sees all n-grams.  A filter of moderate size is
sent to the workers.  A larger one stays in a table: the n-grams of the scored
texts go to their regions, and the levels found there come back to the texts.
Exact word counts, needed for the unigram baseline, never leave Spark's tables
except for a bounded list of the most frequent words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventlens.llm.common import read_table, settle, small_batches, text_bytes
from eventlens.llm.language_id import remainder

END = b"\n"                       # no word holds a blank, so none equals the end mark
BROADCAST_BYTES = 128 << 20       # a larger filter is probed where its regions are
BITS_PER_ITEM = 12
PROBES = 3
FREQUENT_WORDS = 200_000
_LONGEST_FREQUENT = 64
_PAIR_WEIGHT = 0.7
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) words of a text and the end mark."""
    words = text.lower().split()
    words.append(END)
    return words


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def _stir(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _pairs(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of every word with the one before it; the first word of each text
    follows the end mark."""
    before = np.empty_like(hashes)
    before[1:] = hashes[:-1]
    before[starts] = np.uint64(xxh64_intdigest(END))
    return _stir(before * _MIX + hashes)


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of all word pairs, and where each text starts."""
    words, starts = [], []
    for text in text_bytes(texts):
        starts.append(len(words))
        words += words_of(text)
    hashes, starts = _hashes(words), np.array(starts)
    return hashes, _pairs(hashes, starts), starts


def _slots(items: np.ndarray, level: int, probe: int, bits: int | np.ndarray) -> np.ndarray:
    """Bit positions inside a region of ``bits`` bits for one level and probe of
    each n-gram."""
    step = np.uint64((level * PROBES + probe + 1) * 0xD6E8FEB86659FD93 & (2**64 - 1))
    return (_stir(items + step) >> np.uint64(32)) * np.uint64(bits) >> np.uint64(32)


class CountFilter:
    """Quantised n-gram counts in some of ``regions`` bit arrays, chosen by the top
    bits of an n-gram's hash.  Each array has its own size and highest level."""

    def __init__(self, regions: int, parts: Iterable[tuple[int, int, bytes]]):
        self.shift = np.uint64(65 - regions.bit_length())
        self.starts, self.bits = np.zeros(regions, np.uint64), np.zeros(regions, np.uint64)
        self.top = np.zeros(regions, np.int64)
        self.data, size = [], 0
        for region, top, data in parts:
            self.starts[region], self.bits[region], self.top[region] = size * 8, len(data) * 8, top
            self.data.append(np.frombuffer(data, np.uint8))
            size += len(data)
        self.data = np.concatenate(self.data) if self.data else np.zeros(0, np.uint8)

    def level(self, items: np.ndarray) -> np.ndarray:
        """The highest level up to which an n-gram's items are all present."""
        found, alive = np.zeros(len(items), np.uint8), np.arange(len(items))
        region = (items >> self.shift).astype(np.int64)
        for level in range(int(self.top.max())):
            alive = alive[self.top[region[alive]] > level]
            for probe in range(PROBES):
                here = region[alive]
                at = self.starts[here] + _slots(items[alive], level, probe, self.bits[here])
                alive = alive[(self.data[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            found[alive] = level + 1
        return found


def _region_bytes(items: np.ndarray, counts: np.ndarray) -> tuple[int, bytes]:
    """The highest level of a region and its bits, as many as its items need."""
    level_of = np.frexp(counts.astype(np.float64))[1]             # 1 + floor(log2 c)
    flags = np.zeros(-(-int(level_of.sum()) * BITS_PER_ITEM // 64) * 64, bool)
    top = int(level_of.max())
    for level in range(top):
        for probe in range(PROBES):
            flags[_slots(items[level_of > level], level, probe, len(flags))] = True
    return top, np.packbits(flags, bitorder="little").tobytes()


def word_counts(texts: DataFrame) -> DataFrame:
    """(word: binary, n) over all rows of a one-column table of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 16 << 20):
            counts: Counter = Counter()
            for text in text_bytes(batch.column(0)):
                counts.update(words_of(text))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()),
                                              pa.array(counts.values(), pa.int64())], ["word", "n"])

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def region_count(tokens: int) -> int:
    """A power of two that grows with the training texts, so that each region is
    counted in the memory of one task."""
    return 1 << max(4, math.ceil(math.log2(max(tokens, 1) / 2e6 + 1)))


def filter_regions(texts: DataFrame, regions: int) -> DataFrame:
    """Count every word and word pair of ``texts`` and keep them in a filter:
    (region, top: highest level, data: bits), without regions that hold nothing."""
    shift = np.uint64(65 - regions.bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 16 << 20):
            words, pairs, _ = _hashed(batch.column(0))
            items, counts = np.unique(np.concatenate((words, pairs)), return_counts=True)
            edges = np.searchsorted(items >> shift, np.arange(regions + 1, dtype=np.uint64))
            rows = []
            for region, (a, b) in enumerate(zip(edges, edges[1:])):
                many = counts[a:b] > 1
                if b > a:                                         # most n-grams occur once here
                    rows.append((region, items[a:b][~many].tobytes(), items[a:b][many].tobytes(),
                                 counts[a:b][many].astype(np.int64).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                ["region", "once", "many", "counts"])

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        once, many = (np.frombuffer(b"".join(group[c]), np.uint64) for c in ("once", "many"))
        counts = np.frombuffer(b"".join(group["counts"]), np.int64)
        items, at = np.unique(np.concatenate((once, many)), return_inverse=True)
        total = np.bincount(at, np.concatenate((np.ones(len(once)), counts)), len(items))
        top, data = _region_bytes(items, total)
        return pd.DataFrame({"region": [group["region"].iloc[0]], "top": [top], "data": [data]})

    return (texts.mapInArrow(run, "region int, once binary, many binary, counts binary")
            .groupBy("region").applyInPandas(fill, "region int, top int, data binary"))


def _scores(word: np.ndarray, pair: np.ndarray, end: int, starts: np.ndarray, vocabulary: int) -> np.ndarray:
    """log10 probability of each text from the levels of its words, of its word
    pairs and of the end mark."""
    middle = np.r_[0.0, 1.5 * 2.0 ** np.arange(64) - 0.5]          # mean count at each level
    single = middle[word]
    before = np.empty_like(single)
    before[1:] = single[:-1]
    before[starts] = middle[end]
    share = np.minimum(middle[pair] / np.maximum(before, 1), 1)
    weight = np.where(before > 0, _PAIR_WEIGHT, 0)
    alone = np.minimum((single + 1) / vocabulary, 1)
    return np.add.reduceat(np.log10(weight * share + (1 - weight) * alone), starts)


def scores_by_region(rows: DataFrame, filters: DataFrame, regions: int, vocabulary: int,
                     copies: int = 1) -> DataFrame:
    """(row, score) of each text of ``rows`` (row, id, text), by a filter of any size.

    Each batch of texts sends its distinct n-grams to their regions and gets one
    level for each back, in order of the hashes.  ``rows`` must be settled, so
    that it falls into the same batches both times.  Each region is kept in
    ``copies`` places, among which the batches are dealt.
    """
    shift = np.uint64(65 - regions.bit_length())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 16 << 20):
            words, pairs, _ = _hashed(batch.column(2))
            items = np.unique(np.concatenate((words, pairs)))
            edges = np.searchsorted(items >> shift, np.arange(regions + 1, dtype=np.uint64))
            parts = [(r, items[a:b].tobytes()) for r, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
            first = batch.column(0)[0].as_py()
            yield pa.RecordBatch.from_arrays(
                [pa.array([first] * len(parts), pa.int64()), pa.array([r for r, _ in parts], pa.int32()),
                 pa.array([i for _, i in parts], pa.binary())], ["batch", "region", "items"])

    def probe(asked: pa.Table, held: pa.Table) -> pa.Table:
        grams = CountFilter(regions, zip(*(held[c].to_pylist() for c in ("region", "top", "data"))))
        levels = [grams.level(np.frombuffer(items.as_py(), np.uint64)).tobytes() for items in asked["items"]]
        return pa.table({"batch": asked["batch"], "region": asked["region"], "levels": pa.array(levels, pa.binary())})

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 16 << 20):
            first = pa.array([batch.column(0)[0].as_py()] * batch.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([first, batch.column(0), batch.column(2)], ["batch", "row", "text"])

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        texts = texts.sort_by("row").combine_chunks()
        words, pairs, starts = _hashed(pa.concat_arrays(texts["text"].chunks))
        items = np.unique(np.concatenate((words, pairs)))
        levels = np.frombuffer(b"".join(found.sort_by("region")["levels"].to_pylist()), np.uint8)
        if len(levels) != len(items):
            raise ValueError(f"{len(levels)} levels for {len(items)} n-grams: the texts changed between two reads")
        word, pair, end = (levels[np.searchsorted(items, x)] for x in (words, pairs, _hashes([END])))
        return pa.table({"row": texts["row"], "score": _scores(word, pair, end[0], starts, vocabulary)})

    place = F.pmod(F.xxhash64("batch"), F.lit(copies)).cast("int").alias("place")
    asked = rows.mapInArrow(ask, "batch long, region int, items binary").select("*", place)
    held = filters.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("place"))
    found = (asked.groupBy("region", "place").cogroup(held.groupBy("region", "place"))
             .applyInArrow(probe, "batch long, region int, levels binary"))
    return (rows.mapInArrow(name, "batch long, row long, text string").groupBy("batch")
            .cogroup(found.groupBy("batch")).applyInArrow(score, "row long, score double"))


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id",
                text_col: str = "text", broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Score every whole text of ``docs`` by a model of the texts of ``training``.

    Returns id, n_tokens, n_known, train_tokens, base_score (add-one unigrams
    from exact counts) and score (the filter's smoothed bigrams), both log10
    probabilities of the text.  Null texts count as empty and hold only the end
    mark, in training too; rows are scored one by one, whether or not ids repeat;
    without training texts every word is unknown.  ``broadcast_bytes`` only
    decides how the filter is read, not what it holds.
    """
    spark = docs.sparkSession
    texts = training.select(text_col)
    counts = settle(word_counts(texts))
    tokens, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    vocabulary, regions = tokens + distinct + 1, region_count(tokens)
    filters = settle(filter_regions(texts, regions))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).alias("text"))
    grams = by_region = None
    if (filters.agg(F.sum(F.octet_length("data"))).first()[0] or 0) <= broadcast_bytes:
        grams = CountFilter(regions, filters.toLocalIterator())
    else:
        rows = settle(rows)
        size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        by_region = scores_by_region(rows, filters, regions, vocabulary, 1 + size // (16 * tokens))
    # At most FREQUENT_WORDS short words; all others are looked up by a join.
    frequent = (counts.where(F.octet_length("word") <= _LONGEST_FREQUENT)
                .orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS))
    shared = spark.sparkContext.broadcast((grams, frequent.toArrow()))
    unseen = math.log10(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, lookup = shared.value
        logs = {word: math.log10(n + 1) for word, n in zip(*(c.to_pylist() for c in lookup.columns))}
        end = grams.level(_hashes([END]))[0] if grams else 0
        for batch in small_batches(batches):
            words, starts, rare = [], [], []
            summary = []
            for row, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(2))):
                own = words_of(text)
                starts.append(len(words))
                words += own
                base = known = 0
                for word, n in Counter(own).items():
                    if (log := logs.get(word)) is None:
                        rare.append((row, word, n))
                    else:
                        base, known = base + n * log, known + n
                summary.append((len(own), known, base))
            score = [None] * len(summary)
            if grams:
                hashes, starts = _hashes(words), np.array(starts)
                unique, at = np.unique(hashes, return_inverse=True)
                score = _scores(grams.level(unique)[at], grams.level(_pairs(hashes, starts)), end, starts, vocabulary)
            length, known, base = zip(*summary)
            rows, rare_words, times = zip(*rare) if rare else ((), (), ())
            none = [None] * len(rare)
            keys = [END + str(r).encode() for r in batch.column(0).to_pylist()]   # no word is like these
            yield pa.RecordBatch.from_arrays(
                [pa.array([*batch.column(0).to_pylist(), *rows], pa.int64()),
                 pa.array([*batch.column(1).to_pylist(), *none], pa.int64()),
                 pa.array([*keys, *rare_words], pa.binary()), pa.array([*[0] * len(keys), *times], pa.int64()),
                 pa.array([*length, *none], pa.int64()), pa.array([*known, *none], pa.int64()),
                 pa.array([*map(float, base), *none], pa.float64()), pa.array([*score, *none], pa.float64())],
                ["row", "id", "word", "times", "n_tokens", "known", "base", "score"])

    parts = rows.mapInArrow(run, "row long, id long, word binary, times long, n_tokens long, known long, "
                                 "base double, score double").join(counts, "word", "left")
    if by_region:
        parts = parts.unionByName(by_region, allowMissingColumns=True)
    seen = F.coalesce(F.col("n"), F.lit(0))
    return (parts.groupBy("row").agg(
        F.max("id").alias(id_col), F.max("n_tokens").alias("n_tokens"),
        (F.sum("known") + F.sum(F.when(seen > 0, F.col("times")).otherwise(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.sum("base") + F.sum(F.col("times") * F.log10(seen + 1)) - F.max("n_tokens") * unseen).alias("base_score"),
        F.max("score").alias("score")).drop("row"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model scores of all documents, learnt from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(remainder("doc_id", 7) == 2, F.lit(False))
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
