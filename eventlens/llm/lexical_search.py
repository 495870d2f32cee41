"""Ranked word search over an inverted index, by Block-Max MaxScore.

Documents are indexed in segments.  A segment holds one list of postings per term,
cut into blocks; each block knows the highest share any of its documents can get,
and each list the highest of all its blocks.  For a query, lists are read from the
highest possible score down.  Once all lists left together cannot lift a new
document into the best ``k``, they only refine the documents found so far, and a
document whose block cannot lift it far enough is given up before the block is
unpacked.  Every segment returns its best ``k``, which are then merged.

Scores are whole numbers.  With N documents that have a term, L terms in them all,
n in a document, f documents holding a term and t places of it in a document, a
term gives ``floor(1000 ln((2N + 2) / (2f + 1))) * (10^9 t div (1000 t + 20 m))``
where ``m = 50 + 50 n N div L``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.common import (new_folder, read_table, remove_folder, settle, small_batches, store, text_bytes)

BEST = 50
BLOCK = 64
SEGMENT_TERMS = 3_000_000
SEGMENT_DOCS = 1 << 16
ITEMS_AT_ONCE = 1000
BROADCAST_TERMS = 200_000

#: Letters, digits and all beyond ASCII belong to terms; A to Z count as lower case.
_KEPT = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
_BLOCKS = np.dtype([("first", "<u4"), ("most", "<u4"), ("at", "<u4"), ("doc_width", "u1"), ("count_width", "u1")])


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, repeats included."""
    return text.translate(_KEPT).split()


def _share(count: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    return 10**9 * count // (1000 * count + 20 * penalty)


def _width(most: np.ndarray) -> np.ndarray:
    return np.select([most < 1 << 8, most < 1 << 16], [1, 2], 4)


def _slices(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column whose rows are the slices of ``values`` that end at ``ends``."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def pack_segment(doc_ids: np.ndarray, sizes: np.ndarray, words: np.ndarray, vocabulary: list[bytes],
                 documents: int, terms: int) -> pa.RecordBatch:
    """One row per term, and one with an empty term for the documents themselves.
    ``words`` holds the term numbers of all documents one after the other."""
    order = np.argsort(doc_ids, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    penalty = 50 + 50 * sizes[order] * documents // terms

    keys = words.astype(np.int64) * len(order) + np.repeat(place, sizes)
    keys.sort()
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    count = np.diff(np.append(start, len(keys)))
    term, doc = np.divmod(keys[start], len(order))
    share = _share(count, penalty[doc])

    lists = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]]))
    held = np.diff(np.append(lists, len(term)))
    within = np.arange(len(term)) - np.repeat(lists, held)
    blocks = np.flatnonzero(within % BLOCK == 0)
    length = np.diff(np.append(blocks, len(term)))
    of = np.repeat(np.arange(len(blocks)), length)
    away = doc - doc[blocks][of]
    table = np.zeros(len(blocks), _BLOCKS)
    table["first"], table["most"] = doc[blocks], np.maximum.reduceat(share, blocks)
    table["doc_width"] = doc_width = _width(np.maximum.reduceat(away, blocks))
    table["count_width"] = count_width = _width(np.maximum.reduceat(count, blocks))
    end = np.cumsum(length * (doc_width + count_width))
    begin = end - length * (doc_width + count_width)
    last_block = np.append(np.searchsorted(blocks, lists[1:]), len(blocks))
    list_end = end[last_block - 1]
    table["at"] = begin - np.repeat(np.concatenate([[0], list_end[:-1]]), np.diff(np.append(0, last_block)))

    packed = np.zeros(end[-1], np.uint8)
    step = within % BLOCK
    for values, width, base in ((away, doc_width, begin), (count, count_width, begin + length * doc_width)):
        at, wide = base[of] + step * width[of], width[of]
        for byte in range(int(width.max())):
            some = wide > byte
            packed[at[some] + byte] = values[some] >> 8 * byte & 255

    names = pa.array([vocabulary[t] for t in term[lists]], pa.binary()).cast(pa.string())
    own = pa.RecordBatch.from_arrays(
        [pa.array([""]), pa.array([len(order)]), pa.array([0]), pa.array([b""]),
         pa.array([np.stack([doc_ids[order], penalty]).astype("<i8").tobytes()])],
        ["term", "docs", "most", "blocks", "postings"])
    rest = pa.RecordBatch.from_arrays(
        [names, pa.array(held), pa.array(np.maximum.reduceat(share, lists)),
         _slices(table.view(np.uint8), last_block * _BLOCKS.itemsize), _slices(packed, list_end)],
        ["term", "docs", "most", "blocks", "postings"])
    return pa.Table.from_batches([own, rest]).combine_chunks().to_batches()[0]


class Postings:
    """One term's list within a segment."""

    def __init__(self, docs: int, most: int, blocks: bytes, postings: bytes):
        self.docs, self.most = docs, most
        self.blocks = np.frombuffer(blocks, _BLOCKS)
        self.first = self.blocks["first"].astype(np.int64)
        self.packed = np.frombuffer(postings, np.uint8)
        self.whole: tuple[np.ndarray, np.ndarray] | None = None

    def unpack(self, chosen: np.ndarray, penalty: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(documents in ascending order, their shares) of the chosen blocks."""
        table = self.blocks[chosen]
        length = np.where(chosen == len(self.blocks) - 1, self.docs - (len(self.blocks) - 1) * BLOCK, BLOCK)
        of = np.repeat(np.arange(len(chosen)), length)
        step = np.arange(len(of)) - np.repeat(np.cumsum(length) - length, length)
        begin, found = table["at"].astype(np.int64), []
        for width, base in ((table["doc_width"], begin), (table["count_width"], begin + length * table["doc_width"])):
            wide = width.astype(np.int64)[of]
            at, value = base[of] + step * wide, np.zeros(len(of), np.int64)
            for byte in range(int(width.max(initial=0))):
                some = wide > byte
                value[some] |= self.packed[at[some] + byte].astype(np.int64) << 8 * byte
            found.append(value)
        doc = found[0] + self.first[chosen][of]
        return doc, _share(found[1], penalty[doc])

    def all(self, penalty: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.whole is None:
            self.whole = self.unpack(np.arange(len(self.blocks)), penalty)
        return self.whole


def _lowest_of_best(scores: np.ndarray, best: int) -> int:
    return int(np.partition(scores, len(scores) - best)[len(scores) - best]) if len(scores) >= best else 0


def search_segment(lists: list[tuple[int, Postings]], penalty: np.ndarray, best: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """The ``best`` documents (places in the segment) and scores for one query,
    given its (weight, list) pairs; equal scores by ascending place."""
    lists = sorted((x for x in lists if x[0] > 0), key=lambda x: -x[0] * x[1].most)
    bounds = np.array([weight * found.most for weight, found in lists] + [0], np.int64)
    left = np.cumsum(bounds[::-1])[::-1]                # of this list and all after it
    total, bar, essential = np.zeros(len(penalty), np.int64), 0, 0
    while essential < len(lists) and left[essential] >= bar:
        weight, found = lists[essential]
        doc, share = found.all(penalty)
        total[doc] += weight * share
        essential += 1
        if left[0] - left[essential] >= left[essential]:           # before, no bar can be high enough
            bar = _lowest_of_best(total, best)
    doc = np.flatnonzero(total)
    score = total[doc]
    for i in range(essential, len(lists)):
        weight, found = lists[i]
        hopeful = score + left[i] >= bar
        doc, score = doc[hopeful], score[hopeful]
        block = np.searchsorted(found.first, doc, "right") - 1
        most = np.where(block < 0, 0, found.blocks["most"][block].astype(np.int64))
        hopeful = score + weight * most + left[i + 1] >= bar
        doc, score, block = doc[hopeful], score[hopeful], block[hopeful]
        near, share = found.whole or found.unpack(np.unique(block[block >= 0]), penalty)
        if len(near):
            at = np.minimum(np.searchsorted(near, doc), len(near) - 1)
            score += np.where(near[at] == doc, weight * share[at], 0)
        bar = max(bar, _lowest_of_best(score, best))
    order = np.lexsort((doc, -score))[:best]
    return doc[order], score[order]


@dataclass
class Index:
    """A written index: its table, and the numbers its shares were made with."""
    table: DataFrame
    documents: int
    terms: int


def build_index(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                segment_terms: int = SEGMENT_TERMS) -> Index:
    """Index every whole text into a new folder.

    Texts that are null or have no term are not found by any search.  Document ids
    are expected to be unique and not null; other columns are ignored; an empty
    table gives an empty index.
    """
    texts = docs.select(F.col(id_col).cast("long"), text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes = [len(terms_of(t)) for t in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_pydict({"n": [sum(n > 0 for n in sizes)], "terms": [sum(sizes)]})

    documents, terms = (x or 0 for x in texts.mapInArrow(count, "n long, terms long").agg(
        F.sum("n"), F.sum("terms")).first())

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        vocabulary: defaultdict[bytes, int] = defaultdict()
        vocabulary.default_factory = vocabulary.__len__
        ids: list[int] = []
        words: list[np.ndarray] = []

        def segment() -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows = pack_segment(np.array(ids, np.int64), np.array([len(w) for w in words]), np.concatenate(words),
                                list(vocabulary), documents, terms)
            for part in small_batches([rows]):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(part.num_rows, number)), *part.columns],
                                                 ["segment", *part.schema.names])
            number += 1
            for held in (vocabulary, ids, words):
                held.clear()

        held = 0
        for batch in small_batches(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                found = terms_of(text)
                if found:
                    ids.append(doc_id)
                    words.append(np.fromiter(map(vocabulary.__getitem__, found), np.int32, len(found)))
                    held += len(found)
                    if held >= segment_terms or len(ids) == SEGMENT_DOCS:
                        yield from segment()
                        held = 0
        if ids:
            yield from segment()

    rows = texts.mapInArrow(index, "segment long, term string, docs long, most long, blocks binary, postings binary")
    table = store(rows.withColumn("segment", F.struct(F.spark_partition_id().alias("task"), "segment")), folder)
    return Index(table, documents, terms)


def search(index: Index, items: DataFrame, best: int = BEST, id_col: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """The ``best`` documents with a score above 0 for each item's text.

    Returns (item id, rank from 1, doc_id, score); equal scores by ascending
    doc_id.  An item's terms count once each, rows that repeat an item's id add
    their terms, and items without terms have no rows.  All items are searched
    for in every segment, ``ITEMS_AT_ONCE`` of them at a time.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [(i, t.decode()) for i, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)))
                     for t in set(terms_of(text))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in found], pa.int64()), pa.array([t for _, t in found], pa.string())],
                ["item", "term"])

    asked = settle(items.select(F.col(id_col).cast("long"), text_col).where(F.col(id_col).isNotNull())
                   .mapInArrow(split, "item long, term string").distinct())
    groups = -(-asked.select("item").distinct().count() // ITEMS_AT_ONCE)
    wanted = (asked.withColumn("batch", F.pmod(F.xxhash64("item"), F.lit(max(groups, 1))))
              .groupBy("term", "batch").agg(F.sort_array(F.collect_list("item")).alias("items")))    # one batch at most

    few = asked.count() <= BROADCAST_TERMS

    def spread(table: DataFrame) -> DataFrame:
        """Sent to every task only while it is small; else Spark joins by term."""
        return F.broadcast(table) if few else table

    holders = (index.table.join(spread(asked.select("term").distinct()), "term")
               .groupBy("term").agg(F.sum("docs").alias("holders")))
    weight = F.floor(1000 * F.log((F.lit(2 * index.documents + 2)).cast("double") / (2 * F.col("holders") + 1)))
    weighted = wanted.join(holders, "term").select("term", "batch", "items", weight.alias("weight"))
    own = (asked.select(F.pmod(F.xxhash64("item"), F.lit(max(groups, 1))).alias("batch")).distinct()
           .select(F.lit("").alias("term"), "batch", F.array().cast("array<long>").alias("items"),
                   F.lit(0).cast("long").alias("weight")))
    weighted = settle(weighted.union(own))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["term"] == ""
        doc_ids, penalty = np.frombuffer(rows["postings"][own].iloc[0], "<i8").reshape(2, -1)
        queries = defaultdict(list)
        for row in rows[~own].itertuples():
            found = Postings(row.docs, row.most, row.blocks, row.postings)
            for item in row.items:
                queries[item].append((row.weight, found))
        found = [(item, *search_segment(lists, penalty, best)) for item, lists in queries.items()]
        return pd.DataFrame({
            "item": np.repeat(np.array([i for i, _, _ in found], np.int64), [len(d) for _, d, _ in found]),
            "doc_id": doc_ids[np.concatenate([d for _, d, _ in found] or [np.array([], np.int64)])],
            "score": np.concatenate([s for _, _, s in found] or [np.array([], np.int64)])})

    heaps = (index.table.join(spread(weighted), "term")
             .groupBy("segment", "batch").applyInPandas(run, "item long, doc_id long, score long"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (heaps.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select(F.col("item").alias(id_col), "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item, word by word."""
    folder = new_folder(spark, "lexical-index")
    index = build_index(read_table(spark, data_dir, "documents"), folder)
    found = settle(search(index, read_table(spark, data_dir, "benchmark")))
    remove_folder(spark, folder)
    return found
