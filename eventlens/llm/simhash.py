"""SimHash near-duplicate groups, with pigeonring candidate filtering.

A fingerprint is cut into a ring of segments.  If two fingerprints differ in at
most ``max_bits`` bits, then some segment starts a chain in which the first
``l`` consecutive segments together differ in at most ``l * max_bits / segments``
bits, for every ``l``.  The first two chain links are an equi-join key (first
segment equal, second within its budget); the longer chain is a cheap filter
before the full Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventlens.llm.common import read_table, settle, small_batches, text_bytes
from eventlens.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4


def fingerprint(text: bytes, words_per_shingle: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """The 64-bit SimHash of a text: each bit is 1 if more than half of the
    shingle hashes set it.  A text without words has fingerprint zero."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - words_per_shingle + 1, 1)
    stops = ends[words_per_shingle - 1:] if len(words) > words_per_shingle else ends[-1:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, last, 1 << 16):
        hashes = np.fromiter(
            (xxh64_intdigest(line[a:b], seed) for a, b in
             zip(starts[at:min(at + (1 << 16), last)].tolist(), stops[at:at + (1 << 16)].tolist())),
            np.dtype("<u8"))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > last, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint: long holding the 64 bits) for every row, whole texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = [fingerprint(t, words_per_shingle) for t in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))],
                ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(
        run, "id long, fingerprint long")


def _segments(count: int) -> list[tuple[int, int]]:
    """(offset, width) of each ring segment, widths as even as possible."""
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _cut(bits: Column, segment: tuple[int, int]) -> Column:
    offset, width = segment
    return F.shiftrightunsigned(bits, offset).bitwiseAND(F.lit((1 << width) - 1))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of distinct ``fingerprint`` values at most ``max_bits`` apart.

    With ``max_bits + 1`` segments a chain starts with an equal segment, whose
    neighbour differs in at most one bit.  One side is keyed by both segments
    as they are, the other by each allowed variant, so a key has twice the bits
    of a single segment and hot keys stay small.
    """
    ring = _segments(max_bits + 1)
    count = len(ring)
    spare = 2 * max_bits // count          # bits the second chain link may differ in
    exact, variants = [], []
    for i, first in enumerate(ring):
        second = ring[(i + 1) % count]
        head = F.shiftleft(_cut(F.col("fingerprint"), first), second[1])
        tail = _cut(F.col("fingerprint"), second)
        flips = [0] + [1 << bit for bit in range(second[1])] if spare and count > 1 else [0]
        exact.append(F.struct(F.lit(i).alias("start"), head.bitwiseOR(tail).alias("key")))
        variants += [F.struct(F.lit(i).alias("start"),
                              head.bitwiseOR(tail.bitwiseXOR(F.lit(flip))).alias("key"))
                     for flip in flips]
    left = prints.select(F.col("fingerprint").alias("a"), F.inline(F.array(*exact)))
    right = prints.select(F.col("fingerprint").alias("b"), F.inline(F.array(*variants)))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    chains = F.lit(False)
    for i in range(count):
        within, total = F.lit(True), F.lit(0)
        for length in range(1, count):
            total = total + F.bit_count(_cut(differing, ring[(i + length - 1) % count]))
            if length > 2:
                within = within & (total <= length * max_bits // count)
        chains = chains | ((F.col("start") == i) & within)
    # Spark sizes the keyed sides by the fingerprints they come from, up to 70 times too
    # small, and would send one of them to every machine.
    return (left.join(right.hint("merge"), ["start", "key"])
            .where((F.col("a") != F.col("b")) & chains & (F.bit_count(differing) <= max_bits))
            .select("a", "b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words_per_shingle: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most
    ``max_bits`` differing bits.

    Returns (id, fingerprint: 16 hex digits, component_id: the smallest id
    reachable).  Equal fingerprints are compared once, so groups of copies cost
    nothing extra.  Null and blank texts have fingerprint zero and link like any
    other; an empty table gives no rows; other columns are ignored.
    """
    prints = settle(with_fingerprints(docs, id_col, text_col, words_per_shingle))
    groups = settle(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    # Few bytes, but many keys each: dealt out anew, so that every core makes some.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = close_pairs(groups.repartition(tasks), max_bits)
    ends = [groups.select(F.col("fingerprint").alias(side), F.col("first").alias(f"first_{side}"))
            for side in ("a", "b")]
    links = (pairs.join(ends[0], "a").join(ends[1], "b")
             .select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    components = connected_components(links).withColumnRenamed("node", "first")
    labels = groups.join(components, "first", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(labels, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
