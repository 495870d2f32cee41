"""Licence detection with ordered signature rules.

A text is reduced to its words.  Each rule's pattern runs only where its keyword
occurs; detections are then settled by priority: one that lies inside the span
of a higher-ranked detection is suppressed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import read_table, small_batches, text_bytes
from eventlens.llm.license_rules import RULES

#: Phrases that always count, whatever the rules make of their surroundings.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache",
           "cc by": "cc-by", "mit license": "mit"}

# Digits, letters (lower-cased) and all non-ASCII bytes belong to words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                    for c in range(256))


class Detection(NamedTuple):
    start: int        # byte offsets in the blank-joined words
    end: int
    rank: int         # position of the rule, lower wins
    label: str


@lru_cache(maxsize=1)
def _compiled() -> tuple[list, list]:
    """Rules grouped by keyword, and the phrases, as byte patterns of whole words."""
    def whole(pattern: str) -> re.Pattern:
        return re.compile(rb"(?<![^ ])(?:" + pattern.encode() + rb")(?![^ ])")

    rules = [(keyword.encode(), rank, label, whole(pattern)) for rank, (label, keyword, pattern) in
             enumerate(line.split(" ", 2) for line in RULES.strip().splitlines())]
    rules.sort(key=lambda r: (r[0], r[1]))
    by_keyword = [(k, [r[1:] for r in own]) for k, own in groupby(rules, key=lambda r: r[0])]
    return by_keyword, [(p.encode(), label, whole(p)) for p, label in PHRASES.items()]


def detect(line: bytes) -> list[Detection]:
    """Detections in blank-joined words that no higher-ranked one contains."""
    found = [Detection(m.start(), m.end(), rank, label)
             for keyword, rules in _compiled()[0] if keyword in line
             for rank, label, pattern in rules for m in pattern.finditer(line)]
    kept: list[Detection] = []
    furthest: list[tuple[int, int, int]] = []       # (start, end, rank) that may still contain others
    for d in sorted(found, key=lambda d: (d.start, -d.end, d.rank)):
        furthest = [f for f in furthest if f[1] > d.start]
        if not any(f[1] >= d.end and f[2] < d.rank for f in furthest):
            kept.append(d)
        furthest.append((d.start, d.end, d.rank))
    # Equal spans are sorted by rank, so the winner always comes first; a wider
    # span that ranks lower gives way to the higher-ranked one inside it.
    return [d for i, d in enumerate(kept) if not any(o.rank < d.rank and o.end <= d.end
                                                     for o in _starting_inside(kept, i))]


def _starting_inside(kept: list[Detection], i: int) -> Iterator[Detection]:
    """The detections after number ``i`` that start before it ends."""
    for j in range(i + 1, len(kept)):
        if kept[j].start >= kept[i].end:
            return
        yield kept[j]


def scan_text(text: bytes) -> dict:
    """Word count, phrase places and labels of one text."""
    words = text.translate(_WORD_BYTES).split()
    line = b" ".join(words)
    places = [(m.start(), label) for phrase, label, pattern in _compiled()[1] if phrase in line
              for m in pattern.finditer(line)]
    detections = detect(line)
    starts = sorted(line.count(b" ", 0, at) for at in {min(places)[0], max(places)[0]}) if places else []
    base = {label for _, label in places}
    covered = sum(line.count(b" ", d.start, d.end) + 1 for d in detections)
    return {"n_words": len(words), "n_base": len(places),
            "first_word": starts[0] if starts else None, "last_word": starts[-1] if starts else None,
            "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(base | {d.label for d in detections})),
            "score": 1 - 0.5 ** (len(places) + covered / 4)}


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scan every whole text for licences.

    Returns id, n_words, n_base (places of the fixed phrases), first_word and
    last_word (where the first and last of them start, in words from 0), base_labels
    (theirs), labels (all, distinct and sorted) and a score that rises from 0 to 1
    with the amount of licence text.  Null and empty texts have no words and score
    0; rows are scanned one by one; other columns are ignored.
    """
    fields = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
        columns = [f.split() for f in fields.split(", ")]
        for batch in small_batches(batches):
            rows = [scan_text(t) for t in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([r[name] for r in rows], kinds[kind]) for name, kind in columns]],
                ["id", *[name for name, _ in columns]])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id long, {fields}").withColumnRenamed("id", id_col))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence scan of all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
