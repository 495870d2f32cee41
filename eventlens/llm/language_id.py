"""Language identification with string kernels.

Two texts are as similar as the sets of letter n-grams they contain (lengths
one to three together, the blended spectrum), whatever the n-grams' counts.
Landmark texts turn that kernel into features (Nystroem), and a ridge regression
per language separates it from the rest.  The landmark products and the
regression weights multiply into one matrix, so scoring a batch of texts is a
single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import read_table, text_bytes

UNKNOWN = "und"
SLOTS = 1 << 15              # n-grams are hashed to this many presence flags
TEXTS_PER_LANGUAGE = 1000    # bounds of the training sample
TEXTS_IN_ALL = 20_000
LANDMARKS_PER_LANGUAGE = 64
LANDMARKS_IN_ALL = 512
RIDGE = 1e-2
_BLANK = ord(" ")


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """Lower-case code point of every letter; a blank for everything else."""
    table = np.full(0x110000, _BLANK, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def presence(text: bytes) -> np.ndarray | None:
    """Flags of the n-grams a text contains, or None if it has no letter."""
    codes = _folded()[np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    if not (codes != _BLANK).any():
        return None
    flags = np.zeros(SLOTS, bool)
    gram = np.zeros(len(codes) + 2, np.uint32)
    padded = np.concatenate(([_BLANK], codes, [_BLANK])).astype(np.uint32)
    for length in range(3):
        gram = gram[:len(padded) - length] * np.uint32(0x01000193) + padded[length:]
        flags[(gram * np.uint32(0x9E3779B1)) >> np.uint32(17)] = True
    return flags


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray      # SLOTS x languages

    def score(self, flags: np.ndarray) -> np.ndarray:
        rows = flags.astype(np.float32)
        return (rows @ self.weights) / np.sqrt(rows.sum(axis=1, keepdims=True))


def _unpacked(packed: np.ndarray) -> np.ndarray:
    """Presence flags scaled to length one."""
    rows = np.unpackbits(packed, axis=1).astype(np.float32)
    return rows / np.sqrt(rows.sum(axis=1, keepdims=True))


def fit(packed: np.ndarray, languages: list[str]) -> LanguageModel:
    """Fit on packed presence flags (texts x SLOTS / 8 bytes) and the language of
    each text.  Flags are unpacked a few hundred texts at a time."""
    names, target = np.unique(np.array(languages, object).astype(str), return_inverse=True)
    per_language = max(1, min(LANDMARKS_PER_LANGUAGE, LANDMARKS_IN_ALL // len(names)))
    marks = np.concatenate([np.flatnonzero(target == k)[:per_language] for k in range(len(names))])
    landmarks = _unpacked(packed[marks])
    values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
    useful = values > 1e-6 * values.max()
    root = vectors[:, useful] / np.sqrt(values[useful])
    features = np.concatenate([_unpacked(packed[i:i + 256]) @ landmarks.T
                               for i in range(0, len(packed), 256)]) @ root
    solved = np.linalg.solve(features.T @ features + RIDGE * np.eye(features.shape[1]),
                             features.T @ np.eye(len(names))[target])
    return LanguageModel([str(n) for n in names], landmarks.T @ (root @ solved).astype(np.float32))


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from a sample of at most about ``texts_per_language`` labelled texts
    per language (fewer with very many languages), chosen by a hash of the id.
    None if no text has a label."""
    labelled = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = labelled.groupBy(lang_col).count().collect()         # one row per language
    if not counts:
        return None
    spark, wanted = labelled.sparkSession, min(texts_per_language, TEXTS_IN_ALL / len(counts))
    shares = spark.createDataFrame([(c[0], min(1.0, wanted / c[1])) for c in counts],
                                   "of string, share double")
    place = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / float(1 << 30)
    sample = (labelled.select(id_col, text_col, lang_col).join(F.broadcast(shares), F.col(lang_col) == F.col("of"))
              .where(place < F.col("share")).select(id_col, text_col, lang_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [None if (f := presence(t)) is None else np.packbits(f).tobytes()
                      for t in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary()), batch.column(2)],
                                             ["id", "flags", "lang"])

    rows = sorted((r for r in sample.select(F.col(id_col).cast("long"), text_col, lang_col)
                   .mapInArrow(run, "id long, flags binary, lang string").collect() if r["flags"]),
                  key=lambda r: (r["lang"], r["id"]))
    if not rows:
        return None
    packed = np.frombuffer(b"".join(r["flags"] for r in rows), np.uint8).reshape(len(rows), SLOTS // 8)
    return fit(packed, [r["lang"] for r in rows])


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text",
             carry: list[str] | None = None) -> DataFrame:
    """Add lang_pred and score (0 to 1) to the ``carry`` columns (default: all).

    Every whole text is read.  Null texts, texts without a letter and, without a
    model, all texts are ``und`` with score 0.  Columns already named like the
    two added ones are replaced.
    """
    carry = [c for c in (docs.columns if carry is None else carry) if c not in ("lang_pred", "score")]
    schema = docs.select(*carry).schema.add("lang_pred", "string").add("score", "double")
    shared = docs.sparkSession.sparkContext.broadcast(model)      # SLOTS x languages floats

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                names, scores = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
                flags = [presence(t) for t in text_bytes(part.column(part.num_columns - 1))] if model else []
                known = [i for i, f in enumerate(flags) if f is not None]
                if known:
                    result = model.score(np.stack([flags[i] for i in known]))
                    for i, best, value in zip(known, result.argmax(axis=1), result.max(axis=1)):
                        names[i], scores[i] = model.languages[best], min(max(float(value), 0.0), 1.0)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(names, pa.string()), pa.array(scores)],
                    names=schema.names)

    return docs.select(*carry, F.col(text_col).alias("text to read")).mapInArrow(run, schema)


def remainder(id_col: str, parts: int) -> Column:
    """crc32 of the id's decimal text, modulo ``parts``: the split into folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents, learnt from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(remainder("doc_id", 3) == 1, F.lit(False))
    model = train(docs.where(~held_out))
    return identify(docs, model, carry=["doc_id"]).select("doc_id", held_out.alias("held_out"),
                                                         "lang_pred", "score")
