"""Byte-level BPE encoding and decoding of whole texts.

A piece of text starts as a doubly linked list of byte symbols.  A priority
queue holds every adjacent pair that has a merge rank; the lowest rank merges
first, and queue entries whose symbols have changed meanwhile are skipped.
Decoding concatenates the vocabulary strings of the ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import read_table, small_batches, text_bytes

VOCABULARY = "byte_bpe_50k.json"
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_CACHED_PIECES = 400_000


def byte_of_letter() -> dict[str, int]:
    """Vocabulary files write each byte as one visible character: printable
    Latin-1 bytes as themselves, the others as characters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder of one vocabulary file (its JSON text)."""

    def __init__(self, file_text: str):
        content = json.loads(file_text)
        letters, vocabulary = byte_of_letter(), content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        self.strings = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, number in vocabulary.items():
            self.strings[number] = bytes(letters[c] for c in token) if all(
                c in letters for c in token) else token.encode()
        for token, number in self.special.items():
            self.strings[number] = token.encode()
        by_string = {letter: vocabulary[letter] for letter in letters if letter in vocabulary}
        self.byte_ids = [by_string[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.merges = {}
        for rank, pair in enumerate(content["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]
        self.split_special = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None
        self.cache: dict[str, bytes] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to a list of byte symbols."""
        merges, end = self.merges, len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(found[0], i, symbols[i], symbols[i + 1], found[1]) for i in range(end - 1)
                 if (found := merges.get((symbols[i], symbols[i + 1])))]
        heapify(queue)
        while queue:
            _, i, left, right, joined = heappop(queue)
            j = after[i]
            if symbols[i] != left or j == end or symbols[j] != right:
                continue                                          # stale
            symbols[i], symbols[j] = joined, -1
            after[i] = j = after[j]
            if j < end:
                before[j] = i
                if found := merges.get((joined, symbols[j])):
                    heappush(queue, (found[0], i, joined, symbols[j], found[1]))
            h = before[i]
            if h >= 0 and (found := merges.get((symbols[h], joined))):
                heappush(queue, (found[0], h, symbols[h], joined, found[1]))
        return [s for s in symbols if s >= 0]

    def _piece(self, piece: str) -> bytes:
        ids = self.merge([self.byte_ids[b] for b in piece.encode()])
        if len(self.cache) >= _CACHED_PIECES:
            self.cache.clear()
        packed = self.cache[piece] = np.array(ids, np.int32).tobytes()
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Token ids (int32) of a text; special tokens in it are recognised."""
        cached, packed = self.cache.get, []
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                packed.append(np.int32(self.special[part]).tobytes())
            else:
                packed += [cached(p) or self._piece(p) for p in _PIECE.findall(part)]
        return np.frombuffer(b"".join(packed), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(file_text: str) -> BytePairCodec:
    return BytePairCodec(file_text)


def encode_texts(docs: DataFrame, vocabulary_path: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns (id, token_ids: array<int>, decoded: string) per row.  Null texts
    count as empty and have no tokens; other columns are ignored.
    ``vocabulary_path`` is read on the driver (default: the byte-level vocabulary
    in the folder TOKENIZER_DIR names) and sent to the workers once.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())   # one vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content.value)
        for batch in small_batches(batches):
            ids = [codec.encode(t.decode("utf-8", "replace")) for t in text_bytes(batch.column(1))]
            ends = np.cumsum([0] + [len(i) for i in ids], dtype=np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, ids[0][:0]])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), tokens, pa.array([codec.decode(i) for i in ids], pa.string())],
                ["id", "token_ids", "decoded"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "id long, token_ids array<int>, decoded string")
            .withColumnRenamed("id", id_col))


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the round trip."""
    return encode_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
