"""Token ids of a corpus in compact binary files, ready for training.

Documents are encoded in ascending order of their ids and written as a row of
files.  Ids are stored in one canonical, length-limited Huffman code made from
their counts over the whole corpus.  A file holds the code's lengths and then
blocks that can be decoded on their own; see :mod:`eventlens.llm.huffman`.

File layout, little-endian unless noted: ``MAGIC``; the number of code lengths
(uint32) and the lengths (uint8 each); then for every block its number of
documents, ids, bit offsets and 32-bit words (uint32 each), the document ids
(int64), the ids in each document (uint32), the bit offsets (uint32) and the
words (big-endian uint32).
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.bpe import byte_of_letter
from eventlens.llm.common import (new_folder, one_per_task, open_shared, read_table, remove_folder, settle,
                                  small_batches, store, text_bytes)
from eventlens.llm.huffman import MAX_BITS, Code, code_lengths

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
BLOCK_IDS = 1 << 19
MAGIC = b"HUFFIDS1"
_CACHED_WORDS = 1_200_000         # about 200 bytes each
_LONG_WORD = 64
#: How the usual vocabulary splits words.  Of these, plain words need no splitting.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
_LETTER_OF_BYTE = {byte: letter for letter, byte in byte_of_letter().items()}


class WordEncoder(dict):
    """Ids of a text, word by word: the tokenizer splits at white space anyway, so
    each distinct word goes through it once and is then remembered as packed ids."""

    def __init__(self, file_text: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(file_text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        content = json.loads(file_text)
        steps = [step.get("pattern", {}).get("Regex", step["type"])
                 for part, inner in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))
                 for step in (content[part] or {}).get(inner, [])]
        self.knows_plain_words = steps == ["NFC", r"\s+", "Lowercase", _SPLIT, "ByteLevel"]
        self.kind = "<u2" if max(self.tokenizer.get_vocab(with_added_tokens=True).values()) < 1 << 16 else "<u4"

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        plain = self.knows_plain_words and _PLAIN_WORD.fullmatch(text)
        if plain:                       # straight to the merges: a third of the time
            ids = [token.id for part in plain.groups() if part for token in self.model.tokenize(
                part.lower().encode().decode("latin-1").translate(_LETTER_OF_BYTE))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        packed = np.array(ids, self.kind).tobytes()
        if len(word) <= _LONG_WORD:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def _encoder(file_text: str) -> WordEncoder:
    return WordEncoder(file_text)


def encode_packed(texts: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """(doc_id, wide: whether an id takes four bytes instead of two, packed ids) of
    every row of (doc_id, text)."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        content = texts.sparkSession.sparkContext.broadcast(file.read())    # one vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        for batch in small_batches(batches):
            packed = [encoder.encode(t) for t in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([encoder.kind == "<u4"] * len(packed)), pa.array(packed, pa.binary())],
                ["doc_id", "wide", "packed"])

    return texts.mapInArrow(run, "doc_id long, wide boolean, packed binary")


def _unpacked(batches: Iterator[pa.RecordBatch], end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, ids in each document, all their ids), each document with its end."""
    for batch in small_batches(batches):
        kind = "<u4" if batch.column(1)[0].as_py() else "<u2"
        packed = [x.as_py() for x in batch.column(2)]
        sizes = np.array([len(p) for p in packed]) // np.dtype(kind).itemsize
        ids = np.insert(np.frombuffer(b"".join(packed), kind).astype("<u4"), np.cumsum(sizes), end_id)
        yield batch.column(0).to_numpy(), sizes + 1, ids


def write_token_files(docs: DataFrame, folder: str, vocabulary_path: str | None = None, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text", max_bits: int = MAX_BITS,
                      block_ids: int = BLOCK_IDS) -> DataFrame:
    """Encode every whole text, append ``end_id`` to each, and write the files.

    Returns one row per file: (part, url, start: ids in all earlier files, ids).
    Null texts count as empty and hold the end id alone; document ids are expected
    to be unique and not null; an empty table gives no files; other columns are
    ignored.  Files follow ``part`` in ascending order of document ids.  Texts must
    suit a vocabulary that treats white space as a word end and drops it.
    A repeated task leaves an unlisted file, never a wrong one.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    spark = docs.sparkSession
    encoded = store(encode_packed(texts, vocabulary_path), f"{folder}/encoded", compression="zstd")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for _, _, ids in _unpacked(batches, end_id):
            found = np.bincount(ids, minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    # One row per vocabulary entry at most.
    counted = encoded.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(1 + max((r["token"] for r in counted), default=0), np.int64)
    for r in counted:
        counts[r["token"]] = r["n"]
    lengths = code_lengths(counts, max_bits)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, url, written, held, file = Code(lengths), "", 0, 0, None
        waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def put_block() -> None:
            doc_ids, sizes, ids = (np.concatenate(parts) for parts in zip(*waiting))
            words, offsets = code.encode(ids)
            for part in (np.array([len(doc_ids), len(ids), len(offsets), len(words)], "<u4"),
                         doc_ids.astype("<i8"), sizes.astype("<u4"), offsets, words):
                file.write(part.tobytes())
            waiting.clear()

        for documents in _unpacked(batches, end_id):
            if file is None:
                url = f"{folder}/{uuid.uuid4().hex}.ids"
                file = open_shared(url, write=True)
                file.write(MAGIC + np.array([len(lengths)], "<u4").tobytes() + lengths.tobytes())
            waiting.append(documents)
            held += len(documents[2])
            written += len(documents[2])
            if held >= block_ids:
                put_block()
                held = 0
        if waiting:
            put_block()
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "url": [url],
                                              "ids": [written]})

    files = settle(encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                   .mapInArrow(write, "part long, url string, ids long"))
    remove_folder(spark, f"{folder}/encoded")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)      # one row per file
    return files.select("part", "url", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("start"), "ids")


def read_blocks(file) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, ids in each document, all their ids) of every block of a file."""
    def take(kind: str, count: int) -> np.ndarray:
        data = file.read(count * np.dtype(kind).itemsize)
        if len(data) != count * np.dtype(kind).itemsize:
            raise EOFError("the token file ends inside a block")
        return np.frombuffer(data, kind)

    if file.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token file")
    code = Code(take("u1", int(take("<u4", 1)[0])))
    while head := file.read(16):
        docs, ids, offsets, words = np.frombuffer(head, "<u4").tolist()
        doc_ids, sizes, offsets = take("<i8", docs), take("<u4", docs), take("<u4", offsets)
        yield doc_ids, sizes, code.decode(take(">u4", words), offsets, ids)


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files that :func:`write_token_files` lists.

    Returns (doc_id, start: ids of all documents before it, n_tokens, token_ids:
    the ids as little-endian unsigned 32-bit integers).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_shared(url) as file:
                    for doc_ids, sizes, ids in read_blocks(file):
                        ends = np.cumsum(sizes, dtype=np.int64)
                        values = pa.Array.from_buffers(pa.binary(), len(sizes), [
                            None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32)), pa.py_buffer(ids)])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids), pa.array(start + ends - sizes), pa.array(sizes.astype(np.int64)), values],
                            ["doc_id", "start", "n_tokens", "token_ids"])
                        start += int(ends[-1])

    return (one_per_task(files.select("url", "start", "part"), "part").select("url", "start")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, token_ids binary"))


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and return each
    document's place, length and checksum."""
    folder = new_folder(spark, "token-files")
    found = read_token_files(write_token_files(read_table(spark, data_dir, "documents"), folder))
    report = settle(found.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")))
    remove_folder(spark, folder)
    return report
