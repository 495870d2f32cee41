"""Token files against the tokenizers library, and the code against its laws."""

from __future__ import annotations

import io
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlens.llm import huffman, token_files
from tests.llm.corpus import documents, frame


def _huffman_cost(counts):
    import heapq
    heap, cost = [int(c) for c in counts if c], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        joined = heapq.heappop(heap) + heapq.heappop(heap)
        cost += joined
        heapq.heappush(heap, joined)
    return cost


def test_code_lengths_are_optimal_and_limited():
    rng = np.random.default_rng(1)
    counts = (rng.pareto(0.7, 3000) * 3).astype(np.int64)
    lengths = huffman.code_lengths(counts, 40)
    assert ((lengths > 0) == (counts > 0)).all()
    assert int((counts * lengths).sum()) == _huffman_cost(counts)
    short = huffman.code_lengths(counts, 12)
    assert short.max() == 12 and (0.5 ** short[short > 0]).sum() == 1
    fibonacci = np.array([1, 1, 2, 3, 5, 8, 13, 21])
    assert huffman.code_lengths(fibonacci, 7).tolist() == [7, 7, 6, 5, 4, 3, 2, 1]
    assert huffman.code_lengths(fibonacci, 3).tolist() == [3] * 8
    with pytest.raises(ValueError):
        huffman.code_lengths(fibonacci, 2)


def test_symbols_come_back():
    rng = np.random.default_rng(2)
    for size, kinds in ((1, 1), (127, 2), (129, 1), (100_000, 5000), (0, 1)):
        symbols = np.minimum(rng.geometric(0.01, size), kinds) + 1
        code = huffman.Code(huffman.code_lengths(np.bincount(symbols, minlength=3)))
        words, offsets = code.encode(symbols)
        assert (code.decode(words, offsets, size) == symbols).all()


def test_files_hold_what_the_tokenizer_gives(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    library = Tokenizer.from_file(path)
    extra = ["It's  <|endoftext|>x 　中文 é ́a ΑΣ ΑΣ b 🙂\r\n\n 12½\x85y\x1cz", " ", "I'LL we'd", "x" * 5000]
    rows = documents() + [(1000 + i, t, None, None, 0, "x", None) for i, t in enumerate(extra)]
    files = token_files.write_token_files(frame(spark, rows[::-1]).repartition(3), f"file://{scratch}/ids", path,
                                          block_ids=500)
    found = token_files.read_token_files(files).collect()
    start = 0
    assert len(found) == len(rows)
    for row, (doc_id, text, *_) in zip(sorted(found), sorted(rows, key=lambda r: r[0])):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids, doc_id
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        start += len(ids)
    assert sum(r.ids for r in files.collect()) == start
    nothing = token_files.write_token_files(frame(spark, []), f"file://{scratch}/none", path)
    assert token_files.read_token_files(nothing).count() == 0


def test_words_alone_equal_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    assert encoder.knows_plain_words
    rng = random.Random(6)
    letters = "aeinrstAERSTßÀÉÖØÞàéöøþÿñçû.,;:!?'-0İŸœ×÷"
    text = " ".join("".join(rng.choices(letters, k=rng.randint(1, 9))) + rng.choice(["", "", ".", "?!"])
                    for _ in range(20_000))
    ids = np.frombuffer(encoder.encode(text.encode()), encoder.kind).tolist()
    assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_report_and_damaged_files(spark, scratch):
    frame(spark).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in token_files.token_file_report(spark, scratch).collect()}
    empty = rows[64 * 3]                                  # a null text
    assert (empty.n_tokens, empty.ids_crc32) == (1, zlib.crc32(b"\2\0\0\0"))
    with pytest.raises(ValueError):
        next(token_files.read_blocks(io.BytesIO(b"something else")))
