"""Archives, licences, mixing, languages, tokens and language-model scores."""

from __future__ import annotations

import collections
import gzip
import hashlib
import io
import json
import math
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventlens.llm import bpe, language_id, language_model, license_scan, mixing, warc
from tests.llm.corpus import documents, frame, sentence


def test_archives_round_trip(spark, scratch):
    page = "<p>" + "é" * 600 + "</p>"
    rows = [(1, "http://a/ b\r\n", page), (2, None, page), (3, "x", page), (4, "x", "<p>"), (5, "x", "<p>"),
            (6, "x", None), (7, "x", "y" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    archives = warc.archive_pages(pages, f"{scratch}/warc")
    found = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 3), 2: ("revisit", 3), **{i: ("response", None) for i in range(3, 8)}}
    assert [found[i].payload_bytes for i in range(1, 8)] == [1207] * 3 + [3, 3, 0, 3_000_000]
    assert {i: found[i].payload_digest for i, _, _ in rows} == {
        i: hashlib.sha1((html or "").encode()).hexdigest() for i, _, html in rows}
    assert warc.read_archives(warc.archive_pages(pages.limit(0), f"{scratch}/none")).count() == 0


def test_every_record_becomes_its_own_member():
    records = [warc.record_head(i, "u", "2024-01-01T00:00:00Z", "d", 3, None) + b"abc\r\n\r\n" for i in range(3)]
    archive, index = io.BytesIO(), io.BytesIO()
    assert warc.normalise(io.BytesIO(gzip.compress(b"".join(records))), archive, index) == 3
    for line, record in zip(index.getvalue().splitlines(), records):
        entry = json.loads(line)
        member = archive.getvalue()[entry["offset"]:entry["offset"] + entry["length"]]
        assert gzip.decompress(member) == record


def test_licence_places_and_suppression():
    found = license_scan.scan_text("Ünder the Apache License, Version 2.0; not CC-BY-cc by.".encode())
    assert (found["n_words"], found["n_base"], found["first_word"], found["last_word"]) == (12, 3, 2, 10)
    assert found["base_labels"] == "apache,cc-by" and found["labels"] == "apache,apache-2.0,cc-by"
    assert [d.label for d in license_scan.detect(b"gnu lesser general public license version 3")] == ["lgpl-3.0"]
    assert license_scan.scan_text(b"")["score"] == 0 and license_scan.scan_text(b"submit licenses")["labels"] == ""


def test_licence_phrases_against_a_plain_search():
    rng = random.Random(8)
    words = "gnu general public license apache cc by mit é x".split()
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for _ in range(200):
        text = [rng.choice(words) for _ in range(60)]
        hits = [(i, label) for phrase, label in phrases.items() for i in range(60)
                if text[i:i + len(phrase.split())] == phrase.split()]
        found = license_scan.scan_text(rng.choice([" ", ", ", "\n-"]).join(text).upper().replace("É", "é").encode())
        assert (found["n_words"], found["n_base"]) == (60, len(hits))
        assert found["base_labels"] == ",".join(sorted({label for _, label in hits}))
        if hits:
            assert (found["first_word"], found["last_word"]) == (min(hits)[0], max(hits)[0])
        assert {label for _, label in hits} <= set(found["labels"].split(","))


def test_many_licences_in_one_text_take_linear_time():
    began = time.process_time()
    assert len(license_scan.detect(b"gnu lesser general public license version 3 x " * 20_000)) >= 20_000
    assert time.process_time() - began < 10


def test_licences_of_all_rows(spark):
    rows = {r.doc_id: r for r in license_scan.scan_licenses(frame(spark)).collect()}
    assert len(rows) == len(documents()) and rows[69 * 3].base_labels == "cc-by,mit"
    assert license_scan.scan_licenses(frame(spark, [])).count() == 0


def test_targets_reshare_what_is_over_the_cap(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 890)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found["a"] == 30 and found["b"] == 300                       # both at the cap
    assert found["c"] == pytest.approx(1670 / 6) and found[None] == pytest.approx(1670 * 5 / 6)


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 60), None, "big" if i % 3 else f"s{i % 5}", 0, "x", None) for i in range(900)]
    rows += [(i, "same words here", None, "big", 0, "x", None) for i in range(900, 1300)]
    result = [tuple(r) for r in mixing.mix_copies(frame(spark, rows)).collect()]
    source = {r[0]: r[3] for r in rows}
    taken, targets = collections.Counter(), {}
    for doc_id, size, _, target, copies in result:
        assert 0 <= copies <= 3
        taken[source[doc_id]] += copies * size
        targets[source[doc_id]] = target
    assert len(result) == len(rows)
    assert all(abs(taken[s] - t) <= 60 for s, t in targets.items())
    assert sorted(result) == sorted(map(tuple, mixing.mix_copies(frame(spark, rows).repartition(5)).collect()))
    assert mixing.mix_copies(frame(spark)).count() == len(documents())
    assert mixing.mix_copies(frame(spark, [])).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang, 20), lang if i < 60 else None, "s", 0, "x", None)
            for i in range(90) for lang in [("en", "de")[i % 2]]]
    model = language_id.train(frame(spark, rows))
    found = language_id.identify(frame(spark, rows).where("doc_id >= 60"), model).collect()
    assert all(r.lang_pred == ("en", "de")[r.doc_id % 2] and 0 <= r.score <= 1 for r in found)
    odd = {r.doc_id // 3: r.lang_pred for r in language_id.identify(frame(spark), model).collect()}
    assert [odd[i] for i in (64, 65, 66, 67)] == ["und"] * 4 and odd[68] == "en"
    assert language_id.train(frame(spark, [])) is None
    assert {r.lang_pred for r in language_id.identify(frame(spark), None).collect()} == {"und"}


def test_held_out_folds(spark, scratch):
    frame(spark).write.parquet(f"{scratch}/documents.parquet")
    for job, parts, left_out in ((language_id.document_languages, 3, 1), (language_model.document_scores, 7, 2)):
        rows = job(spark, scratch).collect()
        assert {r.doc_id: r.held_out for r in rows} == {
            i: zlib.crc32(str(i).encode()) % parts == left_out for i, *_ in documents()}


def test_unlabelled_documents_stay_in_the_pipeline(spark):
    rows = [(i, text, None, *rest) for i, text, _, *rest in documents()]
    kept = corpus_pipeline.keep_known_languages(spark, frame(spark, rows), "")
    expected = {i for i, text, *_ in rows if any(map(str.isalpha, text or ""))}
    assert kept.columns == frame(spark).columns and len(expected) == len(rows) - 4
    assert sorted(r.doc_id for r in kept.collect()) == sorted(expected)


def test_tokens_match_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    reference = Tokenizer.from_file(path)
    extra = ["it's  12 ½ <|endoftext|> 　中文 é 🙂\r\n\n x", " ", "<|endoftext|>"]
    rows = documents() + [(1000 + i, t, None, None, 0, "x", None) for i, t in enumerate(extra)]
    found = {r.doc_id: r for r in bpe.encode_texts(frame(spark, rows), path).collect()}
    for doc_id, text, *_ in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert found[doc_id].token_ids == ids and found[doc_id].decoded == (text or "")
    assert bpe.encode_texts(frame(spark, []), path).count() == 0


def test_scores(spark):
    rows, docs = documents(), frame(spark)
    training = docs.where("doc_id % 2 = 0")
    counts = collections.Counter(w for r in rows if r[0] % 2 == 0
                                 for w in language_model.words_of((r[1] or "").encode()))
    total = sum(counts.values())
    found = {r.doc_id: r for r in language_model.score_texts(docs, training).collect()}
    for doc_id, text, *_ in rows:
        words = language_model.words_of((text or "").encode())
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        row = found[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    shuffled = " ".join(random.Random(1).sample(rows[0][1].split(), len(rows[0][1].split())))
    pair = frame(spark, [(1, rows[0][1], None, None, 0, "x", None), (2, shuffled, None, None, 0, "x", None)])
    scores = {r.doc_id: r.score for r in language_model.score_texts(pair, training.union(training)).collect()}
    assert scores[1] > scores[2]                    # word order matters to pairs only
    nothing = language_model.score_texts(docs, docs.where(F.lit(False))).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 for r in nothing)


def test_large_filters_are_probed_in_their_regions(spark):
    docs = frame(spark).repartition(3)
    training = docs.where("doc_id % 2 = 0")
    sent, kept = ({r.doc_id: r for r in language_model.score_texts(docs, training, broadcast_bytes=size).collect()}
                  for size in (1 << 30, 0))
    assert len(kept) == len(documents()) and kept == sent


def test_filter_grows_with_its_ngrams_and_probing_ends():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 1 << 63, 200_000, np.uint64) * np.uint64(2)
    for n in (2_000, 200_000):
        counts = np.where(np.arange(n) % 2, 1, 5)
        grams = language_model.CountFilter(1, [(0, *language_model._region_bytes(items[:n], counts))])
        assert (grams.level(items[:n]) >= np.where(counts == 1, 1, 3)).all()
        assert (grams.level(items[:n] + np.uint64(1)) > 0).mean() < 0.03
    full = language_model.CountFilter(1, [(0, 2, b"\xff" * 8)])
    assert (full.level(items) == 2).all()


def test_word_pairs_seen_once_count(spark):
    words = [f"w{i}" for i in range(40)]
    training = frame(spark, [(1, " ".join(words), None, None, 0, "x", None)])
    texts = [" ".join(words[10:20]), " ".join(words[10:20][::-1])]         # the second has no known pair
    docs = frame(spark, [(i, t, None, None, 0, "x", None) for i, t in enumerate(texts)])
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs, training).collect()}
    assert scores[0] > scores[1] + 5
