"""Exact, line, fingerprint and embedding deduplication against brute force."""

from __future__ import annotations

import collections
import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventlens.llm import components, embedding_dedup, exact_dedup, line_dedup, simhash
from tests.llm.corpus import documents, frame

BLANKS = " \t\n\x0b\f\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _exact_groups(rows):
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(c for c in text or "" if c not in BLANKS)].append((-len(text or ""), doc_id))
    return {doc_id: (min(g)[1], len(g)) for g in groups.values() for _, doc_id in g}


def test_exact_groups_and_digests(spark, scratch):
    frame(spark).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    rows = exact_dedup.exact_duplicates(spark, scratch).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == _exact_groups(documents())
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)
    blank = next(r for r in rows if r.doc_id == 64 * 3)
    assert blank.text_sha256 == hashlib.sha256(b"").hexdigest()


def test_texts_that_share_a_digest_stay_apart(spark, scratch):
    frame(spark).write.parquet(f"{scratch}/d.parquet")
    found = exact_dedup.deduplicate(spark, f"{scratch}/d.parquet",
                                    digest=lambda c: (F.length(c) % 3).cast("string"))
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found.collect()} == _exact_groups(documents())


def test_state_continues_with_new_files(spark, scratch):
    rows = "digest string, row struct<length:int,minus_id:long>"
    for number, ids in enumerate(([1, 2], [3])):
        (spark.createDataFrame([("a", (5 + i, -i)) for i in ids], rows)
         .write.mode("append").parquet(f"{scratch}/log"))
        state = exact_dedup.follow_digests(spark, f"{scratch}/log", f"{scratch}/state").collect()
        assert [(r.digest, -r.keep.minus_id, r.seen) for r in state] == [("a", ids[-1], 2 + number)]


def test_empty_tables(spark, scratch):
    empty = frame(spark, [])
    empty.write.parquet(f"{scratch}/documents.parquet")
    assert exact_dedup.exact_duplicates(spark, scratch).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert embedding_dedup.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def _without_repeated_lines(rows, least):
    def key(line):
        return line.strip(BLANKS).translate(LOWER)

    holders = collections.defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    return {doc_id: "\n".join(line for line in (text or "").split("\n")
                              if len(key(line)) < 40 or len(holders[key(line)]) < least
                              or max(holders[key(line)]) == doc_id) for doc_id, text, *_ in rows}


def test_repeated_lines(spark):
    result = line_dedup.drop_repeated_lines(frame(spark), batches=6)
    assert result.columns == [*frame(spark).columns, "n_lines", "n_dropped"]
    rows = result.collect()
    assert {r.doc_id: r.text for r in rows} == _without_repeated_lines(documents(), 5)
    assert sum(r.n_dropped for r in rows) == 14
    again = frame(spark, documents() * 2)          # every row twice: the same decisions
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(again).collect()} == {
        r.doc_id: r.text for r in rows}


def _simhash(text, size=4):
    words = "".join((text or "")).translate(LOWER).split(" ") if text else []
    words = [w for part in words for w in part.translate(str.maketrans(dict.fromkeys(BLANKS, " "))).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    rows = [r for r in documents() if len(r[1] or "") < 5000]
    found = simhash.near_duplicate_groups(frame(spark, rows)).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == {r[0]: _simhash(r[1]) for r in rows}
    by_id = {r.doc_id: r.component_id for r in found}
    assert by_id[60 * 3] == by_id[61 * 3] == by_id[3 * 3] == 9 and by_id[65 * 3] == 64 * 3


def test_close_pairs_find_every_pair(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(30)}
    for value in list(values):
        for flips in (1, 2, 3, 4, 5):
            values.add(value ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for bits in (1, 4):
        found = {tuple(sorted(p)) for p in simhash.close_pairs(prints, bits).collect()}
        assert found == {(a, b) for a in signed for b in signed
                         if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= bits}


def test_close_pairs_send_no_side_to_every_machine(spark):
    """Every fingerprint has up to 70 keys, so even a short list of them makes a large table."""
    prints = spark.range(9).select(F.col("id").alias("fingerprint"))
    assert "Broadcast" not in simhash.close_pairs(prints)._jdf.queryExecution().executedPlan().toString()


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 520)]
    links = spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")
    found = dict(map(tuple, components.connected_components(links).collect()))
    assert found == {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 520)}


def test_components_of_large_groups(spark):
    star = spark.range(12_000).selectExpr("12000 - id as a", "20000 as b")
    chain = spark.range(50_000).selectExpr("100000 + id as a", "100001 + id as b")
    found = components.connected_components(star.union(chain))
    assert {tuple(r) for r in found.groupBy("component").count().collect()} == {(1, 12_001), (100_000, 50_001)}


def test_embedding_links(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    vectors = [(c + rng.normal(size=16) * s).tolist() for c in centres for s in (0, 0, 0, .1, .25, .35)]
    odd = [None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [math.inf] * 16, [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string")
    for block in (32, 4096):                       # many small blocks, then a single one
        found = {r.vec_id: r for r in embedding_dedup.linked_vectors(table, block_rows=block).collect()}
        assert [found[i].n_links for i in range(len(vectors))] == (near.sum(axis=1) - 1).tolist()
        label = np.arange(len(vectors))
        for _ in vectors:
            label = np.array([label[n].min() for n in near])
        assert [found[i].component_id for i in range(len(vectors))] == label.tolist()
        assert all(found[len(vectors) + i].n_links == 0 and found[len(vectors) + i].kept for i in range(len(odd)))


def test_links_of_single_precision_vectors(spark):
    """Two arcs of directions, some of them twice; links reach 25.8 degrees."""
    angles = np.radians([*np.arange(0, 150, 0.5), *np.arange(200, 330, 0.5), 10, 10, 250])
    vectors = np.float32(np.c_[np.cos(angles), np.sin(angles)] * 3)
    unit = np.float64(vectors) / np.linalg.norm(np.float64(vectors), axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = sorted(embedding_dedup.linked_vectors(table, block_rows=64).collect())
    assert [r.n_links for r in found] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()
    assert [r.component_id for r in found] == [0] * 300 + [300] * 260 + [0, 0, 300]
    links = embedding_dedup._links_of_one_length(
        table.selectExpr("vec_id as id", "embedding as vector", "1L as copies"), 0.9, 64)
    plan = links._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan and dict(links.dtypes) == {"id": "bigint", "n": "bigint", "rep": "bigint"}


def test_vectors_without_id_and_repeated_ids(spark):
    rows = [(1, [1.0, 0.0, 0.1]), (None, [1.0, 0.1, 0.0]), (3, [0.0, 1.0, 0.0]), (None, [0.0, 0.0, 1.0]),
            (5, [1.0, 0.0, 0.1]), (5, [0.0, 0.0, 1.0]), (7, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert {tuple(r) for r in embedding_dedup.linked_vectors(table).collect()} == {
        (1, 2, 1, True), (3, 0, 3, True), (5, 1, 5, True), (5, 2, 1, False), (7, 0, 7, True),
        (None, 0, None, None), (None, 1, 5, None)}


def test_cover_takes_the_first_centre_in_reach():
    x = np.random.default_rng(3).normal(size=(900, 3))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows, centres, want = np.arange(0, 900, 2), [], []
    for row in rows:
        near = [c for c in centres if np.linalg.norm(x[c] - x[row]) <= 0.1]
        want.append(near[0] if near else row)
        centres += [] if near else [row]
    assert len(centres) > 256 > len(rows) - len(centres) > 0        # more centres than one product compares
    assert embedding_dedup.cover(x, rows, 0.1).tolist() == want
