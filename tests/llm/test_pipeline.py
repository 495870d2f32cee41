"""The corpus pipeline, stage by stage, on tables with clashing column names."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

import corpus_pipeline
from eventlens.llm import simhash
from tests.llm.corpus import documents, frame


def _with_clashes(docs):
    """Columns that the stages use inside, under the same names."""
    for name in ("copies", "copy", "all_lines", "drop_at", "drop_id", "doc", "target", "component_id"):
        docs = docs.withColumn(name, F.col("doc_id").cast("string"))
    return docs


def _unchanged(before, after):
    assert after.columns == before.columns
    assert after.where("copies <> cast(doc_id as string) or drop_at <> copies").isEmpty()


def test_repeated_lines_go_and_lengths_follow(spark):
    docs = _with_clashes(frame(spark))
    result = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    _unchanged(docs, result)
    rows = result.collect()
    assert len(rows) == len(documents()) and all(r.n_chars == len(r.text) for r in rows)
    assert sum("LONG ENOUGH" in r.text.upper() for r in rows) == 1


def test_one_of_each_group_stays(spark):
    docs = _with_clashes(frame(spark))
    result = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    _unchanged(docs, result)
    kept = {r.doc_id for r in result.collect()}
    assert {9, 15, 64 * 3} <= kept and not {60 * 3, 61 * 3, 65 * 3, 66 * 3} & kept


def test_near_duplicates_are_found_without_sending_all_keys_through_the_driver(spark, monkeypatch):
    plans, components = [], simhash.connected_components

    def seen(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return components(links)

    monkeypatch.setattr(simhash, "connected_components", seen)
    corpus_pipeline.keep_one_of_near_duplicates(spark, frame(spark), "")
    assert len(plans) == 1 and "SortMergeJoin [start" in plans[0]


def test_copies_follow_the_mix(spark):
    docs = _with_clashes(frame(spark))
    result = corpus_pipeline.mix_sources(spark, docs, "")
    _unchanged(docs, result)
    taken = collections.Counter(r.doc_id for r in result.select("doc_id").collect())
    wanted = {r.doc_id: r.copies for r in corpus_pipeline.mixing.mix_copies(frame(spark)).collect() if r.copies}
    assert taken == wanted


def test_whole_run_and_an_empty_table(spark, scratch):
    for name, rows in (("full", documents()), ("empty", [])):
        _with_clashes(frame(spark, rows)).write.parquet(f"{scratch}/{name}/documents.parquet")
    found = corpus_pipeline.run(spark, f"{scratch}/full")
    assert found.columns == ["doc_id", "token_ids", "n_tokens"] and found.where("size(token_ids) <> n_tokens").isEmpty()
    assert found.count() > 0 and corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0
