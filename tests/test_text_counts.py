"""Search-term and client-address counts against a plain-Python tokenizer
and JSON encoder over the same records."""

import collections
import datetime as dt
import json
import os
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlens.plans import searches
from eventlens.schemas import TOPIC_RECORDS

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def expected_counts(path, key):
    counts = collections.Counter()
    for r in pq.read_table(path).to_pylist():
        if r["value"] is None:
            continue
        us = (r["arrival_time"] - EPOCH) // dt.timedelta(microseconds=1)
        window_end = (us // 10_000_000) * 10_000 + 10_000
        for tok in r["value"].decode("utf-8", "replace").split(" "):
            if tok and tok.lower() not in ("a", "an", "the"):
                counts[(window_end, tok.lower())] += 1
    return {(w, t, n, json.dumps({key: t, "frequency": n, "timestamp": str(w)},
                                 ensure_ascii=False, separators=(",", ":")))
            for (w, t), n in counts.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,table,key", [(searches.trending_searches, "search_lines", "word"),
                                           (searches.request_rates, "request_lines", "ip")],
                         ids=["searches", "requests"])
def test_counts_and_payloads(spark, data_root, folder, job, table, key):
    d = os.path.join(data_root, folder)
    got = {tuple(r) for r in job(spark, d).collect()}
    assert got == expected_counts(os.path.join(d, f"{table}.parquet"), key)


def test_decoded_lines_match_python_decoding(spark, data_root):
    d = os.path.join(data_root, "odd")
    want = sorted((r["topic_partition"], r["topic_offset"], r["value"].decode("utf-8", "replace"))
                  for r in pq.read_table(os.path.join(d, "search_lines.parquet")).to_pylist()
                  if r["value"] is not None)
    got = sorted((r.topic_partition, r.topic_offset, r.line)
                 for r in searches.decode_search_lines(spark, d).collect())
    assert got == want


def lines_of(path):
    """(arrival in microseconds, tokens) of every record with a value."""
    for r in pq.read_table(path).to_pylist():
        if r["value"] is not None:
            yield (r["arrival_time"] - EPOCH) // dt.timedelta(microseconds=1), [
                t.lower() for t in r["value"].decode("utf-8", "replace").split(" ")
                if t and t.lower() not in ("a", "an", "the")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_related_searches(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    together, alone = collections.defaultdict(collections.Counter), collections.Counter()
    for _, found in lines_of(os.path.join(d, "search_lines.parquet")):
        for term in set(found):
            alone[term] += 1
            together[term].update(set(found) - {term})
    want = {(term, other, n, alone[term], rank + 1) for term, counts in together.items()
            for rank, (other, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:10])}
    rows = searches.related_searches(spark, d).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_client_sessions(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    requests = collections.defaultdict(list)
    for us, found in lines_of(os.path.join(d, "request_lines.parquet")):
        for ip in found:
            requests[ip].append(us)
    want = set()
    for ip, times in requests.items():
        session = []
        for us in [*sorted(times), float("inf")]:
            if session and us - session[-1] >= 1800 * 10**6:
                want.add((ip, session[0], session[-1], len(session),
                          max(collections.Counter(t // 10**7 for t in session).values())))
                session = []
            session.append(us)
    micros = [F.unix_micros(c).alias(c) for c in ("session_start", "session_end")]
    rows = searches.client_sessions(spark, d).select("ip", *micros, "requests", "peak_frequency").collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rising_searches(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    days, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for us, found in lines_of(os.path.join(d, "search_lines.parquet")):
        if found:
            day = us // 86_400_000_000
            totals[day] += 1
            days[day].update(set(found))
    want, earlier, before = [], collections.Counter(), 0
    for day in sorted(days):
        rises = [(Fraction(earlier[term], before) - Fraction(n, totals[day]), term) for term, n in days[day].items()
                 if before]
        want += [(EPOCH.date() + dt.timedelta(day), term, days[day][term], pytest.approx(-float(fall)), place + 1)
                 for place, (fall, term) in enumerate(sorted(rises)[:20]) if fall < 0]
        earlier, before = earlier + days[day], before + totals[day]
    rows = searches.rising_searches(spark, d).orderBy("day", "term_rank")
    assert [tuple(r) for r in rows.select("day", "term", "searches", "rise", "term_rank").collect()] == want
    assert rows.where("abs(share - earlier_share - rise) > 1e-12").isEmpty()


def test_top_terms_with_more_terms_than_are_tracked(spark, scratch):
    hour = dt.datetime(2024, 3, 5, 1, 30)
    words = ["lamp"] * 900 + ["sofa"] * 500 + [f"w{i}" for i in range(4000)]
    rows = [(i % 7, i, hour, bytearray(word.encode())) for i, word in enumerate(words)]
    spark.createDataFrame(rows, TOPIC_RECORDS).write.parquet(f"{scratch}/search_lines.parquet")
    top = searches.approx_top_search_terms(spark, scratch, k=2, max_items=200).orderBy("term_rank")
    error = len(words) * 3.5 / 200
    assert [(r.term, r.approx_count) for r in top.collect()] == [
        ("lamp", pytest.approx(900, abs=error)), ("sofa", pytest.approx(500, abs=error))]
    plan = top._jdf.queryExecution().optimizedPlan().toString()
    assert "approx_top_k" in plan and "Aggregate [window" in plan and plan.count("Aggregate") == 1


@pytest.mark.parametrize("folder, min_requests, block_s", [("sf0.01", 50, 600), ("odd", 5, 600), ("odd", 3, 25)])
def test_client_blocks(spark, data_root, folder, min_requests, block_s):
    d = os.path.join(data_root, folder)
    requests = collections.defaultdict(list)
    for us, found in lines_of(os.path.join(d, "request_lines.parquet")):
        for ip in found:
            requests[ip].append(us)
    want = set()
    for ip, times in requests.items():
        blocks = []
        for window, n in sorted(collections.Counter(us // 10**7 for us in times).items()):
            start = (window + 1) * 10**7
            if n >= min_requests and blocks and start <= blocks[-1][1]:
                blocks[-1][1:] = start + block_s * 10**6, blocks[-1][2] + 1
            elif n >= min_requests:
                blocks.append([start, start + block_s * 10**6, 1])
        want |= {(ip, *block, sum(block[0] <= us < block[1] for us in times)) for block in blocks}
    micros = [F.unix_micros(c).alias(c) for c in ("block_start", "block_end")]
    rows = searches.client_blocks(spark, d, min_requests, block_s).select("ip", *micros, "floods", "stopped").collect()
    assert want and len(rows) == len(want) and {tuple(r) for r in rows} == want
