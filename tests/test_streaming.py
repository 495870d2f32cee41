"""Streaming jobs on small hand-made feeds (made up for the tests): windows
emitted once, state kept across restarts, nothing lost or repeated."""

import datetime as dt
import json
import os
import time
from eventlens.schemas import RIDE_EVENTS, RIDE_FARES, TOPIC_RECORDS
from eventlens.sources.topics import read_topic
from eventlens.streaming import jobs

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 5, 0, 0, 0, tzinfo=UTC)
FAR = dt.datetime(2024, 3, 9, 0, 0, 0, tzinfo=UTC)


def at(seconds, base=T0):
    return base + dt.timedelta(seconds=seconds)


def ride(ride_id, is_start, start, end, arrival, lon=-73.98, lat=40.75):
    return (ride_id, is_start, start, end, lon, lat, -73.97, 40.76, 1, 1, 1, arrival)


def fare(ride_id, event_time, arrival, tip=1.0):
    return (ride_id, 1, 1, event_time, "CARD", tip, 0.0, 10.0, arrival)


def land(spark, rows, schema, folder):
    """Add one file to a landing folder, as an upstream writer would."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)


def run(queries):
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()


def rows_of(spark, path):
    return spark.read.parquet(path).collect() if os.path.exists(path) else []


def test_ride_cleansing_restart_loses_and_repeats_nothing(spark, scratch):
    src, out, chk = f"{scratch}/in", f"{scratch}/out", f"{scratch}/chk"
    land(spark, [ride(1, True, at(0), at(60), at(1)), ride(2, True, at(0), at(60), at(2), lon=-80.0)],
         RIDE_EVENTS, src)
    run(jobs.start_ride_cleansing(spark, src, out, chk, once=True))
    assert sorted(r.ride_id for r in rows_of(spark, out)) == [1]
    land(spark, [ride(3, True, at(5), at(60), at(6)), ride(1, False, at(0), at(60), at(61))],
         RIDE_EVENTS, src)
    run(jobs.start_ride_cleansing(spark, src, out, chk, once=True))
    run(jobs.start_ride_cleansing(spark, src, out, chk, once=True))
    assert sorted((r.ride_id, r.is_start) for r in rows_of(spark, out)) == \
        [(1, False), (1, True), (3, True)]


def test_popular_places_windows_emit_once(spark, scratch):
    src, out, chk = f"{scratch}/in", f"{scratch}/out", f"{scratch}/chk"
    land(spark, [ride(i, True, at(420), at(1000), at(421)) for i in range(20)], RIDE_EVENTS, src)
    run(jobs.start_popular_places(spark, src, out, chk, once=True))
    assert rows_of(spark, out) == []          # windows still open
    land(spark, [ride(99, True, FAR, at(60, FAR), FAR)], RIDE_EVENTS, src)
    run(jobs.start_popular_places(spark, src, out, chk, once=True))
    run(jobs.start_popular_places(spark, src, out, chk, once=True))
    got = sorted(r.window_end for r in rows_of(spark, out))
    base = int(T0.timestamp() * 1000)
    assert got == [base + 600_000, base + 900_000, base + 1_200_000]


def test_pair_slot_state_survives_restarts(spark, scratch):
    rides_in, fares_in = f"{scratch}/rides", f"{scratch}/fares"
    out, chk = f"{scratch}/out", f"{scratch}/chk"
    land(spark, [ride(7, False, at(0), at(10), at(1))], RIDE_EVENTS, rides_in)
    land(spark, [], RIDE_FARES, fares_in)
    run(jobs.start_enriched_rides(spark, rides_in, fares_in, out, chk, once=True))
    land(spark, [ride(7, False, at(0), at(20), at(2))], RIDE_EVENTS, rides_in)
    run(jobs.start_enriched_rides(spark, rides_in, fares_in, out, chk, once=True))
    land(spark, [fare(7, at(0), at(3), tip=1.0)], RIDE_FARES, fares_in)
    run(jobs.start_enriched_rides(spark, rides_in, fares_in, out, chk, once=True))
    land(spark, [fare(7, at(0), at(4), tip=2.0)], RIDE_FARES, fares_in)
    run(jobs.start_enriched_rides(spark, rides_in, fares_in, out, chk, once=True))
    got = [(r.end_time, r.tip) for r in rows_of(spark, out)]
    assert got == [(at(20).replace(tzinfo=None), 1.0)]


def test_fare_reconciliation_routes_sides(spark, scratch):
    rides_in, fares_in = f"{scratch}/rides", f"{scratch}/fares"
    r_out, f_out, chk = f"{scratch}/r", f"{scratch}/f", f"{scratch}/chk"
    land(spark, [ride(1, False, at(0), at(100), at(101)), ride(2, False, at(0), at(100), at(101)),
                 ride(1000, False, at(0), at(100), at(101))], RIDE_EVENTS, rides_in)
    land(spark, [fare(1, at(50), at(60)), fare(2, at(100 - 7 * 3600), at(60)),
                 fare(1000, at(50), at(60))], RIDE_FARES, fares_in)
    run(jobs.start_fare_reconciliation(spark, rides_in, fares_in, r_out, f_out, chk, once=True))
    land(spark, [ride(5, False, FAR, FAR, FAR)], RIDE_EVENTS, rides_in)
    land(spark, [fare(6, FAR, FAR)], RIDE_FARES, fares_in)
    run(jobs.start_fare_reconciliation(spark, rides_in, fares_in, r_out, f_out, chk, once=True))
    run(jobs.start_fare_reconciliation(spark, rides_in, fares_in, r_out, f_out, chk, once=True))
    assert sorted(r.ride_id for r in rows_of(spark, r_out)) == [2]
    assert sorted(r.ride_id for r in rows_of(spark, f_out)) == [2, 1000]
    [lonely] = spark.read.parquet(r_out).select(RIDE_EVENTS.fieldNames()).collect()
    assert tuple(lonely)[4:11] == tuple(spark.createDataFrame(
        [ride(2, False, at(0), at(100), at(101))], RIDE_EVENTS).first())[4:11]
    assert {(r.payment_type, r.total_fare) for r in spark.read.parquet(f_out).select(
        RIDE_FARES.fieldNames()).collect()} == {("CARD", 10.0)}


def test_sensor_alerts_publish_csv_lines(spark, scratch):
    src, topic, chk = f"{scratch}/in", f"{scratch}/topic", f"{scratch}/chk"

    def frame(offset, when, value):
        payload = '{"datetime":"%s","measurements":[{"id":"H","value":%s}]}' % (when, value)
        return (0, offset, at(offset), payload.encode())
    land(spark, [frame(0, "5-3-2024_0:0:0", 44), frame(1, "5-3-2024_0:0:4", 46),
                 frame(2, "5-3-2024_0:0:5", 10)], TOPIC_RECORDS, src)
    land(spark, [frame(3, "6-3-2024_0:0:0", 1), frame(4, "31-2-2024_0:0:0", 99)], TOPIC_RECORDS, src)
    run(jobs.start_sensor_alerts(spark, src, topic, f"{scratch}/bad", chk, once=True))
    run(jobs.start_sensor_alerts(spark, src, topic, f"{scratch}/bad", chk, once=True))
    assert [r.topic_offset for r in rows_of(spark, f"{scratch}/bad") if r.reason] == [4]
    lines = [bytes(r.value).decode() for r in rows_of(spark, topic)]
    assert lines == ["2024-03-05 00:00:05,H,45.0"]


def test_late_rows_are_dropped_by_the_watermark(spark, scratch):
    src, out, chk = f"{scratch}/in", f"{scratch}/out", f"{scratch}/chk"
    land(spark, [ride(i, True, at(3600), at(4000), at(3601)) for i in range(20)], RIDE_EVENTS, src)
    # Spark drops late rows against the watermark of the batch before the
    # previous one, so one batch separates the rows that set it from the late ones.
    land(spark, [ride(50, True, at(3610), at(4000), at(3650))], RIDE_EVENTS, src)
    land(spark, [ride(100 + i, True, at(420), at(1000), at(3700)) for i in range(20)], RIDE_EVENTS, src)
    land(spark, [ride(999, True, FAR, at(60, FAR), FAR)], RIDE_EVENTS, src)
    for _ in range(2):
        run(jobs.start_popular_places(spark, src, out, chk, once=True, files_per_batch=1))
    ends = sorted({r.window_end for r in rows_of(spark, out)})
    base = int(T0.timestamp() * 1000)
    assert ends == [base + 3_900_000, base + 4_200_000, base + 4_500_000]


def test_billing_stream_routes_errors_to_quarantine(spark, scratch):
    src, events, quarantine = f"{scratch}/in", f"{scratch}/events", f"{scratch}/quarantine"

    def rec(offset, payload):
        return (0, offset, at(offset), payload)
    land(spark, [rec(0, b'{"timestamp":"1709510404911","fraud":"0"}'),
                 rec(1, b'{"timestamp":1709510404999,"fraud":1}'),
                 rec(2, b"not json"), rec(3, None)], TOPIC_RECORDS, src)
    run(jobs.start_ingest_billing(spark, src, events, quarantine, f"{scratch}/chk", once=True))
    land(spark, [rec(4, b'{"timestamp":"1","fraud":"yes"}')], TOPIC_RECORDS, src)
    run(jobs.start_ingest_billing(spark, src, events, quarantine, f"{scratch}/chk", once=True))
    got = sorted((r.topic_offset, r.event_time, r.fraud) for r in rows_of(spark, events))
    assert got == [(0, 1709510404911, 0), (1, 1709510404999, 1)]
    assert sorted((r.topic_offset, r.error) for r in rows_of(spark, quarantine)) == \
        [(2, "not_json"), (3, "not_json"), (4, "bad_fraud")]


def test_billing_dedupe_stream_counts_each_event_once(spark, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"

    def rec(offset, payload):
        return (0, offset, at(offset), payload)
    land(spark, [rec(0, b'{"timestamp":"1709510404911","fraud":"0"}'),
                 rec(1, b'{"timestamp":1709510404911,"fraud":0}')], TOPIC_RECORDS, src)
    land(spark, [rec(2, b'{"timestamp":"1709510404911","fraud":"0"}'),
                 rec(3, b'{"timestamp":"1709510409000","fraud":"1"}')], TOPIC_RECORDS, src)
    for _ in range(2):
        run(jobs.start_dedupe_billing_events(spark, src, out, f"{scratch}/chk", once=True))
    assert sorted((r.event_time, r.fraud) for r in rows_of(spark, out)) == \
        [(1709510404911, 0), (1709510409000, 1)]


def test_update_mode_publishes_windows_of_a_quiet_topic(spark, scratch):
    src, topic, chk = f"{scratch}/in", f"{scratch}/topic", f"{scratch}/chk"

    def published():
        return [json.loads(bytes(r.value))["frequency"] for r in
                spark.read.parquet(topic).orderBy("topic_offset").collect()]

    for offset, text in enumerate([b"taxi", b"taxi taxi"]):       # searches made up for the test
        land(spark, [(0, offset, at(1), text)], TOPIC_RECORDS, src)
        run(jobs.start_trending_searches(spark, src, topic, chk, once=True, mode="update"))
        assert published() == [1, 3][:offset + 1]


def test_long_rides_alert_once_per_ride(spark, scratch):
    src, out, chk = (f"{scratch}/{name}" for name in ("in", "out", "chk"))
    land(spark, [ride(1, True, T0, at(9000), T0), ride(2, True, T0, at(60), T0), ride(2, False, T0, at(60), at(60))],
         RIDE_EVENTS, src)
    run(jobs.start_long_rides(spark, src, out, chk, once=True))
    land(spark, [ride(1, True, at(600), at(9000), at(600))], RIDE_EVENTS, src)
    run(jobs.start_long_rides(spark, src, out, chk, once=True))
    land(spark, [ride(9, True, FAR, FAR, FAR), ride(9, False, FAR, FAR, FAR)], RIDE_EVENTS, src)
    run(jobs.start_long_rides(spark, src, out, chk, once=True))
    assert [r.ride_id for r in rows_of(spark, out)] == [1]


def test_pairing_keeps_large_ids_and_nan(spark, scratch):
    big = 2**53 + 1
    land(spark, [(1, False, T0, at(60), None, 40.0, 1.0, 2.0, big, big + 1, 1, at(60))], RIDE_EVENTS, f"{scratch}/r")
    land(spark, [(1, big, 1, T0, None, float("nan"), -0.0, 10.0, at(90))], RIDE_FARES, f"{scratch}/f")
    run(jobs.start_enriched_rides(spark, f"{scratch}/r", f"{scratch}/f", f"{scratch}/out", f"{scratch}/chk", once=True))
    [row] = rows_of(spark, f"{scratch}/out")
    assert (row.taxi_id, row.driver_id, row.start_lon, row.payment_type) == (big, big + 1, None, None)
    assert row.tip != row.tip and str(row.tolls) == "-0.0"


def test_odd_billing_times_cost_no_other_event(spark, scratch):
    def event(offset, when, ms):
        return (0, offset, when, b'{"timestamp":%d,"fraud":1}' % ms)

    ms = int(T0.timestamp() * 1000)
    for number, times in enumerate(([ms * 1000, ms * 10**6, ms], [ms + 1, ms + 2, ms])):
        land(spark, [event(number * 10 + i, T0, t) for i, t in enumerate(times)], TOPIC_RECORDS, f"{scratch}/in")
        run(jobs.start_dedupe_billing_events(spark, f"{scratch}/in", f"{scratch}/once", f"{scratch}/c1", once=True))
        run(jobs.start_billing_fraud_rate(spark, f"{scratch}/in", f"{scratch}/rate", f"{scratch}/c2", once=True))
    assert sorted(r.event_time for r in rows_of(spark, f"{scratch}/once")) == [ms, ms + 1, ms + 2, ms * 1000, ms * 10**6]
    assert len(rows_of(spark, f"{scratch}/rate_implausible")) == 2


def test_billing_events_are_forgotten(spark, scratch):
    for number in range(4):
        value = b'{"timestamp":%d,"fraud":0}' % int(at(number * 86_400).timestamp() * 1000)
        land(spark, [(0, number, at(number * 86_400), value)], TOPIC_RECORDS, f"{scratch}/in")
        query = jobs.start_dedupe_billing_events(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/chk", once=True)
        run(query)
    assert len(rows_of(spark, f"{scratch}/out")) == 4
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 2


def test_client_sessions_come_out_once(spark, scratch):
    src, out, chk = (f"{scratch}/{name}" for name in ("in", "out", "chk"))
    parts = [[(0, b"1.1.1.1 A"), (3, b"1.1.1.1"), (9, b"2.2.2.2"), (11, b"1.1.1.1")], [(1800, b"1.1.1.1"), (1809, b"2.2.2.2")],
             [(3700, b"1.1.1.1"), (3701, b"1.1.1.1")], [(90_000, b"9.9.9.9")]]
    for number, rows in enumerate(parts):
        land(spark, [(number, i, at(s), v) for i, (s, v) in enumerate(rows)], TOPIC_RECORDS, src)
        run(jobs.start_client_sessions(spark, src, out, chk, once=True))
    run(jobs.start_client_sessions(spark, src, out, chk, once=True))
    seconds = lambda t: (t.replace(tzinfo=UTC) - T0).total_seconds()
    assert sorted((r.ip, seconds(r.session_start), seconds(r.session_end), r.requests, r.peak_frequency)
                  for r in rows_of(spark, out)) == [
        ("1.1.1.1", 0, 1800, 4, 2), ("1.1.1.1", 3700, 3701, 2, 2), ("2.2.2.2", 9, 9, 1, 1), ("2.2.2.2", 1809, 1809, 1, 1)]


def test_silent_topics_still_close_their_last_minute(spark, scratch):
    out, chk = f"{scratch}/out", f"{scratch}/chk"
    for topic, rows in {"a": [(0, 1, at(5), b"x"), (0, 1, at(5), b"x"), (0, 2, at(59), None), (0, 3, at(200), b"\xff")],
                        "b": [(0, 1, at(5), b"")]}.items():
        land(spark, rows, TOPIC_RECORDS, f"{scratch}/topics/{topic}")

    def published():
        return sorted(tuple(json.loads(bytes(r.value)).values()) for r in read_topic(spark, out).collect())

    base = int(T0.timestamp() * 1000)
    for _ in range(2):                                   # a restart repeats nothing
        spark.conf.set("eventlens.trigger.interval", "1 second")
        query = jobs.start_topic_activity(spark, f"{scratch}/topics", out, chk, names="a,b")
        spark.conf.unset("eventlens.trigger.interval")
        for _ in range(60):
            time.sleep(1)
            if query.exception() or (os.path.exists(out) and len(published()) == 3):
                break
        time.sleep(3)
        query.stop()
        assert published() == [("a", base + 60_000, 2, 1, 1, None), ("a", base + 240_000, 1, 1, 1, 2),
                               ("b", base + 60_000, 1, 0, 0, None)]


def test_floods_shut_their_client_out_once(spark, scratch):
    src, topic, chk = f"{scratch}/in", f"{scratch}/topic", f"{scratch}/chk"
    land(spark, [(0, i, at(3), b"1.1.1.1") for i in range(3)] + [(0, 9, at(3), b"2.2.2.2")], TOPIC_RECORDS, src)
    land(spark, [(0, 10, FAR, b"2.2.2.2")], TOPIC_RECORDS, src)
    for _ in range(2):
        run(jobs.start_client_blocks(spark, src, topic, chk, min_requests=3, block_s=60, once=True))
    base = int(T0.timestamp() * 1000)
    assert [json.loads(bytes(r.value)) for r in rows_of(spark, topic)] == [
        {"ip": "1.1.1.1", "start": base + 10_000, "end": base + 70_000}]
