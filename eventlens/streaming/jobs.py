"""Streaming jobs.

Each job reads its input folder as a stream (files in landing order, a few
per micro-batch), applies the same operators as the batch job, and writes
to tables with its progress and state in a checkpoint.  Topics are folders or
``kafka://brokers/topic`` locations.  Windowed results use append mode behind a
watermark, so each window is written once, when it can no longer change (jobs
that publish windows to a topic also take ``mode="update"``, which does not
wait for later rows); late rows behind the watermark are dropped, as any
bounded-disorder stream does (``late_ride_events`` and
``late_telemetry_frames`` report which rows those are).

Every ``start_*`` function returns the started ``StreamingQuery`` (or a list
of them).  ``once=True`` processes everything available and stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from eventlens.functions.codecs import billing_json
from eventlens.functions.geo import DEFAULT_GRID, CityGrid
from eventlens.functions.timefn import ride_event_time
from eventlens.plans import billing as billing_plans
from eventlens.plans import ledger
from eventlens.plans import rides as ride_plans
from eventlens.plans import searches as search_plans
from eventlens.plans import telemetry as telemetry_plans
from eventlens.plans import topics as topic_plans
from eventlens.schemas import RIDE_EVENTS, RIDE_FARES
from eventlens.session import ensure_utc
from eventlens.sources.tables import read_table_stream
from eventlens.sources.topics import read_topic_stream
from eventlens.streaming import pairing, states
from eventlens.streaming.sinks import to_table, to_tables, to_topic

RIDE_DISORDER = "60 seconds"
SENSOR_DISORDER = "0 seconds"
ARRIVAL_DISORDER = "0 seconds"


def _rides(spark: SparkSession, path: str, files: int) -> DataFrame:
    ensure_utc(spark)
    return read_table_stream(spark, path, RIDE_EVENTS, files)


def _records(spark: SparkSession, path: str, files: int) -> DataFrame:
    ensure_utc(spark)
    return read_topic_stream(spark, path, files)


def _as_text(kinds: dict[str, str]) -> Column:
    """A row's columns as one JSON object, for state functions; times as
    microseconds, which its writer would cut."""
    return F.to_json(F.struct(*[(F.unix_micros(c) if kind == "timestamp" else F.col(c)).alias(c)
                                for c, kind in kinds.items()]))


def _as_columns(column: str, kinds: dict[str, str]) -> list[Column]:
    schema = ", ".join(f"{c} {'long' if kind == 'timestamp' else kind}" for c, kind in kinds.items())
    row = F.from_json(column, schema)
    return [(F.timestamp_micros(row[c]) if kind == "timestamp" else row[c]).alias(c) for c, kind in kinds.items()]


# --- rides -------------------------------------------------------------------

def start_ride_cleansing(spark, input_path, output_path, checkpoint, *, once=False,
                         files_per_batch=1000, grid: CityGrid = DEFAULT_GRID) -> StreamingQuery:
    """Cleansed ride events, appended to a table."""
    rides = _rides(spark, input_path, files_per_batch)
    return to_table(ride_plans.cleanse(rides, grid), output_path, checkpoint, once=once,
                    name="ride_cleansing")


def start_ride_cleansing_to_topic(spark, input_path, topic_path, checkpoint, *, once=False,
                                  files_per_batch=1000, grid: CityGrid = DEFAULT_GRID) -> StreamingQuery:
    """Cleansed ride events published as feed-text topic records."""
    rides = _rides(spark, input_path, files_per_batch)
    payloads = ride_plans.ride_payloads(ride_plans.cleanse(rides, grid))
    return to_topic(payloads, "payload", topic_path, checkpoint, once=once,
                    name="ride_cleansing_to_topic")


def start_rides_from_topic(spark, topic_path, output_path, checkpoint, *, once=False,
                           files_per_batch=1000) -> StreamingQuery:
    """Ride events read back from a topic of feed text, appended to a table."""
    records = _records(spark, topic_path, files_per_batch)
    events = ride_plans.decode_payloads(records.select(F.col("value").cast("string").alias("p")), "p")
    return to_table(events, output_path, checkpoint, once=once, name="rides_from_topic")


def _popular_from_events(events: DataFrame, min_count: int, size: str, slide: str,
                         disorder: str, grid: CityGrid) -> DataFrame:
    points = ride_plans.to_grid_points(events, grid).withWatermark("event_time", disorder)
    return ride_plans.popular(ride_plans.count_cells(points, size, slide), min_count, grid)


def start_popular_places(spark, input_path, output_path, checkpoint, *, once=False,
                         files_per_batch=1000, min_count=20, size="15 minutes", slide="5 minutes",
                         disorder=RIDE_DISORDER, grid: CityGrid = DEFAULT_GRID) -> StreamingQuery:
    """Popular places; each window is written once the watermark passes it."""
    rides = ride_plans.cleanse(_rides(spark, input_path, files_per_batch), grid)
    return to_table(_popular_from_events(rides, min_count, size, slide, disorder, grid),
                    output_path, checkpoint, once=once, name="popular_places")


def start_popular_places_from_topic(spark, topic_path, output_path, checkpoint, *, once=False,
                                    files_per_batch=1000, min_count=20, size="15 minutes",
                                    slide="5 minutes", disorder=RIDE_DISORDER,
                                    grid: CityGrid = DEFAULT_GRID) -> StreamingQuery:
    """Popular places from the cleansed-ride topic; a job separate from the
    publisher, with no geofence of its own."""
    records = _records(spark, topic_path, files_per_batch)
    events = ride_plans.decode_payloads(records.select(F.col("value").cast("string").alias("p")), "p")
    return to_table(_popular_from_events(events, min_count, size, slide, disorder, grid),
                    output_path, checkpoint, once=once, name="popular_places_from_topic")


def start_long_rides(spark, input_path, output_path, checkpoint, *, once=False,
                     files_per_batch=1000, wait_s=7200, remember_s=86_400, disorder=RIDE_DISORDER,
                     grid: CityGrid = DEFAULT_GRID) -> StreamingQuery:
    """Rides without an END within ``wait_s`` of their first START, emitted once event
    time has passed that point.

    Each ride's first START to arrive is kept in state and decides.  A decided ride is
    remembered for ``remember_s`` more seconds, so that a START sent again gives no
    second alert.  Late rows still count: each event comes with a tick that moves the
    stream's clock, while the event itself has no time by which Spark could drop it."""
    rides = ride_plans.cleanse(_rides(spark, input_path, files_per_batch), grid)
    row = {"start_time": "timestamp", "end_time": "timestamp", "start_lon": "float", "start_lat": "float",
           "end_lon": "float", "end_lat": "float", "taxi_id": "long", "driver_id": "long", "passenger_cnt": "smallint"}
    events = (rides.withColumn("tick", F.explode(F.array(F.lit(False), F.lit(True))))
              .withColumn("clock", F.when(F.col("tick"), ride_event_time())).withWatermark("clock", disorder)
              .select("ride_id", "is_start", "tick", "clock", F.unix_micros("arrival_time").alias("arrival"),
                      F.unix_micros(ride_event_time()).alias("at"), F.when(~F.col("tick"), _as_text(row)).alias("row")))
    states.ship_to_workers()
    alerts = events.groupBy("ride_id").applyInPandasWithState(
        states.long_ride_alerts(wait_s * 1_000_000, remember_s * 1_000_000), states.RIDE, states.RIDE_STATE,
        "append", GroupStateTimeout.EventTimeTimeout)
    return to_table(alerts.select("ride_id", *_as_columns("row", row)), output_path, checkpoint, once=once,
                    name="long_rides")


# --- fares -------------------------------------------------------------------

def start_hourly_top_driver(spark, input_path, output_path, checkpoint, *, once=False,
                            files_per_batch=1000, disorder=RIDE_DISORDER) -> StreamingQuery:
    """Per hour, the driver with the highest mean tip: two chained windowed
    aggregations, each emitting once the watermark closes the hour."""
    ensure_utc(spark)
    fares = read_table_stream(spark, input_path, RIDE_FARES, files_per_batch)
    means = (fares.where(F.col("tip").isNotNull()).withWatermark("event_time", disorder)
             .groupBy(F.window("event_time", "1 hour"), "driver_id")
             .agg(F.avg(F.col("tip").cast("double")).alias("avg_tip")))
    best = F.max(F.struct(F.col("avg_tip").alias("v"), F.bitwise_not("driver_id").alias("k")))
    top = (means.where(~F.isnan("avg_tip"))
           .groupBy(F.window(F.window_time("window"), "1 hour").alias("hour"))
           .agg(best.alias("b"))
           .select(F.unix_millis(F.col("hour.end")).alias("window_end"),
                   F.bitwise_not(F.col("b.k")).alias("driver_id"), F.col("b.v").alias("avg_tip")))
    return to_table(top, output_path, checkpoint, once=once, name="hourly_top_driver")


def start_enriched_rides(spark, rides_path, fares_path, output_path, checkpoint, *, once=False,
                         files_per_batch=1000) -> StreamingQuery:
    """Rides paired with fares as both feeds arrive, one waiting row per
    ride id in the state store; a paired row is freed at once."""
    ensure_utc(spark)
    ends = read_table_stream(spark, rides_path, RIDE_EVENTS, files_per_batch).where(~F.col("is_start"))
    fares = read_table_stream(spark, fares_path, RIDE_FARES, files_per_batch)
    ride = {"start_time": "timestamp", "end_time": "timestamp", "start_lon": "float", "start_lat": "float",
            "end_lon": "float", "end_lat": "float", "taxi_id": "long", "driver_id": "long"}
    fare = {"fare_time": "timestamp", "payment_type": "string", "tip": "float", "tolls": "float",
            "total_fare": "float"}
    r = ends.select("ride_id", "arrival_time", F.lit(0).alias("side"), F.col("end_time").alias("t"),
                    _as_text(ride).alias("row"))
    f = (fares.withColumnRenamed("event_time", "fare_time")
         .select("ride_id", "arrival_time", F.lit(1).alias("side"), F.col("fare_time").alias("t"),
                 _as_text(fare).alias("row")))
    pairing.ship_to_workers()
    pairs = (r.unionByName(f).groupBy("ride_id").applyInPandasWithState(
        pairing.pair_slot, pairing.PAIR, pairing.SLOT, "append", GroupStateTimeout.NoTimeout)
        .select("ride_id", *_as_columns("ride", ride), *_as_columns("fare", fare)))
    return to_table(pairs, output_path, checkpoint, once=once, name="enriched_rides")


def start_ride_ledger(spark, rides_path, fares_path, output_path, checkpoint, *, once=False,
                      files_per_batch=1000) -> StreamingQuery:
    """Keep the ride ledger up to date as both feeds arrive.

    A batch adds what its rows say and rewrites nothing, so it costs the same however
    large the ledger is, and other jobs see whole batches only.  They read the ledger
    with ``read_live_ledger``, which takes the latest value of each column."""
    ensure_utc(spark)
    facts = ledger.ride_facts(read_table_stream(spark, rides_path, RIDE_EVENTS, files_per_batch),
                              read_table_stream(spark, fares_path, RIDE_FARES, files_per_batch))
    return to_table(facts, output_path, checkpoint, once=once, name="ride_ledger")


def start_fare_reconciliation(spark, rides_path, fares_path, rides_out, fares_out, checkpoint, *,
                              once=False, files_per_batch=1000, deadline="6 hours",
                              disorder=RIDE_DISORDER, skip_modulus=1000) -> StreamingQuery:
    """Unmatched rides and unmatched fares, whole rows, each to its own table.

    A watermarked full outer join on ``ride_id`` with
    ``fare_time <= ride_time <= fare_time + deadline``: a fare waits
    ``deadline`` of event time, a ride only until its own end time; rows
    evicted without a partner come out null-padded and are routed by side.
    """
    ensure_utc(spark)
    ends = (read_table_stream(spark, rides_path, RIDE_EVENTS, files_per_batch)
            .where(~F.col("is_start") & (F.col("ride_id") % skip_modulus != 0))
            .select(F.col("ride_id").alias("r_id"), F.col("end_time").alias("r_time"),
                    F.struct(*RIDE_EVENTS.fieldNames()).alias("ride"))
            .withWatermark("r_time", disorder))
    fares = (read_table_stream(spark, fares_path, RIDE_FARES, files_per_batch)
             .select(F.col("ride_id").alias("f_id"), F.col("event_time").alias("f_time"),
                     F.struct(*RIDE_FARES.fieldNames()).alias("fare"))
             .withWatermark("f_time", disorder))
    cond = (F.col("r_id") == F.col("f_id")) & (F.col("r_time") >= F.col("f_time")) & \
        (F.col("r_time") <= F.col("f_time") + F.expr(f"INTERVAL {deadline}"))
    joined = ends.join(fares, cond, "fullOuter").select("ride", "fare")
    return to_tables(joined, {"rides": (rides_out, F.col("fare").isNull(), "ride.*"),
                              "fares": (fares_out, F.col("ride").isNull(), "fare.*")},
                     checkpoint, once=once, name="fare_reconciliation")


# --- telemetry ---------------------------------------------------------------

def start_ingest_telemetry(spark, topic_path, readings_out, quarantine_out, checkpoint, *,
                           once=False, files_per_batch=1000) -> StreamingQuery:
    """Typed readings to one table, quarantined frames (with reason) to
    another, from one pass over the topic."""
    frames = telemetry_plans.decode_frames(_records(spark, topic_path, files_per_batch))
    record = ["topic_partition", "topic_offset", "arrival_time"]
    return to_tables(frames, {
        "readings": (readings_out, F.col("reason").isNull(), *record, "event_time", "sensor_id",
                     F.col("reading").alias("value")),
        "quarantine": (quarantine_out, F.col("reason").isNotNull(), *record,
                       F.col("raw_value").alias("value"), "reason")},
        checkpoint, once=once, name="ingest_telemetry")


def start_sensor_alerts(spark, topic_path, alerts_topic, quarantine_out, checkpoint, *, once=False,
                        files_per_batch=1000, threshold=telemetry_plans.ALERT_MEAN,
                        size="5 seconds", disorder=SENSOR_DISORDER,
                        mode="append") -> list[StreamingQuery]:
    """5-second window means at or above ``threshold``, published as CSV
    lines to an output topic once each window closes.  A second query writes bad
    frames, with the reason, to ``quarantine_out``."""
    records = _records(spark, topic_path, files_per_batch)
    readings = telemetry_plans.readings_of(records)
    bad = telemetry_plans.decode_frames(records).where(F.col("reason").isNotNull()).select(
        "topic_partition", "topic_offset", "arrival_time", F.col("raw_value").alias("value"), "reason")
    means = telemetry_plans.window_means(readings.withWatermark("event_time", disorder), size)
    alerts = telemetry_plans.alerts_of(means, threshold)
    return [to_topic(alerts, "payload", alerts_topic, checkpoint, mode=mode, once=once, name="sensor_alerts"),
            to_table(bad, quarantine_out, f"{checkpoint}_quarantine", once=once, name="sensor_alerts_quarantine")]


def start_dedupe_sensor_readings(spark, topic_path, output_path, checkpoint, *, once=False,
                                 files_per_batch=1000, disorder=SENSOR_DISORDER) -> StreamingQuery:
    """Distinct readings; a reading's dedupe state is dropped once the
    watermark passes its event time."""
    readings = telemetry_plans.readings_of(_records(spark, topic_path, files_per_batch))
    keyed = readings.select("event_time", "sensor_id", "value",
                            F.col("value").cast("string").alias("_value_text"))
    distinct = (keyed.withWatermark("event_time", disorder)
                .dropDuplicates(["event_time", "sensor_id", "_value_text"]).drop("_value_text"))
    return to_table(distinct, output_path, checkpoint, once=once, name="dedupe_sensor_readings")


# --- search and request logs -------------------------------------------------

def _windowed(records: DataFrame, key: str, size: str, disorder: str) -> DataFrame:
    toks = search_plans.line_tokens(records, key).withWatermark("arrival_time", disorder)
    counted = (toks.groupBy(F.window("arrival_time", size), key)
               .agg(F.count(F.lit(1)).alias("frequency"))
               .select(F.unix_millis(F.col("window.end")).alias("window_end"), key, "frequency"))
    return counted


def start_decode_search_lines(spark, topic_path, output_path, checkpoint, *, once=False,
                              files_per_batch=1000) -> StreamingQuery:
    """Search records as UTF-8 lines, appended to a table."""
    lines = search_plans.decoded_lines(_records(spark, topic_path, files_per_batch))
    return to_table(lines, output_path, checkpoint, once=once, name="decode_search_lines")


def start_trending_searches(spark, topic_path, output_topic, checkpoint, *, once=False,
                            files_per_batch=1000, size="10 seconds",
                            disorder=ARRIVAL_DISORDER,
                            mode="append") -> StreamingQuery:
    """Search-term counts per 10-second window published as JSON lines."""
    counted = _windowed(_records(spark, topic_path, files_per_batch), "word", size, disorder)
    payloads = counted.select(search_plans.count_payload("word").alias("payload"))
    return to_topic(payloads, "payload", output_topic, checkpoint, mode=mode, once=once,
                    name="trending_searches")


def start_request_rates(spark, topic_path, output_topic, checkpoint, *, once=False,
                        files_per_batch=1000, size="10 seconds",
                        disorder=ARRIVAL_DISORDER,
                        mode="append") -> StreamingQuery:
    """Requests per client and 10-second window published as JSON lines."""
    counted = _windowed(_records(spark, topic_path, files_per_batch), "ip", size, disorder)
    payloads = counted.select(search_plans.count_payload("ip").alias("payload"))
    return to_topic(payloads, "payload", output_topic, checkpoint, mode=mode, once=once, name="request_rates")


def start_request_flood_alerts(spark, topic_path, output_path, checkpoint, *, once=False,
                               files_per_batch=1000, min_requests=50, size="10 seconds",
                               disorder=ARRIVAL_DISORDER) -> StreamingQuery:
    """Clients with at least ``min_requests`` in a window, once it closes."""
    counted = _windowed(_records(spark, topic_path, files_per_batch), "ip", size, disorder)
    return to_table(counted.where(F.col("frequency") >= min_requests), output_path, checkpoint,
                    once=once, name="request_flood_alerts")


def start_client_blocks(spark, topic_path, output_topic, checkpoint, *, once=False, files_per_batch=1000,
                        min_requests=50, block_s=600, disorder=ARRIVAL_DISORDER) -> StreamingQuery:
    """Orders to shut a flooding client out, published as JSON lines once the window with
    the flood closes: ``{"ip":<address>,"start":<ms>,"end":<ms>}``.  A later order for the
    same client extends an earlier one; the batch job lists the joined blocks."""
    counted = _windowed(_records(spark, topic_path, files_per_batch), "ip",
                        f"{search_plans.FLOOD_WINDOW_S} seconds", disorder)
    orders = search_plans.flood_blocks(counted.where(F.col("frequency") >= min_requests), block_s)
    payload = F.to_json(F.struct("ip", *[F.unix_millis(c).alias(c) for c in ("start", "end")]))
    return to_topic(orders.select(payload.alias("payload")), "payload", output_topic, checkpoint, once=once,
                    name="client_blocks")


def start_client_sessions(spark, topic_path, output_path, checkpoint, *, once=False, files_per_batch=1000,
                          gap_s=1800, disorder=ARRIVAL_DISORDER) -> StreamingQuery:
    """Each client's sessions, once they can no longer grow."""
    toks = search_plans.line_tokens(_records(spark, topic_path, files_per_batch), "ip")
    events = toks.withWatermark("arrival_time", disorder).select("ip", "arrival_time",
                                                                 F.unix_micros("arrival_time").alias("at"))
    states.ship_to_workers()
    sessions = events.groupBy("ip").applyInPandasWithState(
        states.follow_sessions(gap_s * 1_000_000, 10_000_000), states.SESSION, states.SESSION_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    return to_table(sessions, output_path, checkpoint, once=once, name="client_sessions")


def start_topic_activity(spark, topics_path, output_topic, checkpoint, *, once=False, files_per_batch=1000,
                         names=",".join(topic_plans.TOPICS), disorder="10 minutes") -> StreamingQuery:
    """Every topic's minutes as JSON lines, published when the clock has passed them,
    also when the topic has fallen silent.

    ``topics_path`` holds the topics by name (a folder, or ``kafka://brokers``).  Tasks
    add up their records before the topic's state sees them.  With ``once`` the
    newest minutes stay open until the next run."""
    facts = None
    for name in names.split(","):
        records = topic_plans.record_facts(_records(spark, f"{topics_path.rstrip('/')}/{name}", files_per_batch), name)
        records = records.withWatermark("arrival_time", disorder)
        facts = records if facts is None else facts.union(records)
    record = ["topic", "topic_partition", "topic_offset", "arrival_time"]       # copies agree in all of these
    states.ship_to_workers()
    minutes = (facts.dropDuplicates(record).select("topic", "window_end", "unreadable", F.col("bytes").alias("value_bytes"))
               .mapInPandas(states.add_up_minutes, "topic string, window_end long, records long, unreadable long, value_bytes long")
               .groupBy("topic").applyInPandasWithState(states.close_minutes, states.ACTIVITY, states.ACTIVITY_STATE,
                                                        "append", GroupStateTimeout.ProcessingTimeTimeout))
    payload = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("payload")
    if once:                # else Spark would go on for as long as any minute is open
        spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        return to_topic(minutes.select(payload), "payload", output_topic, checkpoint, once=once, name="topic_activity")
    finally:
        if once:
            spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")


# --- billing -----------------------------------------------------------------

def start_ingest_billing(spark, topic_path, events_out, quarantine_out, checkpoint, *,
                         once=False, files_per_batch=1000) -> StreamingQuery:
    """Typed billing events to one table, records with an error to a
    quarantine table."""
    typed = billing_plans.typed_billing(_records(spark, topic_path, files_per_batch))
    return to_tables(typed, {"events": (events_out, F.col("error").isNull()),
                             "quarantine": (quarantine_out, F.col("error").isNotNull())},
                     checkpoint, once=once, name="ingest_billing")


def start_export_billing(spark, topic_path, output_topic, checkpoint, *, once=False,
                         files_per_batch=1000) -> StreamingQuery:
    """Valid billing events re-published with numeric JSON members."""
    valid = billing_plans.valid_billing(_records(spark, topic_path, files_per_batch))
    payloads = valid.select(billing_json(F.col("event_time"), F.col("fraud")).alias("payload"))
    return to_topic(payloads, "payload", output_topic, checkpoint, once=once, name="export_billing")


def _plausible() -> Column:
    """Whether a billing event's time is one that may move the stream's clock: not
    before 1970 and at most a day ahead of its arrival."""
    return F.col("event_time").between(0, F.unix_millis("arrival_time") + 86_400_000)


def start_dedupe_billing_events(spark, topic_path, output_path, checkpoint, *, once=False,
                                files_per_batch=1000, disorder="1 hour") -> StreamingQuery:
    """Distinct (event_time, fraud) events, each forgotten once event time has moved
    ``disorder`` past it.  An event with an implausible time goes by its arrival, since
    its own time would make the stream forget all others."""
    valid = billing_plans.valid_billing(_records(spark, topic_path, files_per_batch))
    moment = F.when(_plausible(), F.timestamp_millis("event_time")).otherwise(F.col("arrival_time"))
    distinct = (valid.withColumn("_t", moment).withWatermark("_t", disorder)
                .dropDuplicatesWithinWatermark(["event_time", "fraud"]).select("event_time", "fraud"))
    return to_table(distinct, output_path, checkpoint, once=once, name="dedupe_billing_events")


# --- more windowed aggregates ------------------------------------------------

def start_cell_window_counts(spark, input_path, output_path, checkpoint, *, once=False,
                             files_per_batch=1000, size="15 minutes", slide="5 minutes",
                             disorder=RIDE_DISORDER, grid: CityGrid = DEFAULT_GRID) -> StreamingQuery:
    """Departures and arrivals per cell and sliding window, no threshold."""
    rides = ride_plans.cleanse(_rides(spark, input_path, files_per_batch), grid)
    points = ride_plans.to_grid_points(rides, grid).withWatermark("event_time", disorder)
    counts = ride_plans.count_cells(points, size, slide).select(
        "cell_id", "window_end", "is_start", "ride_count")
    return to_table(counts, output_path, checkpoint, once=once, name="cell_window_counts")


def start_sensor_window_means(spark, topic_path, output_path, checkpoint, *, once=False,
                              files_per_batch=1000, size="5 seconds",
                              disorder=SENSOR_DISORDER) -> StreamingQuery:
    """Mean reading and count per sensor and window, once each closes."""
    readings = telemetry_plans.readings_of(_records(spark, topic_path, files_per_batch))
    means = telemetry_plans.window_means(readings.withWatermark("event_time", disorder), size)
    return to_table(means, output_path, checkpoint, once=once, name="sensor_window_means")


def start_billing_fraud_rate(spark, topic_path, output_path, checkpoint, *, once=False,
                             files_per_batch=1000, size="1 hour",
                             disorder="0 seconds") -> list[StreamingQuery]:
    """Events, fraud events and their share per hour of event time.

    Events more than a day ahead of their arrival, or before 1970, would close
    every later hour; a second query writes them to ``<output>_implausible``."""
    valid = billing_plans.valid_billing(_records(spark, topic_path, files_per_batch))
    timed = (valid.where(_plausible()).withColumn("_t", F.timestamp_millis("event_time"))
             .withWatermark("_t", disorder))
    counted = (timed.groupBy(F.window("_t", size))
               .agg(F.count(F.lit(1)).alias("events"),
                    F.count(F.when(F.col("fraud") == 1, 1)).alias("fraud_events"))
               .select(F.unix_millis(F.col("window.end")).alias("window_end"), "events",
                       "fraud_events",
                       (F.col("fraud_events") / F.col("events")).cast("double").alias("fraud_share")))
    return [to_table(counted, output_path, checkpoint, once=once, name="billing_fraud_rate"),
            to_table(valid.where(~_plausible()), f"{output_path}_implausible", f"{checkpoint}_implausible",
                     once=once, name="billing_fraud_rate_implausible")]


def start_approx_distinct_clients(spark, topic_path, output_path, checkpoint, *, once=False,
                                  files_per_batch=1000, size="1 minute", lg_config_k=14,
                                  disorder=ARRIVAL_DISORDER) -> StreamingQuery:
    """Requests and an HLL estimate of distinct clients per minute; the
    sketch is the window's state."""
    toks = search_plans.line_tokens(_records(spark, topic_path, files_per_batch), "ip")
    counted = (toks.withWatermark("arrival_time", disorder)
               .groupBy(F.window("arrival_time", size))
               .agg(F.count(F.lit(1)).alias("requests"),
                    F.hll_sketch_estimate(F.hll_sketch_agg("ip", lg_config_k)).alias("distinct_clients"))
               .select(F.unix_millis(F.col("window.end")).alias("window_end"), "requests",
                       "distinct_clients"))
    return to_table(counted, output_path, checkpoint, once=once, name="approx_distinct_clients")
