"""Command-line entry point for every job.

Streaming jobs::

    python -m eventlens.streaming.runner popular_places \\
        --input /data/ride_events --output /data/popular_places \\
        --checkpoint /chk/popular_places --set min_count=20 [--once]

Batch jobs write their result as a table::

    python -m eventlens.streaming.runner batch hourly_top_driver \\
        --data /data/tables --output /data/hourly_top_driver

    python -m eventlens.streaming.runner quotation_requests_apply \\
        --data /data/tables --output /data/quotations/v2

    python -m eventlens.streaming.runner append_quotations \\
        --data /data/tables --output /data/tables/quotations.parquet

``--set name=value`` passes a job parameter (numbers are parsed).  With
``--once`` a stream processes what is available and stops; otherwise it
runs until stopped and resumes from its checkpoint on restart.  Ship the
package to executors with ``spark-submit --py-files``.
"""

from __future__ import annotations

import argparse
import json
import sys
import time

from pyspark.errors import AnalysisException

from eventlens.session import build_session
from eventlens.streaming import jobs
from eventlens.streaming.sinks import INTERVAL_SETTING

# Streaming jobs: name -> (function, names of its location arguments).
STREAMS = {
    "ride_cleansing": (jobs.start_ride_cleansing, ["input", "output", "checkpoint"]),
    "ride_cleansing_to_topic": (jobs.start_ride_cleansing_to_topic, ["input", "output", "checkpoint"]),
    "rides_from_topic": (jobs.start_rides_from_topic, ["input", "output", "checkpoint"]),
    "popular_places": (jobs.start_popular_places, ["input", "output", "checkpoint"]),
    "popular_places_from_topic": (jobs.start_popular_places_from_topic, ["input", "output", "checkpoint"]),
    "long_rides": (jobs.start_long_rides, ["input", "output", "checkpoint"]),
    "hourly_top_driver": (jobs.start_hourly_top_driver, ["input", "output", "checkpoint"]),
    "enriched_rides": (jobs.start_enriched_rides, ["input", "fares", "output", "checkpoint"]),
    "ride_ledger": (jobs.start_ride_ledger, ["input", "fares", "output", "checkpoint"]),
    "fare_reconciliation": (jobs.start_fare_reconciliation,
                            ["input", "fares", "output", "second_output", "checkpoint"]),
    "ingest_telemetry": (jobs.start_ingest_telemetry, ["input", "output", "second_output", "checkpoint"]),
    "sensor_alerts": (jobs.start_sensor_alerts, ["input", "output", "second_output", "checkpoint"]),
    "dedupe_sensor_readings": (jobs.start_dedupe_sensor_readings, ["input", "output", "checkpoint"]),
    "decode_search_lines": (jobs.start_decode_search_lines, ["input", "output", "checkpoint"]),
    "trending_searches": (jobs.start_trending_searches, ["input", "output", "checkpoint"]),
    "request_rates": (jobs.start_request_rates, ["input", "output", "checkpoint"]),
    "client_blocks": (jobs.start_client_blocks, ["input", "output", "checkpoint"]),
    "client_sessions": (jobs.start_client_sessions, ["input", "output", "checkpoint"]),
    "topic_activity": (jobs.start_topic_activity, ["input", "output", "checkpoint"]),
    "request_flood_alerts": (jobs.start_request_flood_alerts, ["input", "output", "checkpoint"]),
    "ingest_billing": (jobs.start_ingest_billing, ["input", "output", "second_output", "checkpoint"]),
    "export_billing": (jobs.start_export_billing, ["input", "output", "checkpoint"]),
    "dedupe_billing_events": (jobs.start_dedupe_billing_events, ["input", "output", "checkpoint"]),
    "cell_window_counts": (jobs.start_cell_window_counts, ["input", "output", "checkpoint"]),
    "sensor_window_means": (jobs.start_sensor_window_means, ["input", "output", "checkpoint"]),
    "billing_fraud_rate": (jobs.start_billing_fraud_rate, ["input", "output", "checkpoint"]),
    "approx_distinct_clients": (jobs.start_approx_distinct_clients, ["input", "output", "checkpoint"]),
}


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def _params(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs or []:
        key, _, val = pair.partition("=")
        out[key] = _value(val)
    return out


def _first_schema(spark, path: str, queries: list):
    """The output table's schema once something has been written; None if the
    queries end without writing anything."""
    while True:
        running = any(query.isActive for query in queries)
        try:
            return spark.read.parquet(path).schema
        except AnalysisException:
            if not running:
                return None
        time.sleep(1)


def batch_jobs() -> dict:
    """Batch jobs by name, each a function of ``(spark, data_dir, **params)``."""
    from eventlens.plans import billing, fares, ledger, models, quotations, replays, rides, searches, telemetry, topics
    found = {}
    for module in (rides, fares, telemetry, searches, billing, quotations, models, topics, replays, ledger):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ \
                    and not name.startswith("_") and fn.__code__.co_varnames[:2] == ("spark", "data_dir") \
                    and getattr(fn, "__annotations__", {}).get("return") == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="eventlens",
        description="streaming jobs: " + ", ".join(sorted(STREAMS)) + "; batch jobs: 'batch <name>'"
                    " (any job in eventlens.plans), quotation_requests_apply, append_quotations,"
                    " tip_model, ride_duration_model")
    parser.add_argument("job")
    parser.add_argument("name", nargs="?", help="batch job name, after 'batch'")
    for opt in ("input", "fares", "output", "second_output", "checkpoint", "data", "master"):
        parser.add_argument(f"--{opt.replace('_', '-')}", dest=opt)
    parser.add_argument("--set", action="append", dest="params", metavar="NAME=VALUE")
    parser.add_argument("--once", action="store_true")
    parser.add_argument("--files-per-batch", type=int, default=1000)
    parser.add_argument("--interval", help="time between micro-batches, such as '1 minute'")
    parser.add_argument("--console", action="store_true",
                        help="also print the output table's new rows as they are written")
    args = parser.parse_args(argv)
    spark = build_session(f"eventlens-{args.name or args.job}", master=args.master)
    params = _params(args.params)
    if args.interval:
        spark.conf.set(INTERVAL_SETTING, args.interval)

    if args.job == "quotation_requests_apply":
        from eventlens.plans.quotation_jobs import run_quotation_batch
        print(json.dumps(run_quotation_batch(spark, args.data, args.output)))
        return 0
    if args.job in ("tip_model", "ride_duration_model"):
        from eventlens.plans import models
        train = models.train_tip_model if args.job == "tip_model" else models.train_duration_model
        print(json.dumps(train(spark, args.data, args.output, **params)))
        return 0
    if args.job == "batch":
        from eventlens.sources.snapshots import write_snapshot
        fn = batch_jobs()[args.name]
        write_snapshot(fn(spark, args.data, **params), args.output, read_from=[args.data])
        return 0
    if args.job == "append_quotations":
        from eventlens.plans.quotation_jobs import append_inserts
        print(json.dumps(append_inserts(spark, args.data, args.output)))
        return 0

    fn, locations = STREAMS[args.job]
    paths = [getattr(args, loc) for loc in locations]
    if any(p is None for p in paths):
        parser.error(f"{args.job} needs --{' --'.join(l.replace('_', '-') for l in locations)}")
    started = fn(spark, *paths, once=args.once, files_per_batch=args.files_per_batch, **params)
    queries = started if isinstance(started, list) else [started]
    if args.console:
        from eventlens.sources.tables import read_table_stream
        from eventlens.streaming.sinks import to_console
        written = _first_schema(spark, args.output, queries)
        if written:
            queries.append(to_console(read_table_stream(spark, args.output, written, 10),
                                      f"{args.checkpoint.rstrip('/')}_console", once=args.once))
    for query in queries:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
