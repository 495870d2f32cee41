"""Hand-made rows for the boundary rules of each operator.  All rows here
are made up for the tests."""

import datetime as dt
import math
import random
import struct

import pytest
from pyspark.sql import functions as F
from eventlens.functions.text import decode_utf8, tokens
from eventlens.operators.lateness import late_rows
from eventlens.operators.ordering import dedupe_exact
from eventlens.operators.quotations import body_error
from eventlens.schemas import RIDE_EVENTS, RIDE_FARES

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 5, 0, 0, 0, tzinfo=UTC)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def ride(ride_id, is_start, start, end, arrival, lon=-73.98, lat=40.75, elon=-73.97, elat=40.76,
         taxi=1, driver=1):
    return (ride_id, is_start, start, end, lon, lat, elon, elat, taxi, driver, 1, arrival)


def fare(ride_id, event_time, arrival, tip=1.0, driver=1):
    return (ride_id, 1, driver, event_time, "CARD", tip, 0.0, 10.0, arrival)


def rides_df(spark, rows):
    return spark.createDataFrame(rows, RIDE_EVENTS)


def fares_df(spark, rows):
    return spark.createDataFrame(rows, RIDE_FARES)


# --- geofence and grid -------------------------------------------------------


# --- tips --------------------------------------------------------------------


# --- matching ----------------------------------------------------------------

def _pair_model(events):
    """One waiting slot per key, fed in arrival order."""
    slot, pairs = None, []
    for side, name in events:
        if slot is not None and slot[0] != side:
            pairs.append((name, slot[1]) if side == "R" else (slot[1], name))
            slot = None
        else:
            slot = (side, name)
    return sorted(pairs)


# --- lateness ----------------------------------------------------------------

def test_exactly_tolerance_behind_is_on_time(spark):
    rows = [(1, at(100), at(1)), (2, at(40), at(2)), (3, at(39), at(3)), (4, at(39), at(1))]
    df = spark.createDataFrame(rows, "id int, event_time timestamp, arrival_time timestamp")
    late = sorted(r.id for r in late_rows(df, "event_time", "arrival_time", 60, 1).collect())
    assert late == [3]


# --- text ----------------------------------------------------------------------

def test_tokens_keep_punctuation_and_tabs(spark):
    df = spark.createDataFrame([("The Lamp lamp, a LAMP",), ("desk\tlamp  an",)], "line string")
    got = sorted((r.token) for r in tokens(df, "line").collect())
    assert got == ["desk\tlamp", "lamp", "lamp", "lamp,"]


def test_invalid_bytes_become_replacement_characters(spark):
    raw = [b"ok", b"a\xffb", b"x\xe2\x82y", b"\xed\xa0\x80z", b""]
    df = spark.createDataFrame([(v,) for v in raw], "v binary")
    got = [r.s for r in df.select(decode_utf8("v").alias("s")).collect()]
    assert got == [v.decode("utf-8", "replace") for v in raw]


# --- telemetry -----------------------------------------------------------------

FRAMES = [  # made-up frames: (payload, expected reason, expected value)
    (b'{"datetime":"5-3-2024_7:4:9","measurements":[{"id":"H","value":40},{"id":"H","value":90}]}', None, 40.0),
    (b'{"datetime":"05-03-2024_07:04:09","measurements":[{"id":"H","value":" 4.5e1 "}]}', None, 45.0),
    (b'{"datetime":"5-3-2024_7:4:9","measurements":[{"id":"T","value":1}]}', "no_h", None),
    (b'{"datetime":"5-3-2024_7:4:9","measurements":[{"id":"h","value":1}]}', "no_h", None),
    (b'{"datetime":"5-3-2024_7:4:9","measurements":[{"id":"H","value":"bad"}]}', "bad_value", None),
    (b'{"datetime":"5-3-2024_7:4:9","measurements":[{"id":"H","value":null}]}', "bad_value", None),
    (b'{"datetime":"31-2-2024_1:1:1","measurements":[{"id":"H","value":1}]}', "bad_time", None),
    (b'{"datetime":"5-3-24_1:1:1","measurements":[{"id":"H","value":1}]}', "bad_time", None),
    (b'{"datetime":"5-3-2024_1:1:60","measurements":[{"id":"H","value":1}]}', "bad_time", None),
    (b'{"datetime":"5-3-2024_7:4:9","measurements":[{', "not_json", None),
    (b'{"datetime":"5-3-2024_7:4:9"}', "not_json", None),
    (b'\xff{}', "not_json", None),
    (None, "not_json", None),
]


def test_dedupe_keeps_signed_zero_and_merges_nan(spark):
    rows = [(T0, "H", 0.0), (T0, "H", -0.0), (T0, "H", float("nan")), (T0, "H", float("nan"))]
    df = spark.createDataFrame(rows, "event_time timestamp, sensor_id string, value float")
    got = dedupe_exact(df, ["event_time", "sensor_id"], ["value"]).collect()
    texts = sorted(str(r.value) for r in got)
    assert texts == ["-0.0", "0.0", "nan"]


# --- billing -------------------------------------------------------------------

BILLS = [  # made-up payloads: (payload, error, event_time, fraud)
    (b'{"timestamp":"1709510404911","fraud":"0"}', None, 1709510404911, 0),
    (b'{"timestamp":1709511206354,"fraud":1}', None, 1709511206354, 1),
    (b'{"fraud":"0","timestamp":"-5","channel":"pos"}', None, -5, 0),
    (b'{"timestamp":" 1709514708963 ","fraud":"0"}', "bad_timestamp", None, None),
    (b'{"timestamp":"17.5","fraud":"0"}', "bad_timestamp", None, None),
    (b'{"timestamp":"99999999999999999999","fraud":"0"}', "bad_timestamp", None, None),
    (b'{"fraud":"0"}', "bad_timestamp", None, None),
    (b'{"timestamp":"1","fraud":"yes"}', "bad_fraud", None, None),
    (b'{"timestamp":"1","fraud":null}', "bad_fraud", None, None),
    (b'{"timestamp":"1","fraud":"0"', "not_json", None, None),
    (b"not json", "not_json", None, None),
    (None, "not_json", None, None),
]


# --- quotations ----------------------------------------------------------------

def test_body_validation(spark):
    rows = [(None, "lamp"), (10, " \t"), (None, None), (-5, "desk"), (0, " ")]
    df = spark.createDataFrame(rows, "price bigint, products string")
    got = [r.e for r in df.select(body_error(F.col("price"), F.col("products")).alias("e")).collect()]
    assert got == ["price", "products", "price,products", None, None]


# --- ride feed -----------------------------------------------------------------
