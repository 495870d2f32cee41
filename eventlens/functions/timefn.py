"""Event-time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ride_event_time() -> Column:
    """A START happens at its start time, an END at its end time."""
    return F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))


def epoch_millis(ts: Column | str) -> Column:
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def window_end_millis(window_col: str = "window") -> Column:
    """The end of a ``F.window`` struct, in epoch milliseconds."""
    return F.unix_millis(F.col(f"{window_col}.end"))


def millis_to_timestamp(ms: Column | str) -> Column:
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)
