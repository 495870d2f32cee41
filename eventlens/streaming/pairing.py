"""The pairing slot of the streaming ``enriched_rides`` job: one waiting row
per ride id, kept in the state store between micro-batches.

Rows travel as text that Spark writes and reads, so ids, NaN and null values
come back exactly as they went in.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle

SLOT = "side int, row string"
PAIR = "ride_id long, ride string, fare string"


def pair_slot(key, batches, state):
    """A row meets a waiting row of the other side and pairs with it, which
    frees the slot, or takes the slot."""
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["arrival_time", "side", "t"], kind="stable")
    waiting, pairs = (state.get if state.exists else None), []
    for side, row in zip(rows["side"].tolist(), rows["row"].tolist()):
        if waiting is not None and waiting[0] != side:
            pairs.append((key[0], *((row, waiting[1]) if side == 0 else (waiting[1], row))))
            waiting = None
        else:
            waiting = (side, row)
    if waiting is not None:
        state.update(waiting)
    elif state.exists:
        state.remove()
    yield pd.DataFrame(pairs, columns=["ride_id", "ride", "fare"])


def ship_to_workers() -> None:
    """Send this module's code inside the task, so that Python workers need not
    have the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
