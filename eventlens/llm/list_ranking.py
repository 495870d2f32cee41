"""Running sums along linked lists that are spread over many tasks.

First every task joins the links that happen to follow each other within a batch
into runs.  Then runs toss coins, and each run with heads takes in its successor
if that shows tails, which removes a quarter of the runs a round.  What is left in
the end is small enough for one task; sums are then handed back down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import store

FEW_RUNS = 1 << 14


def join_runs(ids: np.ndarray, following: np.ndarray, values: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each link its run's first link, the sum of the values before it in the
    run, and the run's last link.  ``following`` holds ids, or -1 at a list's end;
    links whose successor is not among ``ids`` end a run."""
    order = np.argsort(ids)
    at = order[np.minimum(np.searchsorted(ids, following, sorter=order), len(ids) - 1)]
    inside = (ids[at] == following) & (following >= 0)
    first = np.arange(len(ids))
    before = np.zeros_like(values)
    first[at[inside]] = np.flatnonzero(inside)
    before[at[inside]] = values[inside]
    while (first != first[first]).any():
        before += before[first]                   # a first link has nothing before it
        first = first[first]
    last = np.empty(len(ids), np.int64)
    last[first[~inside]] = np.flatnonzero(~inside)
    return first, before, last[first]


def _arrow(batch: pa.RecordBatch, sums: list[str]) -> Iterator[pa.RecordBatch]:
    if batch.num_rows:
        ids, following, *values = (c.to_numpy() for c in batch.columns)
        values = np.stack(values, axis=1)
        first, before, last = join_runs(ids, following, values)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (ids, ids[first], following[last], *before.T, *(before[last] + values[last]).T)],
            ["id", "first", "following", *(f"before_{s}" for s in sums), *sums])


def running_sums(links: DataFrame, sums: list[str], folder: str, few_runs: int = FEW_RUNS) -> DataFrame:
    """Sums over everything before each link in its list.

    ``links`` has a unique ``id`` (long, not negative), the ``following`` id (-1 at the
    end of a list) and long columns ``sums``; it goes faster if links that follow
    each other lie close together.  Returns (id, ``sums`` before the link).  An empty
    table gives an empty result.  Intermediate tables go to ``folder``.
    """
    before = [f"before_{s}" for s in sums]
    numbers = ", ".join(f"{c} long" for c in ["id", "first", "following", *before, *sums])

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _arrow(batch, sums)

    def solve(runs: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_arrow(runs.combine_chunks().to_batches()[0], sums))

    members = [store(links.select("id", "following", *sums).mapInArrow(contract, numbers), f"{folder}/runs")]
    runs = members[0].where("id = first").select("id", "following", *sums)
    while runs.count() > few_runs:
        heads = F.xxhash64(F.lit(len(members)), "id").bitwiseAND(F.lit(1)) == 0
        a, b = runs.where(heads).alias("a"), runs.where(~heads).alias("b")
        met = store(a.join(b, F.col("a.following") == F.col("b.id"), "full").select(
            F.coalesce("a.id", "b.id").alias("first"), F.when(F.col("a.id").isNotNull(), F.col("b.id")).alias("id"),
            F.coalesce("b.following", "a.following").alias("following"),
            *(F.col(f"a.{s}").alias(f"before_{s}") for s in sums),
            *((F.coalesce(f"a.{s}", F.lit(0)) + F.coalesce(f"b.{s}", F.lit(0))).alias(s) for s in sums)),
            f"{folder}/round-{len(members)}")
        members.append(met.where("id is not null"))
        runs = met.select(F.col("first").alias("id"), "following", *sums)
    # No more than ``few_runs`` rows.
    known = (runs.groupBy().applyInArrow(solve, numbers)
             .select("id", *(F.col(b).alias(s) for b, s in zip(before, sums))))
    known = store(known, f"{folder}/known")
    while members:
        inner = members.pop()
        firsts = known.select(F.col("id").alias("first"), *(F.col(s).alias(f"start_{s}") for s in sums))
        placed = inner.join(firsts, "first").select(
            "id", *((F.col(b) + F.col(f"start_{s}")).alias(s) for b, s in zip(before, sums)))
        known = store(known.union(placed) if members else placed, f"{folder}/known-{len(members)}")
    return known
