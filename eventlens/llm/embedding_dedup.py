"""Exact cosine-threshold links between embeddings by cover-tree dual traversal.

Unit vectors are arranged in nested levels with halving radii: cells around
pivots, nodes of radius 0.5 and nodes of radius 0.25 inside them.  Two nodes are
compared by their centres only: if the distance exceeds the link distance plus
both covering radii, no members can link; if distance and radii together stay
within it, all members link.  Only what is left is compared vector by vector.

Cells are cut into blocks of bounded size, and each surviving pair of blocks is
one task, whatever the size of a cluster.  Copies of a vector enter the tree once,
weighted by their number.  A task returns link counts and a
spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import read_table, settle
from eventlens.llm.components import connected_components

MIN_COSINE = 0.9
BLOCK_ROWS = 4096
MAX_PIVOTS = 1024
RADII = (0.5, 0.25)
_SLACK = 1e-7          # bounds are loosened by this much; members are then compared exactly
_PAIRS_AT_ONCE = 1 << 20
_CENTRES_AT_ONCE = 256


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors, none of them null, as the rows of a matrix."""
    return pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    scale = np.abs(x).max(axis=1, keepdims=True)
    x = x / scale
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _least_cosine(distance):
    """The cosine of unit vectors that lie ``distance`` apart: nearer ones have a higher one."""
    return 1 - distance ** 2 / 2


def cover(x: np.ndarray, rows: np.ndarray, radius: float) -> np.ndarray:
    """For each of ``rows`` the row of its centre: greedy, every row lies within
    ``radius`` of its centre and centres lie further than that apart.

    Some rows at a time are compared with all that are left, in one product."""
    centre = np.empty(len(rows), np.int64)
    left = np.arange(len(rows))
    while len(left):
        some = left[:_CENTRES_AT_ONCE]
        near = x[rows[some]] @ x[rows[left]].T >= _least_cosine(radius)
        np.fill_diagonal(near, True)
        chosen, taken = [], np.zeros(len(some), bool)
        for i in range(len(some)):
            if not taken[i]:
                chosen.append(i)
                taken |= near[i, :len(some)]
        near = near[chosen]
        covered = near.any(axis=0)
        centre[left[covered]] = rows[some[chosen]][near[:, covered].argmax(axis=0)]
        left = left[~covered]
    return centre


class Level:
    """Nodes of one level over rows that are sorted by node."""

    def __init__(self, x: np.ndarray, centres: np.ndarray, copies: np.ndarray):
        self.start = np.flatnonzero(np.r_[True, centres[1:] != centres[:-1]])
        self.size = np.diff(np.r_[self.start, len(centres)])
        self.copies = np.add.reduceat(copies, self.start)
        self.centre = centres[self.start]
        away = _distance(np.einsum("ij,ij->i", x, x[centres]))
        self.radius = np.maximum.reduceat(away, self.start)


class Tree:
    """A block's vectors in node order with their two levels of nodes."""

    def __init__(self, ids, vectors, copies, upper, lower):
        order = np.lexsort((lower, upper))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.ids, self.x = np.asarray(ids)[order], _unit(vectors)[order]
        self.copies = np.asarray(copies)[order]
        upper, lower = place[np.asarray(upper)[order]], place[np.asarray(lower)[order]]
        self.upper, self.lower = (Level(self.x, nodes, self.copies) for nodes in (upper, lower))
        first = np.searchsorted(self.lower.start, self.upper.start)
        self.children = first, np.diff(np.r_[first, len(self.lower.start)])


def _products(start_a, size_a, start_b, size_b) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All members of range a times all of range b for each pair of ranges, in
    portions of bounded size."""
    if not len(start_a):
        return
    total = np.cumsum(size_a * size_b)
    cuts = np.unique(np.r_[0, np.searchsorted(total, np.arange(_PAIRS_AT_ONCE, total[-1],
                                                               _PAIRS_AT_ONCE)), len(total)])
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        count = (size_a * size_b)[lo:hi]
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        width = np.repeat(size_b[lo:hi], count)
        yield (np.repeat(start_a[lo:hi], count) + at // width,
               np.repeat(start_b[lo:hi], count) + at % width)


def dual_traversal(a: Tree, b: Tree, min_cosine: float
                   ) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Link counts of a's and b's rows, copies included, and enough links (i, j) to
    connect every linked pair.  ``a is b`` compares a block with itself."""
    reach = float(np.sqrt(2 - 2 * min_cosine))
    count_a, count_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    links: list[tuple[np.ndarray, np.ndarray]] = []
    # Most centres are too far apart whatever their radii.  Single precision tells, if the
    # bound is loosened by all that rounding can add up to; only the others are looked at again.
    centres_a, centres_b = (t.x[t.upper.centre].astype(np.float32) for t in (a, b))
    rounding = (a.x.shape[1] + 4) * np.finfo(np.float32).eps
    widest = reach + _SLACK + a.upper.radius + b.upper.radius.max()
    bound = (_least_cosine(widest) - rounding).astype(np.float32)
    for lo in range(0, len(centres_a), 512):
        part = slice(lo, lo + 512)
        cosine = centres_a[part] @ centres_b.T
        top_a, top_b = np.divmod(np.flatnonzero(cosine >= bound[part, None]), len(centres_b))
        near = cosine[top_a, top_b] >= _least_cosine(
            reach + _SLACK + a.upper.radius[part][top_a] + b.upper.radius[top_b]) - rounding
        top_a, top_b = top_a[near] + lo, top_b[near]
        for i, j in _products(a.children[0][top_a], a.children[1][top_a],
                              b.children[0][top_b], b.children[1][top_b]):
            apart = _distance(np.einsum("ij,ij->i", a.x[a.lower.centre[i]], b.x[b.lower.centre[j]]))
            spread = a.lower.radius[i] + b.lower.radius[j]
            all_in = apart + spread <= reach - _SLACK
            some = ~all_in & (apart - spread <= reach + _SLACK)
            whole_a, whole_b = i[all_in], j[all_in]
            for count, own, other in ((count_a, (a, whole_a), (b, whole_b)),
                                      (count_b, (b, whole_b), (a, whole_a))):
                per_node = np.bincount(own[1], other[0].lower.copies[other[1]],
                                       len(own[0].lower.size)).astype(np.int64)
                count += np.repeat(per_node, own[0].lower.size)
            one = np.ones(len(whole_a), np.int64)
            links += _products(a.lower.start[whole_a], a.lower.size[whole_a],
                               b.lower.start[whole_b], one)
            links += _products(a.lower.start[whole_a], one,
                               b.lower.start[whole_b], b.lower.size[whole_b])
            for p, q in _products(a.lower.start[i[some]], a.lower.size[i[some]],
                                  b.lower.start[j[some]], b.lower.size[j[some]]):
                close = np.einsum("ij,ij->i", a.x[p], b.x[q]) >= min_cosine
                if a is b:
                    close |= p == q            # a row always meets itself once; taken off below
                p, q = p[close], q[close]
                count_a += np.bincount(p, b.copies[q], len(count_a)).astype(np.int64)
                count_b += np.bincount(q, a.copies[p], len(count_b)).astype(np.int64)
                links.append((p, q))
    if a is b:
        count_a -= 1
    return count_a, count_b, links


def spanning_labels(size: int, links: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest row each of ``size`` rows can reach over ``links``."""
    label = np.arange(size)
    if links:
        p, q = (np.concatenate(side) for side in zip(*links))
        while True:
            low = np.minimum(label[p], label[q])
            before = label.copy()
            for side in (p, q, before[p], before[q]):
                np.minimum.at(label, side, low)
            label = label[label]
            if (label == before).all():
                break
    return label


def _is_usable(vector):
    return (F.col(vector).isNotNull() & (F.size(vector) > 0)
            & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v)
                       & (F.abs(v) < float("inf")))
            & F.exists(vector, lambda v: v != 0))


def _links_of_one_length(vectors: DataFrame, min_cosine: float, block_rows: int) -> DataFrame:
    """(id, n, rep): partial link counts and spanning links of equally long,
    different vectors, each with its number of copies."""
    rows, kind = vectors.count(), dict(vectors.dtypes)["vector"]
    wanted = min(MAX_PIVOTS, -(-rows // block_rows))
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(wanted).collect()
    pivots = _unit(np.array([r["vector"] for r in chosen]))

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cosine = _unit(_matrix(batch.column(1))) @ pivots.T
                cell = cosine.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cell.astype(np.int32)),
                     pa.array(_distance(cosine.max(axis=1)))], ["id", "vector", "copies", "cell", "away"])

    placed = settle(vectors.select("id", "vector", "copies").mapInArrow(
        to_cells, f"id long, vector {kind}, copies long, cell int, away double"))
    # One row per pivot, so at most MAX_PIVOTS rows reach the driver.
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("r")).collect()
    radius, blocks = np.zeros(len(pivots)), np.zeros(len(pivots), np.int64)
    for c in cells:
        radius[c["cell"]], blocks[c["cell"]] = c["r"], -(-c["n"] // block_rows)
    reach = np.sqrt(2 - 2 * min_cosine)
    near = (_distance(pivots @ pivots.T) - radius[:, None] - radius[None, :] <= reach + _SLACK)
    near |= np.eye(len(pivots), dtype=bool)
    first = np.cumsum(blocks) - blocks
    partners = [(int(c), int(first[c]), int(blocks[c]), int(first[d]), int(first[d] + blocks[d] - 1))
                for c in range(len(pivots)) for d in np.flatnonzero(near[c]) if blocks[c] and blocks[d]]
    spark = vectors.sparkSession
    near_cells = spark.createDataFrame(partners, "cell int, first long, blocks long, low long, high long")
    own = near_cells.select("cell", "first", "blocks").distinct()

    def add_nodes(block: pa.Table) -> pa.Table:
        x = _unit(_matrix(block["vector"]))
        upper = cover(x, np.arange(len(x)), RADII[0])
        lower = upper.copy()
        for centre in np.flatnonzero(np.bincount(upper) > 1):
            rows_of = np.flatnonzero(upper == centre)
            lower[rows_of] = cover(x, rows_of, RADII[1])
        block = block.select(["cell", "block", "id", "vector", "copies"])
        for name, rows_of in (("row", np.arange(len(x))), ("upper", upper), ("lower", lower)):
            block = block.append_column(name, pa.array(rows_of))
        return block

    tree = settle(placed.join(F.broadcast(own), "cell")
                  .withColumn("block", F.col("first") + F.pmod(F.xxhash64("id", F.lit(1)), "blocks"))
                  .groupBy("block").applyInArrow(
                      add_nodes, f"cell int, block long, id long, vector {kind}, copies long, "
                                 "row long, upper long, lower long"))

    def compare(pair: pa.Table) -> pa.Table:
        trees = []
        for block in sorted(pair["block"].unique().to_pylist()):
            rows_of = pair.filter(pc.equal(pair["block"], block)).sort_by("row")
            trees.append(Tree(rows_of["id"], _matrix(rows_of["vector"]),
                              *(rows_of[name] for name in ("copies", "upper", "lower"))))
        if len(trees) == 1 and pair["low"][0] != pair["high"][0]:
            return pa.table({name: pa.array([], pa.int64()) for name in ("id", "n", "rep")})    # the other block is empty
        a, b = trees[0], trees[-1]
        count_a, count_b, links = dual_traversal(a, b, min_cosine)
        ids, count = a.ids, count_a
        if a is not b:
            ids, count = np.r_[a.ids, b.ids], np.r_[count_a, count_b]
            links = [(p, q + len(a.ids)) for p, q in links]
        rep = ids[spanning_labels(len(ids), links)]
        linked = count > 0
        # from_pandas: a missing id is NaN here and null in the table.
        return pa.table({name: pa.array(found[linked], pa.int64(), from_pandas=True)
                         for name, found in (("id", ids), ("n", count), ("rep", rep))})

    meetings = (tree.join(F.broadcast(near_cells.select("cell", "low", "high")), "cell")
                .withColumn("other", F.explode(F.sequence("low", "high")))
                .select(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                        "block", "id", "vector", "copies", "row", "upper", "lower"))
    return meetings.groupBy("low", "high").applyInArrow(compare, "id long, n long, rep long")


def linked_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   min_cosine: float = MIN_COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Link every pair of vectors whose cosine is at least ``min_cosine``.

    Returns (id, n_links, component_id, kept) for every row; kept marks the
    smallest id of each component.  Vectors that are null, empty, zero, or hold
    null or non-finite components link with nothing, nor do vectors of different
    lengths with each other.  Ids are expected to be unique; an empty table gives
    no rows; other columns are ignored.
    """
    # Single-precision vectors stay so on their way between tasks; cosines are computed in double.
    kind = "array<float>" if dict(table.dtypes)[vector_col] == "array<float>" else "array<double>"
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("vector"))
    usable = rows.where(_is_usable("vector"))
    different = settle(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    lengths = [r[0] for r in different.select(F.size("vector")).distinct().collect()]
    partial = rows.sparkSession.createDataFrame([], "id long, n long, rep long")
    for length in lengths:
        partial = partial.union(_links_of_one_length(different.where(F.size("vector") == length),
                                                     min_cosine, block_rows))
    partial = settle(partial)
    counts = partial.groupBy("id").agg(F.sum("n").alias("n_links"))
    components = connected_components(partial.select(F.col("id").alias("a"), F.col("rep").alias("b")))
    first = different.where("copies > 1").select("vector", F.col("id").alias("first"))
    return (rows.join(first, "vector", "left")
            .select(F.col("id").alias("own"), F.coalesce("first", "id").alias("id"))
            .join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("own").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
