"""The trie of conversations that begin alike, measured along an Euler tour.

Conversations with the same first turns share their nodes.  A tour enters each node,
goes through its children and leaves it again.  Ranking the tour's arcs gives running
sums at every arc; what is summed up between entering and leaving a node belongs to
its subtree.

A node is named by its smallest conversation and its depth: its last text is turn
number ``depth`` of conversation ``conv_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import new_folder, remove_folder, settle, store
from eventlens.llm.list_ranking import FEW_RUNS, running_sums

CHUNK = 4096


@dataclass
class Trie:
    #: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_chars
    nodes: DataFrame
    #: member, and the node it ends at: conv_id, depth
    ends: DataFrame


def number_turns(conversations: DataFrame, folder: str, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Number every conversation's turns from 1: (conv_id, position, content: a digest
    of role and text, chars).

    Turns are ordered by ``turn_col``, null first, then by role and content; null
    roles and texts count as empty; repeated rows are turns of their own.  Turns are
    sorted across tasks, so one endless conversation is spread like any other.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    turns = conversations.select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"),
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias("content"),
        F.length(text).cast("long").alias("chars"), F.monotonically_increasing_id().alias("row"))
    order = ["conv_id", "turn", "role", "content", "row"]
    placed = store(turns.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "content", "chars", F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("place")), f"{folder}/turns")
    parts = placed.groupBy("conv_id", "part").agg(F.min("place").alias("low"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("conv_id", "part",
                           (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("low") + 1).alias("offset"))
    return placed.join(offsets, ["conv_id", "part"]).select(
        "conv_id", (F.col("place") + F.col("offset")).alias("position"), "content", "chars")


def _with_prefixes(turns: DataFrame) -> DataFrame:
    """Add ``prefix``, a 128-bit digest of all turns up to this one, and ``parent``,
    that of the turns before.  Each turn is hashed together with its position, so
    the hashes of a sequence may be joined by exclusive or, chunk by chunk."""
    parts = ("a", "b")
    hashed = turns.select("conv_id", "position", "chars", F.expr(f"(position - 1) div {CHUNK}").alias("chunk"),
                          *(F.xxhash64(F.lit(p), "position", "content").alias(p) for p in parts))
    running = Window.partitionBy("conv_id", "chunk").orderBy("position")
    inside = hashed.select("*", *(F.bit_xor(p).over(running).alias(f"run_{p}") for p in parts))
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (hashed.groupBy("conv_id", "chunk").agg(*(F.bit_xor(p).alias(p) for p in parts))
              .select("conv_id", "chunk", *(F.bit_xor(p).over(earlier).alias(f"before_{p}") for p in parts))
              .where("chunk > 0"))
    whole = {p: F.col(f"run_{p}").bitwiseXOR(F.coalesce(f"before_{p}", F.lit(0))) for p in parts}
    return inside.join(chunks, ["conv_id", "chunk"], "left").select(
        "conv_id", "position", "chars", F.struct(*(whole[p].alias(p) for p in parts)).alias("prefix"),
        F.struct(*(whole[p].bitwiseXOR(F.col(p)).alias(p) for p in parts)).alias("parent"))


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of the tour: entering node n is arc 2n, leaving it 2n + 1.

    A node's first child is the one that goes on with its smallest conversation, so
    that neighbours on the tour are mostly turns of one conversation.  The others
    follow in buckets, so that no task orders all children of one node.
    """
    goes_on = F.col("conv_id") == F.col("parent_conv_id")
    children = nodes.where("parent is not null").select(
        "node", "conv_id", "parent",
        F.when(goes_on, F.lit(-1)).otherwise(F.pmod(F.xxhash64("conv_id"), F.lit(CHUNK))).alias("bucket"))
    buckets = children.groupBy("parent", "bucket").agg(F.min_by("node", "conv_id").alias("first"), F.count("*").alias("n"))
    next_bucket = F.lead("first").over(Window.partitionBy("parent").orderBy("bucket"))
    siblings = (children.select("node", "parent", "bucket", F.lead("node").over(
        Window.partitionBy("parent", "bucket").orderBy("conv_id")).alias("near"))
        .join(buckets.select("parent", "bucket", next_bucket.alias("far")), ["parent", "bucket"])
        .select("node", F.coalesce("near", "far").alias("sibling")))
    first = buckets.groupBy(F.col("parent").alias("node")).agg(F.min_by("first", "bucket").alias("child"),
                                                               F.sum("n").alias("n_children"))
    return nodes.join(first, "node", "left").join(siblings, "node", "left")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, few_runs: int = FEW_RUNS) -> Trie:
    """Build the trie of numbered turns (conv_id, position, content, chars), positions
    from 1 without gaps, as :func:`number_turns` gives them.

    ``conversations`` (conv_id) names all conversations, if some have no turns.  The
    root has depth 0 and no parent.  ``saved_chars`` is what sharing saves in a
    node's subtree: for each node the length of its last text times the number of
    its conversations but one.  Without conversations there are no nodes.
    """
    spark = turns.sparkSession
    folder = new_folder(spark, "conversation-trie")
    rows = store(_with_prefixes(turns), f"{folder}/prefixes")
    everyone = (conversations or rows).select("conv_id").distinct()
    nothing = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    root = (everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .select(nothing.alias("prefix"), "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs",
                    F.lit(0).cast("long").alias("chars"), F.lit(None).cast("struct<a:long,b:long>").alias("above")))
    groups = rows.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.max("position").alias("depth"), F.count("*").alias("n_convs"),
        F.max("chars").alias("chars"), F.max("parent").alias("above"))
    named = store(groups.union(root).withColumn("node", F.monotonically_increasing_id()), f"{folder}/named")
    parents = named.select(F.col("prefix").alias("above"), F.col("node").alias("parent"),
                           F.col("conv_id").alias("parent_conv_id"))
    nodes = store(named.drop("prefix").join(parents, "above", "left").drop("above"), f"{folder}/nodes")
    tour = store(_tour(nodes), f"{folder}/tour")

    leaf = F.col("child").isNull().cast("long")
    saved = (F.col("n_convs") - 1) * F.col("chars")
    into = F.struct((F.col("node") * 2).alias("id"), F.coalesce(F.col("child") * 2, F.col("node") * 2 + 1).alias("following"),
                    leaf.alias("n_leaves"), saved.alias("saved_chars"))
    out = F.struct((F.col("node") * 2 + 1).alias("id"),
                   F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1, F.lit(-1)).alias("following"),
                   F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_chars"))
    chunk = F.expr(f"depth div {CHUNK}")
    arcs = (tour.withColumn("chunk", chunk).repartition("conv_id", "chunk").sortWithinPartitions("conv_id", "depth")
            .select(F.inline(F.array(into, out))))
    sums = ["n_leaves", "saved_chars"]
    within = (running_sums(arcs, sums, f"{folder}/ranks", few_runs).groupBy(F.expr("id div 2").alias("node"))
              .agg(*((F.max(s) - F.min(s)).alias(s) for s in sums)))
    found = settle(tour.join(within, "node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), *sums))

    last = rows.groupBy(F.col("conv_id").alias("member")).agg(F.max_by("prefix", "position").alias("prefix"))
    ends = (everyone.withColumnRenamed("conv_id", "member").join(last, "member", "left")
            .select("member", F.coalesce("prefix", nothing).alias("prefix"))
            .join(named.select("prefix", "conv_id", "depth"), "prefix").select("member", "conv_id", "depth"))
    ends = settle(ends)
    remove_folder(spark, folder)
    return Trie(found, ends)
