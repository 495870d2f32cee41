"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix.  Among
all rates between 0 and ``max_copies`` that make each source meet its word
target, entropy balancing picks those closest to "every document once".  They
have the form ``m / (1 + (m - 1) exp(-lambda * size))`` with one multiplier per
source, the solution of a smooth convex dual that Newton's method solves for all
sources at once over a histogram of document sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.common import BLANKS, new_folder, read_table, remove_folder, settle, store, tasks_for

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
_RANK_BUCKET = 10_000


def word_count(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Word targets of (source, source_size) rows: (source, source_size, target).

    Sources in code-point order, null last, take the weights in turn and share
    the sum of all sizes.  None gets more than ``max_copies`` times its size; what
    is over goes to the others by weight.  The windows run over one row per
    source, not over documents.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position % len(weights) + 1))
    cap = (F.col("source_size") * max_copies).cast("double")
    ranked = sizes.withColumn("weight", weight).withColumn("cap", cap)
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(0, Window.unboundedFollowing)
    # Words per unit of weight if exactly the sources before this one were full;
    # the largest such level is the one at which nobody is above the cap.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def _rate(multiplier: Column, scaled_size: Column, most: int) -> Column:
    return F.lit(float(most)) / (1 + (most - 1) * F.exp(-multiplier * scaled_size))


def solve_multipliers(histogram: DataFrame, targets: DataFrame, folder: str, tasks: int,
                      max_copies: int = MAX_COPIES, tolerance: float = 1e-9,
                      max_steps: int = 200) -> DataFrame:
    """Newton iterations for the dual: (source, multiplier, scale).

    ``histogram`` has (source, size, n); sources whose target is at the cap need
    no multiplier and get null.  A step that leaves the known bracket of the root
    is replaced by bisection.  Raises if a source has not met its target after
    ``max_steps``.  Every step is kept in ``folder``, in ``tasks`` tasks at most.
    """
    moments = histogram.groupBy(F.col("source").alias("of")).agg(
        F.sum(F.col("n") * F.col("size")).cast("double").alias("words"),
        F.sum(F.col("n") * F.col("size") * F.col("size").cast("double")).alias("square"))
    nothing = F.lit(None).cast("double")
    state = store(
        targets.join(moments, F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("words") > 0) & (F.col("target") < F.col("words") * max_copies * (1 - 1e-12)))
        .select("of", "target", (F.col("square") / F.col("words")).alias("scale"),
                F.lit(0.0).alias("multiplier"), nothing.alias("low"), nothing.alias("high"),
                F.lit(False).alias("met")), f"{folder}/start", tasks=tasks)
    for number in range(max_steps):
        if state.where(~F.col("met")).isEmpty():
            return state.select(F.col("of").alias("source"), F.round("multiplier", 9).alias("multiplier"), "scale")
        scaled = F.col("size") / F.col("scale")
        rate = _rate(F.col("multiplier"), scaled, max_copies)
        words = F.col("n") * F.col("size")
        sums = (histogram.join(state, F.col("source").eqNullSafe(F.col("of")))
                .groupBy("of", "target", "scale", "multiplier", "low", "high")
                .agg(F.sum(words * rate).alias("reached"),
                     F.sum(words * scaled * rate * (max_copies - rate) / max_copies).alias("slope")))
        gap, at = F.col("reached") - F.col("target"), F.col("multiplier")
        low = F.when(gap < 0, at).otherwise(F.col("low"))
        high = F.when(gap > 0, at).otherwise(F.col("high"))
        newton = at - F.try_divide(gap, F.col("slope"))
        stride = 2 + F.abs(at)
        inside = (F.coalesce(newton > low, F.lit(True)) & F.coalesce(newton < high, F.lit(True))
                  & (F.abs(newton - at) <= stride))
        step = (F.when(newton.isNotNull() & inside, newton)
                .when(low.isNotNull() & high.isNotNull(), (low + high) / 2)
                .when(gap < 0, at + stride).otherwise(at - stride))
        met = F.abs(gap) <= tolerance * F.col("target")
        state = store(sums.select("of", "target", "scale", F.when(met, at).otherwise(step).alias("multiplier"),
                                  low.alias("low"), high.alias("high"), met.alias("met")),
                      f"{folder}/step-{number}", tasks=tasks)
    raise RuntimeError(f"source targets not met after {max_steps} Newton steps")


def mix_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source", weights: tuple[int, ...] = WEIGHTS,
               max_copies: int = MAX_COPIES) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns (id, size, source_size, target, copies) for every row.  Rates are
    rounded along each source's documents in order of size, so the words taken
    miss the target by less than the longest document.  Null texts have no words,
    a null source is a source of its own, an empty table gives no rows, and runs
    over the same rows agree.
    """
    sizes = settle(docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")))
    spark = docs.sparkSession
    folder = new_folder(spark, "mixing")
    histogram = store(sizes.groupBy("source", "size").agg(F.count("*").alias("n")), f"{folder}/counted")
    tasks = tasks_for(histogram.count())           # there are no more sources than rows
    histogram = store(histogram, f"{folder}/histogram", tasks=tasks)
    totals = histogram.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = store(source_targets(totals, weights, max_copies), f"{folder}/targets", tasks=tasks)
    solved = solve_multipliers(histogram, targets, folder, tasks, max_copies)

    by_source = (targets.withColumnRenamed("source", "of")
                 .join(solved, F.col("of").eqNullSafe(F.col("source")), "left")
                 .select("of", "source_size", "target", "multiplier", "scale"))
    rate = F.when(F.col("multiplier").isNull(), float(max_copies)).otherwise(
        _rate(F.col("multiplier"), F.col("size") / F.col("scale"), max_copies))
    smaller = (Window.partitionBy("of").orderBy("size").rowsBetween(Window.unboundedPreceding, -1))
    steps = (histogram.join(by_source, F.col("source").eqNullSafe(F.col("of")))
             .withColumn("rate", rate)
             .withColumn("before", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(smaller), F.lit(0.0)))
             .select("of", F.col("size").alias("of_size"), "source_size", "target", "rate", "before",
                     F.ceil(F.col("n") / _RANK_BUCKET).alias("buckets")))
    steps = store(steps, f"{folder}/rates", tasks=tasks)
    # Documents of one source and size are numbered in buckets of bounded size.
    placed = (sizes.join(steps, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size")))
              .withColumn("bucket", F.pmod(F.xxhash64("id"), "buckets")))
    filled = placed.groupBy("of", "size", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("of", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = filled.select(F.col("of").alias("b_of"), F.col("size").alias("b_size"),
                            F.col("bucket").alias("b_bucket"),
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("of", "size", "bucket").orderBy(F.xxhash64("id"), "id"))
    upto = F.col("before") + F.col("rate") * (F.col("offset") + F.col("rank"))
    ranked = settle(placed.withColumn("rank", rank)
                    .join(offsets, F.col("of").eqNullSafe(F.col("b_of")) & (F.col("size") == F.col("b_size"))
                          & (F.col("bucket") == F.col("b_bucket")))
                    .select("id", "of", "size", "source_size", "target", "rate", upto.alias("upto")))
    remove_folder(spark, folder)

    def copies(shift: Column) -> Column:
        end = F.col("upto") + shift
        return F.least(F.floor(end) - F.floor(end - F.col("rate")), F.lit(max_copies))

    # Any shift of the rounding grid is fair; each source takes the one of 16
    # that comes nearest its target.
    shifts = [F.lit((i + 0.5) / 16) for i in range(16)]
    misses = ranked.groupBy("of", "target").agg(*[
        F.abs(F.sum(F.col("size") * copies(s)) - F.col("target")).alias(f"miss_{i}")
        for i, s in enumerate(shifts)])
    best = misses.select(F.col("of").alias("source"), F.array_min(F.array(*[
        F.struct(F.col(f"miss_{i}").alias("miss"), s.alias("shift")) for i, s in enumerate(shifts)]))["shift"].alias("shift"))
    return (ranked.join(best, F.col("of").eqNullSafe(F.col("source")))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    copies(F.col("shift")).alias("copies")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes from every document."""
    return mix_copies(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
