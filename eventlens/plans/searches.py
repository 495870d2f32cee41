"""Search-log and request-log jobs: decoded lines, windowed term and client
counts published as JSON, flood alerts, sketches and whole-log totals.

Both logs are topic records whose value is UTF-8 text.  Tokens are the
space-separated, lower-cased words of a line, minus the stop words; for the
request log a token is a client address, not validated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.text import decode_utf8, token_set, tokens
from eventlens.functions.timefn import window_end_millis
from eventlens.operators.ranking import top_k_per_group
from eventlens.operators.running import with_running, with_stretches
from eventlens.operators.windows import tumbling_count
from eventlens.session import ensure_utc, shared_work_dir
from eventlens.sources.tables import deal_out, read_table

COUNT_WINDOW = "10 seconds"
FLOOD_WINDOW_S = 10


def decoded_lines(records: DataFrame) -> DataFrame:
    """Non-null topic values as text; invalid bytes become U+FFFD."""
    return records.where(F.col("value").isNotNull()).select(
        "topic_partition", "topic_offset", "arrival_time", decode_utf8("value").alias("line"))


def read_log(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """A log's records, dealt out so that each task counts the tokens of so many lines
    at most: nearly every line may have a client address or time of its own."""
    records = read_table(spark, data_dir, topic)
    return deal_out(records, records.count(), "topic_partition", "topic_offset")


def line_tokens(records: DataFrame, token_col: str) -> DataFrame:
    return tokens(decoded_lines(records), "line", token_col, keep=("arrival_time",))


def count_payload(key_name: str) -> F.Column:
    """``{"<key>":<token>,"frequency":<n>,"timestamp":"<window end ms>"}``."""
    return F.to_json(F.struct(F.col(key_name), F.col("frequency"),
                              F.col("window_end").cast("string").alias("timestamp")))


def windowed_counts(records: DataFrame, key_name: str, size: str = COUNT_WINDOW) -> DataFrame:
    counted = tumbling_count(line_tokens(records, key_name), "arrival_time", key_name, size,
                             "frequency")
    return counted.select("window_end", key_name, "frequency",
                          count_payload(key_name).alias("payload"))


# --- search log ------------------------------------------------------------

def decode_search_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search records as timestamped UTF-8 lines."""
    ensure_utc(spark)
    return decoded_lines(read_table(spark, data_dir, "search_lines"))


def trending_searches(spark: SparkSession, data_dir: str, size: str = COUNT_WINDOW) -> DataFrame:
    """Term counts per 10-second window of arrival time, each with its JSON
    payload."""
    ensure_utc(spark)
    return windowed_counts(read_log(spark, data_dir, "search_lines"), "word", size)


def search_term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term's count over the whole search log."""
    ensure_utc(spark)
    terms = line_tokens(read_log(spark, data_dir, "search_lines"), "term")
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("frequency"))


def approx_top_search_terms(spark: SparkSession, data_dir: str, k: int = 10, size: str = "1 hour",
                            max_items: int = 10_000) -> DataFrame:
    """The ``k`` most frequent terms per hour of arrival time.

    Each task keeps a frequent-items sketch of at most ``max_items`` terms an hour, and
    only sketches are shuffled.  A count is off by at most ``3.5 / max_items`` of the
    hour's terms, and exact while an hour has fewer different terms than that.
    """
    ensure_utc(spark)
    terms = line_tokens(read_table(spark, data_dir, "search_lines"), "term")
    top = terms.groupBy(F.window("arrival_time", size)).agg(
        F.expr(f"approx_top_k(term, {int(k)}, {int(max_items)})").alias("top"))
    return (top.select(window_end_millis().alias("window_end"), F.posexplode("top").alias("place", "found"))
            .select("window_end", "found.item", "found.count", (F.col("place") + 1).alias("term_rank"))
            .toDF("window_end", "term", "approx_count", "term_rank"))


def rising_searches(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Each day's ``k`` terms whose share of the searches gained most against all days
    before.  The first day has nothing to compare with and gives no rows.

    Gains of one day share a denominator, so whole numbers rank them exactly."""
    ensure_utc(spark)
    lines = decoded_lines(read_table(spark, data_dir, "search_lines"))
    searches = (lines.select(F.to_date("arrival_time").alias("day"), token_set("line").alias("terms"))
                .where(F.size("terms") > 0))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)       # one row a day
    days = (searches.groupBy("day").agg(F.count(F.lit(1)).alias("day_total"))
            .withColumn("earlier_total", F.sum("day_total").over(before)).where("earlier_total > 0"))
    term_before = Window.partitionBy("term").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    counts = (searches.select("day", F.explode("terms").alias("term")).groupBy("day", "term")
              .agg(F.count(F.lit(1)).alias("searches"))
              .withColumn("earlier", F.coalesce(F.sum("searches").over(term_before), F.lit(0))))
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("searches", "earlier", "day_total", "earlier_total")}
    gains = counts.join(days, "day").withColumn(
        "gain", whole["searches"] * whole["earlier_total"] - whole["earlier"] * whole["day_total"]).where("gain > 0")
    top = top_k_per_group(gains, "day", [F.desc("gain"), F.asc("term")], k, rank_col="term_rank", salt_col="term")
    share, earlier_share = F.col("searches") / F.col("day_total"), F.col("earlier") / F.col("earlier_total")
    return top.select("day", "term", "searches", share.alias("share"), earlier_share.alias("earlier_share"),
                      (share - earlier_share).alias("rise"), "term_rank")


def related_searches(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every term the ``k`` terms most often searched together with it.

    Searches with the same terms are counted together first, so frequent queries
    cost one row each; pairs are then counted by pair, never per popular term."""
    ensure_utc(spark)
    lines = decoded_lines(read_table(spark, data_dir, "search_lines"))
    searches = (lines.select(token_set("line").alias("terms")).where(F.size("terms") > 0)
                .groupBy("terms").agg(F.count(F.lit(1)).alias("n")))
    shared_work_dir(spark)
    searches = searches.checkpoint()
    pairs = (searches.select("terms", "n", F.explode("terms").alias("term"))
             .select("term", "n", F.explode("terms").alias("related_term")).where("term <> related_term")
             .groupBy("term", "related_term").agg(F.sum("n").alias("pair_count")))
    best = top_k_per_group(pairs, "term", [F.desc("pair_count"), F.asc("related_term")], k,
                           rank_col="term_rank", salt_col="related_term")
    totals = (searches.select(F.explode("terms").alias("term"), "n").groupBy("term")
              .agg(F.sum("n").alias("term_count")))
    return best.join(totals, "term").select("term", "related_term", "pair_count", "term_count", "term_rank")


# --- request log -----------------------------------------------------------

def client_sessions(spark: SparkSession, data_dir: str, gap_s: int = 1800) -> DataFrame:
    """Each client address's requests as sessions that end after ``gap_s`` seconds of
    silence, with their number and the most in one 10-second window.

    Requests are counted per window first, so a flooding client leaves one row every
    10 seconds.  ``gap_s`` must therefore not be shorter than a window."""
    if gap_s < 10:
        raise ValueError("gap_s must be at least 10 seconds")
    ensure_utc(spark)
    toks = line_tokens(read_log(spark, data_dir, "request_lines"), "ip")
    counts = toks.groupBy("ip", F.window("arrival_time", COUNT_WINDOW)).agg(
        F.min("arrival_time").alias("first"), F.max("arrival_time").alias("last"), F.count(F.lit(1)).alias("n"))
    placed = with_stretches(counts, "ip", "first", "last", gap_s, split_at_gap=True)
    return placed.groupBy("ip", F.col("stretch_start").alias("session_start")).agg(
        F.max("last").alias("session_end"), F.sum("n").alias("requests"), F.max("n").alias("peak_frequency"))


def request_rates(spark: SparkSession, data_dir: str, size: str = COUNT_WINDOW) -> DataFrame:
    """Requests per client address and 10-second window, with JSON payloads."""
    ensure_utc(spark)
    return windowed_counts(read_log(spark, data_dir, "request_lines"), "ip", size)


def request_flood_alerts(spark: SparkSession, data_dir: str, min_requests: int = 50,
                         size: str = COUNT_WINDOW) -> DataFrame:
    """Client addresses with at least ``min_requests`` requests in one window."""
    ensure_utc(spark)
    counted = tumbling_count(line_tokens(read_log(spark, data_dir, "request_lines"), "ip"),
                             "arrival_time", "ip", size, "frequency")
    return counted.where(F.col("frequency") >= min_requests)


def flood_blocks(floods: DataFrame, block_s: int) -> DataFrame:
    """The time for which each flood shuts its client out, from the end of its window."""
    start = F.timestamp_millis("window_end")
    return floods.select("ip", start.alias("start"), (start + F.make_dt_interval(secs=F.lit(block_s))).alias("end"))


def client_blocks(spark: SparkSession, data_dir: str, min_requests: int = 50, block_s: int = 600) -> DataFrame:
    """When each flooding client address is shut out: for ``block_s`` seconds after every
    window with ``min_requests`` or more, as one block where these times overlap or touch.
    ``stopped`` counts the requests that the block turns away; they still count as floods.

    Requests are counted per client and slice of time first.  Only the slices of flooding
    clients are then placed in their blocks, by a running look at the latest block so far."""
    ensure_utc(spark)
    slice_s = math.gcd(FLOOD_WINDOW_S, block_s)             # blocks begin and end between slices
    slices = tumbling_count(line_tokens(read_log(spark, data_dir, "request_lines"), "ip"), "arrival_time", "ip",
                            f"{slice_s} seconds", "frequency")
    shared_work_dir(spark)
    slices = slices.select("ip", F.timestamp_millis(F.col("window_end") - slice_s * 1000).alias("at"),
                           "frequency").checkpoint()
    floods = (slices.groupBy("ip", F.window("at", f"{FLOOD_WINDOW_S} seconds")).agg(F.sum("frequency").alias("n"))
              .where(F.col("n") >= min_requests).select("ip", window_end_millis().alias("window_end")))
    blocks = (with_stretches(flood_blocks(floods, block_s), "ip", "start", "end", 0)
              .groupBy("ip", F.col("stretch_start").alias("block_start"))
              .agg(F.max("end").alias("block_end"), F.count(F.lit(1)).alias("floods")).checkpoint())
    flooding = slices.join(blocks.select("ip").distinct(), "ip", "left_semi")
    events = (flooding.select("ip", "at", "frequency", F.lit(None).cast("timestamp").alias("block_end"))
              .unionByName(blocks.select("ip", F.col("block_start").alias("at"), F.lit(0).cast("long").alias("frequency"),
                                         "block_end")))
    block = F.when(F.col("block_end").isNotNull(), F.struct(F.col("at").alias("block_start"), "block_end"))
    placed = with_running(events, "ip", F.expr("unix_seconds(at) div 3600"), F.col("at"), "block", block, inclusive=True)
    stopped = (placed.where(F.col("at") < F.col("block.block_end")).groupBy("ip", "block.block_start")
               .agg(F.sum("frequency").alias("stopped")))
    return blocks.join(stopped, ["ip", "block_start"]).select("ip", "block_start", "block_end", "floods", "stopped")


def approx_distinct_clients(spark: SparkSession, data_dir: str, size: str = "1 minute",
                            lg_config_k: int = 14) -> DataFrame:
    """Exact request count and an HLL estimate of distinct client addresses
    per minute.

    The sketch (``hll_sketch_agg``) keeps a short exact list while a window
    has few distinct values and switches to ``2^lg_config_k`` registers only
    when it grows, so quiet minutes cost a few bytes and a flood costs a
    fixed ~16 KB; sketches merge across tasks.  With ``lg_config_k = 14`` the
    relative standard error is under 1%.
    """
    ensure_utc(spark)
    toks = line_tokens(read_table(spark, data_dir, "request_lines"), "ip")
    return (toks.groupBy(F.window("arrival_time", size))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("ip", lg_config_k)).alias("distinct_clients"))
            .select(window_end_millis().alias("window_end"), "requests", "distinct_clients"))


def request_totals_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per client address over the whole log, with first and last
    arrival."""
    ensure_utc(spark)
    toks = line_tokens(read_log(spark, data_dir, "request_lines"), "ip")
    return toks.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"),
                                  F.min("arrival_time").alias("first_seen"),
                                  F.max("arrival_time").alias("last_seen"))
