"""Bulk maintenance of the quotation table from a batch of service requests.

The service handles one request at a time.  Requests on different ids never
interact, and new ids never collide with an id any request names, so the
whole batch reduces to per-id facts computed with aggregates and joins:

* an id is *present* at a request when it is in the table and no earlier
  DELETE removed it -- only the first DELETE of a present id succeeds;
* the final values of an id are those of its last valid PUT before that
  DELETE;
* ``updated_at`` is the arrival of the last PUT that changed a value.

Everything is ``groupBy`` (partial on the map side) plus equi-joins of the
request rows with one row per id.  A hot id therefore never has its requests
sorted in one task: the joins' skewed side is split by adaptive execution and
the aggregates combine per task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.running import with_running
from eventlens.session import shared_work_dir

QUOTATION_COLUMNS = ["id", "id_user", "price", "products", "created_at", "updated_at"]
BODY = ["id_user", "price", "products"]


def products_blank(products: Column) -> Column:
    """Null, or made only of characters at or below U+0020."""
    return products.isNull() | (F.regexp_replace(products, "[\\u0000-\\u0020]", "") == "")


def body_error(price: Column, products: Column) -> Column:
    """Null for a valid body; else the failed fields, ``price`` first."""
    fails = F.array_compact(F.array(F.when(price.isNull(), F.lit("price")),
                                    F.when(products_blank(products), F.lit("products"))))
    return F.when(F.size(fails) > 0, F.array_join(fails, ","))


def with_validation(requests: DataFrame) -> DataFrame:
    """Adds ``valid`` and ``error`` for POST and PUT bodies."""
    err = body_error(F.col("price"), F.col("products"))
    return requests.withColumn("error", err).withColumn("valid", F.col("error").isNull())


def valid_requests(requests: DataFrame, method: str) -> DataFrame:
    return with_validation(requests.where(F.col("method") == method)).where(F.col("valid"))


LARGEST_ID = 2**63 - 1
ID_RANGE_BITS = 40


def next_id_offset(table: DataFrame, requests: DataFrame) -> tuple[int, int]:
    """``(base, first_seq)`` so that ``base + request_seq - first_seq + 1``
    is a fresh positive id for every request: above every id in the table
    and every id any request names, or, where those leave no room below the
    largest 64-bit number, in a free range.  Single rows reach the driver."""
    top_table = table.agg(F.max("id").alias("m")).first()["m"]
    stats = requests.agg(F.max("id").alias("m"), F.min("request_seq").alias("s"),
                         F.max("request_seq").alias("e")).first()
    base = max(top_table or 0, stats["m"] or 0, 0)
    if stats["s"] is not None and base > LARGEST_ID - (stats["e"] - stats["s"] + 1):
        ranges = (table.select("id").union(requests.select("id")).where("id > 0")
                  .select(F.shiftright("id", ID_RANGE_BITS).alias("r")).distinct())
        free = (ranges.select((F.col("r") + 1).alias("r")).join(ranges, "r", "left_anti")
                .agg(F.min("r")).first()[0])
        base = free << ID_RANGE_BITS
        if free > LARGEST_ID >> ID_RANGE_BITS or stats["e"] - stats["s"] >= (1 << ID_RANGE_BITS) - 1:
            raise ValueError("no free range of ids for this batch of requests")
    return base, stats["s"] if stats["s"] is not None else 0


def new_ids(posts: DataFrame, base: int, first_seq: int) -> Column:
    return (F.lit(base) + F.col("request_seq") - F.lit(first_seq) + F.lit(1)).cast("bigint")


def present_targets(table: DataFrame, requests: DataFrame) -> DataFrame:
    """The ids that some request names and that exist in the table.

    The table is the probe side of a semi join against the distinct
    requested ids, so a large table is scanned (id column only) without
    being shuffled when the batch of requests is small enough to broadcast;
    the result is no larger than the batch."""
    named = requests.where(F.col("id").isNotNull()).select("id").distinct()
    return table.select("id").join(named, "id", "left_semi")


def first_deletes(targets: DataFrame, requests: DataFrame) -> DataFrame:
    """Per present id named by a DELETE, the ``request_seq`` of its first
    DELETE -- the one that removes it.  ``targets`` is
    :func:`present_targets`."""
    dels = (requests.where((F.col("method") == "DELETE") & F.col("id").isNotNull())
            .groupBy("id").agg(F.min("request_seq").alias("deleted_at_seq")))
    return dels.join(targets, "id", "left_semi")


def final_updates(table: DataFrame, puts: DataFrame) -> DataFrame:
    """Per id, the values after applying ``puts`` (valid PUTs on present
    ids, in ``request_seq`` order) and the resulting ``updated_at``.

    ``V`` is the last PUT's body.  If some PUT carries a body other than
    ``V``, the first PUT after the last such one changed the row to ``V``;
    otherwise the first PUT changed it only if the stored body differs.
    """
    body = F.struct(*BODY)
    last = puts.groupBy("id").agg(
        F.max_by(body, "request_seq").alias("v"),
        F.min_by("received_at", "request_seq").alias("first_at"))
    same_as_last = F.lit(True)
    for c in BODY:
        same_as_last = same_as_last & F.col(c).eqNullSafe(F.col(f"v.{c}"))
    differing = (puts.join(last, "id").where(~same_as_last)
                 .groupBy("id").agg(F.max("request_seq").alias("last_other_seq")))
    settled = (puts.join(differing, "id").where(F.col("request_seq") > F.col("last_other_seq"))
               .groupBy("id").agg(F.min_by("received_at", "request_seq").alias("changed_at")))
    return last.join(settled, "id", "left")


def apply_updates(table: DataFrame, puts: DataFrame) -> DataFrame:
    """The table with each id's final PUT body applied."""
    upd = final_updates(table, puts)
    t = table.alias("t")
    joined = t.join(upd.alias("u"), "id", "left")
    matched = F.col("u.v").isNotNull()
    unchanged_body = F.lit(True)
    for c in BODY:
        unchanged_body = unchanged_body & F.col(f"t.{c}").eqNullSafe(F.col(f"u.v.{c}"))
    updated_at = (F.when(~matched, F.col("t.updated_at"))
                  .when(F.col("u.changed_at").isNotNull(), F.col("u.changed_at"))
                  .when(unchanged_body, F.col("t.updated_at"))
                  .otherwise(F.col("u.first_at")))
    return joined.select(
        "id",
        *[F.when(matched, F.col(f"u.v.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in BODY],
        F.col("t.created_at").alias("created_at"), updated_at.alias("updated_at"))


def inserted_rows(posts: DataFrame, base: int, first_seq: int) -> DataFrame:
    """Valid POSTs as new rows, audit times set to their arrival."""
    return posts.select("request_seq", new_ids(posts, base, first_seq).alias("id"), *BODY,
                        F.col("received_at").alias("created_at"),
                        F.col("received_at").alias("updated_at"))


def request_facts(table: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request with what the service needs to answer it:
    ``valid``/``error`` (bodies), ``alive`` (the id exists when the request
    is handled) and ``removes`` (this DELETE is the one that removes it).

    The result is as large as the batch, not the table, and every answer
    and table change derives from it.  It is checkpointed (a reliable copy
    in the session's checkpoint folder), so those derivations read it
    instead of re-running its joins with the table."""
    targets = present_targets(table, requests)
    dels = first_deletes(targets, requests)
    facts = (with_validation(requests)
             .join(targets.select("id", F.lit(True).alias("_present")), "id", "left")
             .join(dels, "id", "left"))
    present = F.coalesce(F.col("_present"), F.lit(False))
    alive = present & (F.col("deleted_at_seq").isNull()
                       | (F.col("request_seq") < F.col("deleted_at_seq")))
    removes = (F.col("method") == "DELETE") & present & (F.col("request_seq") == F.col("deleted_at_seq"))
    out = facts.select(*requests.columns, "valid", "error", alive.alias("alive"),
                       removes.alias("removes"))
    shared_work_dir(out.sparkSession)
    return out.checkpoint(eager=True)


def request_statuses(facts: DataFrame, base: int, first_seq: int) -> DataFrame:
    """The service's answer to each request, from :func:`request_facts`."""
    method = F.col("method")
    status = (F.when(method == "POST", F.when(F.col("valid"), 200).otherwise(400))
              .when(method == "GET", F.when(F.col("alive"), 200).otherwise(404))
              .when(method == "PUT", F.when(~F.col("valid"), 400).when(F.col("alive"), 200)
                    .otherwise(404))
              .when(method == "DELETE", F.when(F.col("removes"), 200).otherwise(404))
              .otherwise(405))
    out_id = F.when((method == "POST") & F.col("valid"), new_ids(facts, base, first_seq)) \
        .when(method == "POST", F.lit(None).cast("bigint")).otherwise(F.col("id"))
    return facts.select("request_seq", "method", out_id.alias("id"), status.cast("int").alias("status"))


def apply_requests(table: DataFrame, facts: DataFrame, base: int, first_seq: int) -> DataFrame:
    """The table after the whole batch: deleted ids gone, PUTs before each
    id's deletion applied, valid POSTs appended."""
    removed = facts.where(F.col("removes")).select("id")
    puts = facts.where((F.col("method") == "PUT") & F.col("valid") & F.col("alive"))
    survivors = table.join(removed, "id", "left_anti")
    updated = apply_updates(survivors, puts)
    posts = facts.where((F.col("method") == "POST") & F.col("valid"))
    inserted = inserted_rows(posts, base, first_seq).drop("request_seq")
    return updated.unionByName(inserted)


def versions(table: DataFrame, facts: DataFrame, base: int, first_seq: int, chunk_rows: int = 4096) -> DataFrame:
    """Every version each quotation had while the requests of :func:`request_facts`
    were applied, with the time it was valid.

    A PUT makes a new version if its body differs from that of the valid PUT before
    it, or from the stored row.  Requests are compared in chunks of their order, so
    that one quotation may take any share of them.
    """
    seq, chunk = F.col("request_seq"), F.expr(f"request_seq div {chunk_rows}")
    columns = ["id", "request_seq", *BODY, "received_at"]
    puts = facts.where((F.col("method") == "PUT") & F.col("valid") & F.col("alive")).select(*columns)
    puts = with_running(puts, "id", chunk, seq, "before", F.struct(*BODY), how="last")
    touched = table.join(puts.select("id").distinct(), "id", "left_semi").select("id", F.struct(*BODY).alias("stored"))
    same = F.lit(True)
    for c in BODY:
        same = same & F.col(c).eqNullSafe(F.col(f"before.{c}"))
    changes = (puts.join(touched, "id").withColumn("before", F.coalesce("before", "stored"))
               .where(~same).select(*columns))
    shared_work_dir(table.sparkSession)
    changes = changes.checkpoint()
    changes = with_running(changes, "id", chunk, seq, "earlier", F.lit(1), how="sum")
    changes = with_running(changes, "id", -chunk, -seq, "valid_to", F.col("received_at"), how="last")
    first = changes.groupBy("id").agg(F.min_by("received_at", "request_seq").alias("valid_to"))
    stored = table.join(first, "id", "left").select(
        "id", F.lit(1).cast("long").alias("version"), F.lit(None).cast("long").alias("request_seq"), *BODY,
        F.col("updated_at").alias("valid_from"), "valid_to")
    updated = changes.select("id", (F.col("earlier") + 2).cast("long").alias("version"), "request_seq", *BODY,
                             F.col("received_at").alias("valid_from"), "valid_to")
    removed = facts.where("removes").select("id", F.col("received_at").alias("removed_at"))
    known = stored.union(updated).join(removed, "id", "left").select(
        "id", "version", "request_seq", *BODY, "valid_from", F.coalesce("valid_to", "removed_at").alias("valid_to"),
        (F.col("valid_to").isNull() & F.col("removed_at").isNotNull()).alias("deleted"))
    posts = inserted_rows(facts.where((F.col("method") == "POST") & F.col("valid")), base, first_seq)
    return known.union(posts.select(
        "id", F.lit(1).cast("long"), "request_seq", *BODY, "created_at", F.lit(None).cast("timestamp"), F.lit(False)))
