"""Quotation-service jobs: validate, create, fetch, update, delete and list,
each applied to a whole batch of requests at once, plus the full ordered
batch with per-request statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.quotations import (QUOTATION_COLUMNS, apply_requests, apply_updates,
                                            inserted_rows, next_id_offset, present_targets,
                                            request_facts, request_statuses, valid_requests,
                                            versions, with_validation)
from eventlens.session import ensure_utc, shared_work_dir
from eventlens.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return (read_table(spark, data_dir, "quotations"),
            read_table(spark, data_dir, "quotation_requests"))


def list_quotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quotation, all columns, as stored (a splittable Parquet scan)."""
    ensure_utc(spark)
    return read_table(spark, data_dir, "quotations").select(*QUOTATION_COLUMNS)


def validate_quotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity of every create and update body."""
    _, requests = _inputs(spark, data_dir)
    bodies = with_validation(requests.where(F.col("method").isin("POST", "PUT")))
    return bodies.select("request_seq", "method", "valid", "error")


def insert_quotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """New rows for valid creates, with fresh ids and arrival audit times."""
    table, requests = _inputs(spark, data_dir)
    base, first_seq = next_id_offset(table, requests)
    return inserted_rows(valid_requests(requests, "POST"), base, first_seq)


def lookup_quotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to fetch-by-id requests against the table as given."""
    table, requests = _inputs(spark, data_dir)
    gets = requests.where(F.col("method") == "GET").select("request_seq", "id")
    found = table.select("id", F.lit(True).alias("_found"), "id_user", "price", "products",
                         "created_at", "updated_at")
    joined = gets.join(found, "id", "left")
    return joined.select("request_seq", "id",
                         F.when(F.col("_found"), 200).otherwise(404).cast("int").alias("status"),
                         "id_user", "price", "products", "created_at", "updated_at")


def update_quotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table after applying valid updates in order; never inserts."""
    table, requests = _inputs(spark, data_dir)
    puts = (valid_requests(requests, "PUT").where(F.col("id").isNotNull())
            .join(present_targets(table, requests), "id", "left_semi"))
    shared_work_dir(spark)
    return apply_updates(table, puts.checkpoint(eager=True)).select(*QUOTATION_COLUMNS)


def delete_quotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table without the ids named by delete requests."""
    table, requests = _inputs(spark, data_dir)
    dels = requests.where((F.col("method") == "DELETE") & F.col("id").isNotNull()).select("id")
    return table.join(dels, "id", "left_anti").select(*QUOTATION_COLUMNS)


def missing_delete_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete requests whose id is not in the table (the service's 404s)."""
    table, requests = _inputs(spark, data_dir)
    dels = requests.where(F.col("method") == "DELETE").select("request_seq", "id")
    return dels.join(table.select("id"), "id", "left_anti").select("request_seq", "id")


def quotation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version each quotation has had while the batch is applied, with the time
    it was valid, for audits and price disputes."""
    table, requests = _inputs(spark, data_dir)
    return versions(table, request_facts(table, requests), *next_id_offset(table, requests))


def quotation_request_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status the service returns for each request of the batch."""
    table, requests = _inputs(spark, data_dir)
    base, first_seq = next_id_offset(table, requests)
    return request_statuses(request_facts(table, requests), base, first_seq)


def quotation_requests_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quotation table after the whole batch, applied in arrival order."""
    table, requests = _inputs(spark, data_dir)
    base, first_seq = next_id_offset(table, requests)
    facts = request_facts(table, requests)
    return apply_requests(table, facts, base, first_seq).select(*QUOTATION_COLUMNS)


# --- SQL statements of the same results (DuckDB) --------------------------

_BLANK_SQL = "(products IS NULL OR regexp_replace(products, '[\\x00-\\x20]', '', 'g') = '')"

LIST_QUOTATIONS_SQL = "SELECT id, id_user, price, products, created_at, updated_at FROM quotations"

VALIDATE_QUOTATIONS_SQL = f"""
    SELECT request_seq, method,
           price IS NOT NULL AND NOT {_BLANK_SQL} AS valid,
           CASE WHEN price IS NULL AND {_BLANK_SQL} THEN 'price,products'
                WHEN price IS NULL THEN 'price'
                WHEN {_BLANK_SQL} THEN 'products' END AS error
    FROM quotation_requests WHERE method IN ('POST', 'PUT')"""

LOOKUP_QUOTATIONS_SQL = """
    SELECT r.request_seq, r.id, CASE WHEN q.id IS NULL THEN 404 ELSE 200 END AS status,
           q.id_user, q.price, q.products, q.created_at, q.updated_at
    FROM quotation_requests r LEFT JOIN quotations q ON r.id = q.id
    WHERE r.method = 'GET'"""

DELETE_QUOTATIONS_SQL = """
    SELECT id, id_user, price, products, created_at, updated_at FROM quotations q
    WHERE NOT EXISTS (SELECT 1 FROM quotation_requests r WHERE r.method = 'DELETE' AND r.id = q.id)"""

UPDATE_QUOTATIONS_SQL = f"""
    WITH puts AS (
        SELECT r.request_seq, r.received_at, r.id, r.id_user, r.price, r.products
        FROM quotation_requests r JOIN quotations q ON r.id = q.id
        WHERE r.method = 'PUT' AND r.price IS NOT NULL AND NOT {_BLANK_SQL.replace('products', 'r.products')}),
    seq AS (
        SELECT p.*,
               lag(p.id_user) OVER w AS prev_user, lag(p.price) OVER w AS prev_price,
               lag(p.products) OVER w AS prev_products, row_number() OVER w AS k,
               row_number() OVER (PARTITION BY p.id ORDER BY p.request_seq DESC) AS from_end
        FROM puts p WINDOW w AS (PARTITION BY p.id ORDER BY p.request_seq)),
    judged AS (
        SELECT s.*, CASE WHEN s.k = 1 THEN NOT (s.id_user IS NOT DISTINCT FROM q.id_user
                                                AND s.price IS NOT DISTINCT FROM q.price
                                                AND s.products IS NOT DISTINCT FROM q.products)
                         ELSE NOT (s.id_user IS NOT DISTINCT FROM s.prev_user
                                   AND s.price IS NOT DISTINCT FROM s.prev_price
                                   AND s.products IS NOT DISTINCT FROM s.prev_products) END AS changed
        FROM seq s JOIN quotations q ON s.id = q.id),
    final AS (
        SELECT id,
               max(CASE WHEN from_end = 1 THEN id_user END) AS id_user,
               max(CASE WHEN from_end = 1 THEN price END) AS price,
               max(CASE WHEN from_end = 1 THEN products END) AS products,
               max(CASE WHEN changed THEN received_at END) AS changed_at,
               bool_or(from_end = 1 AND id_user IS NULL) AS null_user
        FROM judged GROUP BY id)
    SELECT q.id,
           CASE WHEN f.id IS NULL THEN q.id_user WHEN f.null_user THEN NULL ELSE f.id_user END AS id_user,
           coalesce(f.price, q.price) AS price,
           CASE WHEN f.id IS NULL THEN q.products ELSE f.products END AS products,
           q.created_at, coalesce(f.changed_at, q.updated_at) AS updated_at
    FROM quotations q LEFT JOIN final f ON q.id = f.id"""
