"""The corpus pipeline: from raw documents to tokens for training.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run`` writes
every stage's result to the shared work folder as Parquet and hands it to the
next one, so a stage is computed once and a lost executor costs at most one stage.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import bpe, language_id, line_dedup, mixing, simhash
from eventlens.llm.common import new_folder, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised: those without a
    letter.  Without any label to learn from, all others count as one language."""
    model = language_id.train(docs) or language_id.LanguageModel(
        ["any"], np.zeros((language_id.SLOTS, 1), np.float32))
    found = language_id.identify(docs, model)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that many documents share; n_chars follows the new text."""
    return (line_dedup.drop_repeated_lines(docs)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    kept = (simhash.near_duplicate_groups(docs).where("doc_id = component_id")
            .select("doc_id").distinct())
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat each document as often as the source mix takes it."""
    copies = (mixing.mix_copies(docs).where("copies > 0")
              .select(F.col("doc_id").alias("taken_id"), F.explode(F.sequence(F.lit(1), F.col("copies")))))
    return (docs.select(F.struct("*").alias("doc")).join(copies, F.col("doc.doc_id") == F.col("taken_id"))
            .select("doc.*"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_texts(docs).select("doc_id", "token_ids",
                                         F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs, folder = read_table(spark, data_dir, "documents"), new_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
