"""Connected components of a link table, entirely as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import new_folder, remove_folder, settle, store, tasks_for


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b: long) with the smallest node it can
    reach.

    Randomised contraction: each round every node joins the neighbour (or
    itself) that comes first in a fresh random order, links are renamed to the
    chosen representatives and repeated links vanish.  A constant share of the
    nodes disappears per round, so long chains take logarithmically many
    rounds.  A round runs in as many tasks as its links are worth, since most rounds
    have few.  Returns (node, component); nodes without links are not listed, an
    empty link table gives an empty result.
    """
    def order(column, salt):
        return F.struct(F.xxhash64(F.lit(salt), column).alias("rank"), column.alias("id"))

    spark = links.sparkSession
    folder = new_folder(spark, "components")
    links = store(links.where("a <> b").select(F.least("a", "b").alias("a"),
                                               F.greatest("a", "b").alias("b")).distinct(), f"{folder}/links")
    rounds: list[tuple[DataFrame, int]] = []
    while count := links.count():
        salt, tasks = len(rounds), tasks_for(count)
        links = links.coalesce(tasks)
        both = links.union(links.select("b", "a")).coalesce(tasks)
        first = (both.groupBy(F.col("a").alias("node"))
                 .agg(F.min(order(F.col("b"), salt)).alias("near"))
                 .select("node", F.least("near", order(F.col("node"), salt))["id"].alias("rep")))
        first = store(first, f"{folder}/nodes-{salt}", tasks=tasks)
        rounds.append((first, tasks))
        a = first.select(F.col("node").alias("a"), F.col("rep").alias("ra"))
        b = first.select(F.col("node").alias("b"), F.col("rep").alias("rb"))
        links = store(links.join(a, "a").join(b, "b").where("ra <> rb")
                      .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
                      .distinct(), f"{folder}/links-{salt}", tasks=tasks)
    if not rounds:
        remove_folder(spark, folder)
        return spark.createDataFrame([], "node long, component long")
    labels, tasks = rounds.pop()
    while rounds:
        later = labels.select(F.col("node").alias("rep"), F.col("rep").alias("final"))
        earlier, tasks = rounds.pop()
        labels = store(earlier.join(later, "rep", "left")
                       .select("node", F.coalesce("final", "rep").alias("rep")),
                       f"{folder}/labels-{len(rounds)}", tasks=tasks)
    smallest = labels.groupBy("rep").agg(F.min("node").alias("component"))
    found = settle(labels.join(smallest, "rep").select("node", "component").coalesce(tasks))
    remove_folder(spark, folder)
    return found
