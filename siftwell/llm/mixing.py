"""Mixing of sources to target weights by capped water-filling.

Every source gets words in proportion to its weight, up to a number of epochs
over its own words. What a capped source can't use goes to the others, again by
weight. A source's share is then taken as whole repetitions of all its documents
and one more repetition of a seeded selection among them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwell.session import materialise

WORD = r"[^\x20\x09-\x0D]+"

# Documents in a bucket of a source, on average. One bucket of each source is
# filled document by document; the others are taken or left whole.
BUCKET_DOCS = 256


def word_count(text: Column) -> Column:
    """Number of runs of anything but white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (weight, source_size): the capped share of ``total``.

    Each round shares what is left among the sources that are not yet at their
    cap, and fixes those that would exceed it. Only two sums reach the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        # A source is full when its share at this level reaches its cap.
        full = F.col("weight") * F.lit(level) >= cap
        row = sources.agg(
            F.sum(F.when(full, cap)).alias("used"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if not row.weight:
            break
        raised = (total - (row.used or 0.0)) / row.weight
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap))


def choose(rows: pd.DataFrame) -> pd.DataFrame:
    """Choose documents of one bucket, longest first, that together fit its room."""
    room = rows["room"].iloc[0]
    picks = []
    for pick, size in rows.sort_values(["size", "pick"], ascending=False)[["pick", "size"]].itertuples(index=False):
        if 0 < size <= room:
            picks.append(pick)
            room -= size
    return pd.DataFrame({"source": [rows["source"].iloc[0]], "picks": [picks]})


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """How often each document of ``docs`` (doc_id, text, source) enters the mix.

    ``weights`` has the ``weight`` of each ``source``, null included; sources
    without a positive weight are left out. The mix holds ``share`` times the
    words of ``docs``, or less if every source is at its cap. Returns the row of
    ``docs`` as the struct ``document``, with ``size`` (its words),
    ``source_size``, ``target`` (both of its source) and ``repeats``.

    The selection depends on the seed, doc_id and text only, so reruns agree
    whatever the partitioning. Repeated rows are taken or left together. Texts
    that are null or hold no words have size 0 and repeat with the whole
    repetitions of their source, at least once if it has a target. A source
    without words has target 0. An empty table gives an empty mix. Other columns
    stay within ``document``.
    """
    spark = docs.sparkSession
    keyed = docs.select(
        F.struct(*docs.columns).alias("document"),
        F.col("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("pick"),
    )
    sizes = materialise(keyed.select("source", "size", "pick"))

    weighed = weights.select(
        F.col("source").alias("of"), F.greatest("weight", F.lit(0.0)).cast("double").alias("weight")
    )
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    sources = materialise(
        totals.join(weighed, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "n_docs", F.coalesce("weight", F.lit(0.0)).alias("weight")
        )
    )
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Rounding keeps a capped source at exactly its whole number of epochs.
    whole = F.floor(F.round(epochs, 9))
    sources = materialise(
        fill_targets(sources, total, max_epochs)
        .withColumn("whole", whole)
        .withColumn("part", F.round(F.col("target") - F.col("whole") * F.col("source_size"), 3))
        .withColumn("buckets", F.ceil(F.col("n_docs") / BUCKET_DOCS))
    )

    def bucket(buckets: Column) -> Column:
        """The place of a document's hash among equal ranges."""
        return F.floor((F.shiftrightunsigned("pick", 11) / F.lit(2.0**53)) * buckets)

    def of_source(rows: DataFrame, table: DataFrame) -> DataFrame:
        table = table.withColumnRenamed("source", "of")
        return rows.join(table, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    placed = of_source(sizes, sources.select("source", "part", "buckets")).withColumn(
        "bucket", bucket(F.col("buckets"))
    )
    before = Window.partitionBy("source").orderBy("bucket")
    edges = materialise(
        placed.groupBy("source", "bucket", "part")
        .agg(F.sum("size").alias("words"))
        .withColumn("room", F.col("part") - (F.sum("words").over(before) - F.col("words")))
        .filter((F.col("room") > 0) & (F.col("room") < F.col("words")))
        .select("source", F.col("bucket").alias("edge"), "room")
    )
    chosen = (
        of_source(placed, edges)
        .filter(F.col("bucket") == F.col("edge"))
        .groupBy("source", "pick", "room")
        .agg(F.sum("size").alias("size"))
        .groupBy("source")
        .applyInPandas(choose, "source string, picks array<long>")
    )
    edges = edges.withColumnRenamed("source", "edge_of")
    chosen = chosen.withColumnRenamed("source", "chosen_of")
    plan = materialise(
        sources.join(edges, F.col("source").eqNullSafe(F.col("edge_of")), "left")
        .join(chosen, F.col("source").eqNullSafe(F.col("chosen_of")), "left")
        .select("source", "source_size", "target", "whole", "part", "buckets", "edge", "picks")
    )
    at = bucket(F.col("buckets"))
    once_more = (
        F.when(F.col("size") == 0, (F.col("whole") == 0) & (F.col("target") > 0))
        .when(F.col("edge").isNull(), F.col("part") > 0)
        .when(at == F.col("edge"), F.coalesce(F.array_contains("picks", F.col("pick")), F.lit(False)))
        .otherwise(at < F.col("edge"))
    )
    return of_source(keyed, plan).select(
        "document",
        "size",
        "source_size",
        "target",
        (F.col("whole") + once_more.cast("long")).alias("repeats"),
    )


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Weights for the sources of ``docs``: ``cycle`` repeats over them by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(cycle)
    weight = F.element_at(F.array(*map(F.lit, cycle)), place + 1)
    return docs.select("source").distinct().withColumn("weight", weight)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all ``documents`` takes from each of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(docs, cycled_weights(docs)).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("repeats")).alias("taken"),
    )
