"""A text corpus from raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables of the corpus,
and returns a table. ``run`` writes the result of every stage to shared storage, and the
next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm import lines, minhash, mixing, packing, toxicity
from siftwell.session import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not likely to be toxic, by what the corpus's labels teach."""
    scored = toxicity.score_toxicity(docs, toxicity.read_labelled(docs, folder))
    return scored.filter("score < 0.5").select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that another document, or an earlier line, holds already."""
    return lines.without_repeats(docs, lines.repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return minhash.without_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs)).filter("repeats > 0")
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats")))
    return mixed.select("document", copies).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of 2048."""
    return packing.pack_documents(docs, packing.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take ``documents`` through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, folder))
    return docs
