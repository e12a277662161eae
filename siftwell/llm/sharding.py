"""Sharding of documents by vector bin packing over bytes, tokens and rows.

Equal texts form a group that stays together. Every group is a vector of its
bytes, tokens and rows, as parts of the whole table. Groups go, largest first, to
the shard where the dot product of that vector with the shard's residual capacity
is highest, which evens out all three at once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwell.session import materialise

DIMENSIONS = ("size", "tokens", "n_rows")

# A group with more than 1/(shards * FINE) of any dimension is placed by itself.
# There can be at most 3 * shards * FINE of them.
FINE = 64
# All other groups are placed in so many bundles, dealt by a hash of the text.
BUNDLES = 1 << 14


def place(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of ``items``, whose columns each sum to 1 at most."""
    residual = np.full((shards, items.shape[1]), 1.0 / shards)
    chosen = np.zeros(len(items), dtype=np.int64)
    for at in np.argsort(-items.max(axis=1), kind="stable"):
        to = int((residual @ items[at]).argmax())
        chosen[at] = to
        residual[to] -= items[at]
    return chosen


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal ``docs`` (doc_id, text) to ``shards`` shards of near equal bytes, tokens and rows.

    Returns doc_id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``tokens`` (runs of anything but white space), ``shard`` and ``slot``, which
    numbers the rows of a shard from 0 without gaps.

    Equal texts share a shard, unless a group is larger than a shard's fair part
    of any dimension: it is then split evenly into parts of at most half of that.
    A null text counts as an empty one. Null or repeated doc_ids are rows like any
    other. An empty table gives an empty result. Other columns are ignored.

    The driver handles only the bundles and the groups that are large beside a
    shard. The number of both is bounded, whatever the size of the table.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = materialise(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"),
            F.xxhash64(text).alias("text_hash"),
            # Fixed once written; the upper bits are the number of the written partition.
            F.monotonically_increasing_id().alias("row"),
        )
    )
    group = ["text_hash", "text_crc32"]
    whole = rows.agg(F.sum("size"), F.sum("tokens"), F.count("*")).first()
    total = [float(x or 1) for x in whole]
    groups = rows.groupBy(*group).agg(
        F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("n_rows")
    )
    part = F.greatest(*(F.col(d) / F.lit(t) for d, t in zip(DIMENSIONS, total, strict=True)))
    groups = groups.withColumn("part", part)
    is_large = F.col("part") > 1.0 / (shards * FINE)
    large = groups.filter(is_large).toPandas()
    bundle = F.pmod("text_hash", F.lit(BUNDLES))
    small = (
        groups.filter(~is_large)
        .groupBy(bundle.alias("bundle"))
        .agg(*(F.sum(d).alias(d) for d in DIMENSIONS))
        .toPandas()
    )

    large["pieces"] = np.where(
        large["part"] > 1.0 / shards, np.ceil(large["part"] * shards * 2), 1
    ).astype("int64")
    cut = large.loc[large.index.repeat(large["pieces"])]
    vectors = np.concatenate(
        [
            cut[list(DIMENSIONS)].to_numpy(float) / cut[["pieces"]].to_numpy(float),
            small[list(DIMENSIONS)].to_numpy(float),
        ]
    )
    chosen = place(vectors / np.array(total), shards)

    homes: dict[tuple[int, int], list[int]] = {}
    keys = zip(cut["text_hash"], cut["text_crc32"], strict=True)
    for key, shard in zip(keys, chosen[: len(cut)].tolist(), strict=True):
        homes.setdefault((int(key[0]), int(key[1])), []).append(shard)
    of_groups = spark.createDataFrame(
        [(*key, found) for key, found in homes.items()],
        "text_hash long, text_crc32 long, homes array<int>",
    )
    of_bundles = spark.createDataFrame(
        list(zip(small["bundle"].astype(int).tolist(), chosen[len(cut) :].tolist(), strict=True)),
        "bundle long, home int",
    )
    piece = F.pmod("row", F.size("homes")).cast("int")
    sharded = (
        rows.withColumn("bundle", bundle)
        .join(F.broadcast(of_groups), group, "left")
        .join(F.broadcast(of_bundles), "bundle", "left")
        .withColumn("shard", F.when(F.col("homes").isNull(), F.col("home")).otherwise(F.get("homes", piece)))
        .withColumn("written", F.shiftright("row", 33))
    )

    # A row's slot: the shard's rows in earlier written partitions, then its place in its own.
    earlier = Window.partitionBy("shard").orderBy("written")
    starts = (
        sharded.groupBy("shard", "written")
        .agg(F.count("*").alias("n"))
        .withColumn("start", F.sum("n").over(earlier) - F.col("n"))
        .drop("n")
    )
    inside = Window.partitionBy("shard", "written").orderBy("row")
    return (
        sharded.withColumn("place", F.row_number().over(inside) - 1)
        .join(starts, ["shard", "written"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "tokens",
            "shard",
            (F.col("start") + F.col("place")).cast("long").alias("slot"),
        )
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in 16 shards whose sizes are near equal."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return shard_documents(docs).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )
