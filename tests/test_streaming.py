"""Exports landed incrementally: each file once, unusable rows quarantined."""

from __future__ import annotations

from pyspark.sql import types as T

from siftwell.streaming.landing import land_arriving_exports

SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in ("uuid", "row_index", "answer")])


def test_files_are_landed_once(spark, scratch):
    source = f"{scratch}/incoming"
    out = f"{scratch}/out"
    check = f"{scratch}/checkpoint"
    first = [("u1", "1", "yes"), ("u2", "2", " "), (None, "3", "no"), ("u4", "x4", "no")]
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(f"{source}/part=1")
    land_arriving_exports(spark, f"{source}/part=1", SCHEMA, "hh_common", out, check).awaitTermination()
    landed = spark.read.parquet(f"{out}/landed/hh_common")
    assert sorted((r.uuid, r.row_number, r.n_answered) for r in landed.collect()) == [("u1", 1, 3), ("u2", 2, 2)]
    quarantined = spark.read.parquet(f"{out}/quarantine/hh_common")
    assert sorted(r.row_index for r in quarantined.collect()) == ["3", "x4"]
    # A rerun over the same folder lands nothing twice.
    land_arriving_exports(spark, f"{source}/part=1", SCHEMA, "hh_common", out, check).awaitTermination()
    assert spark.read.parquet(f"{out}/landed/hh_common").count() == 2
