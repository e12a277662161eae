"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("siftwell")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or the one set with
    ``SparkContext.setCheckpointDir``). The jobs never invent a local folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found and spark.sparkContext.master.startswith("local"):
        # A single-machine session may keep its work next to itself.
        found = tempfile.mkdtemp(prefix="siftwell-run-")
        spark.sparkContext.setCheckpointDir(found)
        found = spark.sparkContext.getCheckpointDir() or found
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    return found.rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """The folder of all outputs of ``job`` under ``spark.siftwell.output.dir``.

    When ``spark.siftwell.output.dir`` is unset the shared checkpoint folder is used.
    """
    base = spark.conf.get("spark.siftwell.output.dir", None) or (
        shared_dir(spark) + "/siftwell-output"
    )
    return f"{base.rstrip('/')}/{job}"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared folder and read it back.

    This cuts the lineage of a table that several later steps read: they scan
    the written files instead of recomputing it, a lost executor costs a
    re-read rather than a recomputation from the raw exports, and adaptive
    execution plans the later joins from the real file sizes. Each call
    writes a fresh folder, so concurrent runs never share files.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/siftwell-tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


# Tables kept by keep_small, in the order they were kept.
_kept: list[DataFrame] = []


def keep_small(df: DataFrame) -> DataFrame:
    """Keep a small derived table on the executors, from its first use on.

    For lookups whose size is bounded by distinct values (not by rows), such
    as the distinct typed place names of a round. The cached table is a leaf
    of every plan that reads it, so plans stay small; memory is spilled to
    disk when short, and a lost block is recomputed from its inputs. A run
    that has written everything depending on its kept tables releases them
    with :func:`release_kept`.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    _kept.append(kept)
    return kept


def kept_mark() -> int:
    """A mark to pass to :func:`release_kept` later."""
    return len(_kept)


def release_kept(mark: int) -> None:
    """Unpersist the tables kept since ``mark``."""
    while len(_kept) > mark:
        _kept.pop().unpersist()
