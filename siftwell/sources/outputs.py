"""Dated outputs that a rerun replaces without deleting or overwriting a file.

Every run of a job writes a new folder. Once all its files are there, a row in the job's
manifest makes that folder the current output of its run date. Readers ask the manifest, so they
never see half an output, two copies, or nothing while a rerun is under way; a run that fails
leaves the earlier output current. Superseded folders can be deleted by whoever owns the storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")

MANIFEST_SCHEMA = "run_date string, version long, folder string, written_at timestamp"


def manifest(spark: SparkSession, base: str) -> DataFrame:
    """Every output written under ``base``: run_date, version, folder, written_at."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{base}/manifest")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def latest(spark: SparkSession, base: str, run_date: str) -> tuple[int, str | None]:
    newest = manifest(spark, base).filter(F.col("run_date") == run_date).agg(F.max(F.struct("version", "folder")).alias("row"))
    row = newest.first().row
    return (row.version, row.folder) if row else (0, None)


def current_output(spark: SparkSession, base: str, run_date: str) -> str:
    """The folder that holds the output of ``run_date`` under ``base``."""
    _, folder = latest(spark, base, run_date)
    if folder is None:
        raise FileNotFoundError(f"{base} has no output for {run_date}")
    return f"{base}/{folder}"


def replace_output(spark: SparkSession, base: str, run_date: str, write: Callable[[str], Result]) -> Result:
    """Let ``write`` fill a new folder, then make it the output of ``run_date``.

    Of runs that end at the same time, one wins for every reader.
    """
    folder = f"run_date={run_date}/{uuid.uuid4().hex}"
    result = write(f"{base}/{folder}")
    version, _ = latest(spark, base, run_date)
    row = spark.range(1).select(
        F.lit(run_date).alias("run_date"), F.lit(version + 1).cast("long").alias("version"),
        F.lit(folder).alias("folder"), F.current_timestamp().alias("written_at"),
    )
    row.coalesce(1).write.mode("append").parquet(f"{base}/manifest")
    return result
