"""Land questionnaire exports as they arrive, with Structured Streaming.

Partners upload exports during a round. Instead of re-reading every file at
each run, a file stream picks up only the new files: each micro-batch is
tagged like a batch landing (all text, source name, row number, answered
cells) and appended to the landed table, with unusable rows quarantined. The
checkpoint folder records which files were landed, so a restarted or rerun
stream lands each file exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from siftwell.sources.ingest import split_valid, tag_export


def export_stream(spark: SparkSession, source_dir: str, schema: T.StructType, max_files: int = 100) -> DataFrame:
    """A streaming read of Parquet export files dropped into ``source_dir``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source_dir)


def land_arriving_exports(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that lands new files of one export under ``out_dir``.

    Accepted rows are appended to ``<out_dir>/landed/<source>`` and rejected
    rows to ``<out_dir>/quarantine/<source>``. With ``available_now`` the
    stream lands what is there and stops, which suits a scheduled job.
    """
    tagged = tag_export(export_stream(spark, source_dir, schema), source)

    def land(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = split_valid(batch)
        accepted.write.mode("append").parquet(f"{out_dir}/landed/{source}")
        rejected.write.mode("append").parquet(f"{out_dir}/quarantine/{source}")

    writer = tagged.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
