"""Correction run: raw exports plus reviewed logs give the cleaned table.

The raw rows are consolidated and numbered again, duplicates are removed by
the same rule as in detection (so the deletion log applies), the reviewed logs
are replayed in one join, test interviews and rows without a usable place code
are dropped, and governorate and district are derived from the sub-district.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.columns import col
from siftwell.operators import geo, logs, quality, rows
from siftwell.plans import inputs
from siftwell.session import materialise
from siftwell.sources import ingest, sinks, tables
from siftwell.sources.tables import ROW


def correct(exports: DataFrame, reviewed: DataFrame, on_blank: str = "null", deletions: DataFrame | None = None) -> DataFrame:
    """Cleaned submissions from consolidated exports with named rows and stacked reviewed logs.

    Repeated interviews are those of ``deletions``, the log that an earlier run saved, or are
    found anew without it.
    """
    kept = inputs.latest_rows(exports) if deletions is None else rows.drop_deleted(inputs.number(exports, ["uuid", ROW]), deletions)
    return replay(exports, kept, logs.merge_logs(ingest.align_feedback(reviewed)), on_blank)


def corrected_rows(exports: DataFrame, chosen: DataFrame, log: DataFrame, on_blank: str = "null") -> DataFrame:
    """The rows of ``exports`` that ``chosen`` (id, uuid, ``ROW``) names, with a log in replay order replayed."""
    fixes = logs.interview_fixes(log, [name for name in exports.columns if name != ROW], on_blank)
    return logs.fix_cells(inputs.whole_rows(exports, chosen.join(fixes, "uuid", "left")))


def clean(fixed: DataFrame) -> DataFrame:
    """Without test interviews and rows that lack a usable place code; governorate and district follow the sub-district."""
    return geo.derive_admin_hierarchy(geo.filter_valid_geo(quality.drop_test_rows(fixed)))


def replay(exports: DataFrame, kept: DataFrame, log: DataFrame, on_blank: str = "null") -> DataFrame:
    """Cleaned submissions from the latest rows, which ``kept`` names, and a log in replay order."""
    return clean(corrected_rows(exports, kept, log, on_blank))


# The final values of an interview's corrected cells once late entries are replayed too; null without late entries.
LATE_FIX = "__late_fix"


def rows_with_late_fixes(exports: DataFrame, kept: DataFrame, log: DataFrame, late: Column) -> DataFrame:
    """The whole rows that ``kept`` names, with their fixes without the ``late`` entries of ``log`` and with them.

    Only interviews that a late entry names get fixes anew, from all their entries, so an entry
    that replays later still wins.
    """
    columns = [name for name in exports.columns if name != ROW]
    named = log.filter(late).select("uuid").distinct()
    early = logs.interview_fixes(log.filter(~late), columns)
    anew = logs.interview_fixes(log.join(named, "uuid", "left_semi"), columns).withColumnRenamed(logs.FIX, LATE_FIX)
    return inputs.whole_rows(exports, kept.join(early.join(anew, "uuid", "full"), "uuid", "left"))


def late_changes(rows: DataFrame) -> DataFrame:
    """What late entries change in the cleaned rows: id, uuid, change (added, removed or changed) and variables.

    ``rows`` are those of :func:`rows_with_late_fixes`. Variables are those that differ; null
    differs from any text. Only cells that an entry names, and the places that follow the
    sub-district, can differ, so only these are compared.
    """
    named = [F.coalesce(F.map_keys(fix), F.array().cast("array<string>")) for fix in (logs.FIX, LATE_FIX)]
    places = F.array(*map(F.lit, ("g_governorate", "g_district")))
    touched = rows.filter(F.col(LATE_FIX).isNotNull()).withColumn("__touched", F.array_union(F.array_union(*named), places))
    cells = F.array(*[F.struct(F.lit(name).alias("name"), col(name).cast("string").alias("value")) for name in rows.columns if name not in ("id", logs.FIX, LATE_FIX)])
    cells = F.map_from_entries(F.filter(cells, lambda cell: F.array_contains("__touched", cell["name"])))
    old, new = (version.select("id", "uuid", cells.alias("cells")) for version in (without_late(touched), with_late(touched)))
    both = F.col("old.cells").isNotNull() & F.col("new.cells").isNotNull()
    differ = F.filter(F.map_keys("old.cells"), lambda name: ~F.col("old.cells")[name].eqNullSafe(F.col("new.cells")[name]))
    change = F.when(both, "changed").when(F.col("old.id").isNull(), "added").otherwise("removed")
    changes = old.alias("old").join(new.alias("new"), F.col("old.id") == F.col("new.id"), "full").select(
        F.coalesce("old.id", "new.id").alias("id"), F.coalesce("old.uuid", "new.uuid").alias("uuid"), change.alias("change"),
        F.when(both, F.array_sort(differ)).alias("variables"),
    )
    return changes.filter("change != 'changed' or size(variables) > 0")


def without_late(rows: DataFrame) -> DataFrame:
    """Cleaned rows as they are without the late entries."""
    return clean(logs.fix_cells(rows.drop(LATE_FIX)))


def with_late(rows: DataFrame) -> DataFrame:
    """Cleaned rows with all entries replayed."""
    return clean(logs.fix_cells(rows.withColumn(logs.FIX, F.coalesce(LATE_FIX, logs.FIX)).drop(LATE_FIX)))


def apply_late_feedback(exports: DataFrame, reviewed: DataFrame, late: Column, out_dir: str) -> DataFrame:
    """Write the cleaned table as it was without the ``late`` log files, then with them; returns the changes."""
    log = logs.replay_order(ingest.align_feedback(reviewed))
    # Both tables and the changes come from the same rows: move the whole rows once.
    rows = materialise(rows_with_late_fixes(exports, inputs.latest_rows(exports), log, late))
    sinks.write_parts(without_late(rows), f"{out_dir}/before")
    sinks.write_parts(with_late(rows), f"{out_dir}/cleaned")
    late_changes(rows).write.parquet(f"{out_dir}/changes")
    return exports.sparkSession.read.parquet(f"{out_dir}/changes")


def correct_households(spark: SparkSession, folder: str, deletions: DataFrame | None = None) -> DataFrame:
    return correct(inputs.consolidate_households(spark, folder, named_rows=True), tables.read_feedback(spark, folder), deletions=deletions)


def correct_key_informants(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the cleaned key informant table by tool, and the deletion log."""
    exports = inputs.consolidate_key_informants(spark, folder, named_rows=True)
    kept, deletions = inputs.latest(exports)
    deletions.write.parquet(f"{out_dir}/deletion_log")
    log = logs.merge_logs(ingest.align_feedback(tables.read_feedback(spark, folder)))
    sinks.write_parts(replay(exports, kept, log), f"{out_dir}/cleaned")
    return sinks.read_parts(spark, f"{out_dir}/cleaned")
