"""Landing raw exports, gathering reviewed logs and reading the analysis plan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import col, is_blank
from siftwell.operators.numbering import number_by_range
from siftwell.sources.exports import Declared, check_export, conform
from siftwell.sources.tables import as_text

# The twelve columns of a cleaning log, in log order.
LOG_COLUMNS = [
    "uuid", "agency", "enum_firstname", "enum_lastname", "area", "variable",
    "issue", "old_value", "new_value", "check_id", "fix", "checked_by",
]

# Columns of a reviewed log file besides the twelve log columns.
REVIEW_COLUMNS = ["label_english", "label_arabic", "comment", "log_kind", "log_file", "log_row"]


def valid_export_row(df: DataFrame) -> F.Column:
    """A row is usable when uuid and row_index are filled and row_index is digits."""
    uuid = col("uuid") if "uuid" in df.columns else F.lit(None)
    idx = col("row_index") if "row_index" in df.columns else F.lit(None)
    return (
        ~is_blank(uuid) & ~is_blank(idx) & F.coalesce(idx.rlike(r"^[0-9]+$"), F.lit(False))
    )


def tag_export(df: DataFrame, source: str) -> DataFrame:
    """All-text export plus ``source``, ``row_number`` and ``n_answered``."""
    text = as_text(df)
    cells = F.array(*[col(c) for c in text.columns])
    answered = F.size(F.filter(cells, lambda x: ~is_blank(x))).cast("int")
    return text.select(
        F.lit(source).alias("source"),
        col("row_index").try_cast("long").alias("row_number"),
        answered.alias("n_answered"),
        "*",
    )


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) rows of one tagged export."""
    ok = F.coalesce(valid_export_row(df), F.lit(False))
    return df.filter(ok), df.filter(~ok)


def land_exports(exports: Mapping[str, DataFrame], declared: Mapping[str, dict[str, Declared]], out_dir: str) -> dict[str, str]:
    """Write each export as an all-text Parquet table with source and row number.

    Its columns are those that its questionnaire declares, in order, then any others. Accepted
    rows go to ``<out_dir>/landed/<source>``, rejected ones to ``<out_dir>/quarantine/<source>``,
    and a report of missing and undeclared columns and of values that don't fit to
    ``<out_dir>/columns/<source>``. Returns the landed paths.
    """
    paths = {}
    for source, df in exports.items():
        accepted, rejected = split_valid(tag_export(conform(df, declared[source]), source))
        path = f"{out_dir}/landed/{source}"
        accepted.write.parquet(path)
        rejected.write.parquet(f"{out_dir}/quarantine/{source}")
        check_export(df, source, declared[source]).write.parquet(f"{out_dir}/columns/{source}")
        paths[source] = path
    return paths


def export_summary(landed: DataFrame) -> DataFrame:
    return landed.select("source", "row_number", "uuid", "n_answered")


def align_feedback(logs: DataFrame) -> DataFrame:
    """Reviewed logs with the log and review columns in order; columns a file
    lacks are null and values are kept as they are."""
    wanted = LOG_COLUMNS + REVIEW_COLUMNS
    return logs.select(
        [
            (col(c) if c in logs.columns else F.lit(None).cast("long" if c == "log_row" else "string")).alias(c)
            for c in wanted
        ]
    )


def collect_feedback(logs: DataFrame) -> DataFrame:
    """Stack reviewed logs by column name and number them in file order.

    ``logs`` is the reviewed log files as read. ``seq`` runs 1..n by
    (log_file, log_row).
    """
    order = [F.col("log_file"), F.col("log_row")]
    return number_by_range(align_feedback(logs), order, name="seq")


def read_analysis_plan(plan: DataFrame, plan_name: str, headers: list[str]) -> DataFrame:
    """Plan rows with '/' in names turned into '.', flagged when in the data."""
    dep = F.replace(F.col("dependent_variable"), F.lit("/"), F.lit("."))
    present = F.coalesce(dep.isin(list(headers)), F.lit(False)) if headers else F.lit(False)
    return plan.filter(F.col("plan") == plan_name).select(
        F.col("row_no").cast("long").alias("row_no"),
        dep.alias("dependent_variable"),
        "dependent_variable_type",
        "independent_variable",
        F.col("repeat_for_variable").alias("repeat_variable"),
        present.alias("present"),
    )
