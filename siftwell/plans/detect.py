"""Detection run: raw exports to the cleaning log, ready for review.

Steps: consolidate and number rows; remove duplicates (deletion log with ids);
resolve place names (log, worklist); check agency answers; then, without test
interviews, flag empty interviews, outliers and rule breaches. The entries are
written as the internal, external and per-agency logs with per-check counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.columns import col
from siftwell.operators import geo, logs, quality
from siftwell.operators.forms import select_catalog
from siftwell.plans import inputs
from siftwell.session import kept_mark, materialise, release_kept
from siftwell.sources import sinks, tables
from siftwell.sources.tables import ROW


@dataclass
class Detection:
    entries: DataFrame
    kept: DataFrame
    deletions: DataFrame
    worklist: DataFrame
    district_worklist: DataFrame


def detect(
    exports: DataFrame,
    form: DataFrame,
    choices: DataFrame,
    gazetteer: DataFrame,
    followup: DataFrame | None,
    rules: tuple[logs.Rule, ...],
    outlier_method: str = "iqr-log",
) -> Detection:
    """All checks of a detection run over consolidated exports with named rows."""
    latest, deletions = inputs.latest(exports)
    integer_qs = [q for q in quality.integer_questions(form) if q in exports.columns]
    # Rules and empty cells are judged where the rows are read, so that only what the other
    # checks need is joined to the latest rows. They all read that: write it once.
    cells = exports.drop(ROW)
    read = dict.fromkeys([*(c for c in geo.PLACE_COLUMNS if c != "id"), "g_enum_agency_other", "tool", *integer_qs])
    judged = exports.select(
        ROW, *[col(name) for name in read if name in exports.columns],
        quality.null_count(cells).alias("n_nulls"), logs.rule_entries(cells, rules).alias("ruled"),
    )
    kept = materialise(inputs.whole_rows(judged, latest))
    mark = kept_mark()
    resolved = materialise(geo.resolve_places(kept.select(*geo.PLACE_COLUMNS), gazetteer, followup))
    # The resolved rows are written, so the pair tables of the cascade are no longer read.
    release_kept(mark)
    place_entries = geo.place_log(resolved)
    agency = quality.check_choice_domain(kept, quality.choice_codes(choices, "enum_agency"))
    clean = quality.drop_test_rows(kept)
    missing = quality.check_missingness(clean, nulls="n_nulls")
    outliers = quality.outlier_log(clean, integer_qs, outlier_method)
    ruled = logs.log_rows(clean, F.col("ruled"))
    entries = place_entries.unionByName(agency).unionByName(missing).unionByName(outliers).unionByName(ruled)
    worklist = geo.worklist_from(resolved, gazetteer, "sub_district_code")
    return Detection(entries, inputs.whole_rows(exports, latest), deletions, worklist, geo.district_worklist(resolved, gazetteer))


def write_detection(result: Detection, out_dir: str) -> DataFrame:
    """Persist a detection run under ``out_dir`` (a new folder)."""
    entries = materialise(result.entries)
    result.deletions.write.parquet(f"{out_dir}/deletion_log")
    result.worklist.write.parquet(f"{out_dir}/unmatched_worklist")
    result.district_worklist.write.parquet(f"{out_dir}/unmatched_districts")
    sinks.write_logs(entries, f"{out_dir}/logs")
    logs.check_summary(entries).write.parquet(f"{out_dir}/check_summary")
    entries.write.parquet(f"{out_dir}/entries")
    return entries.sparkSession.read.parquet(f"{out_dir}/entries")


def detect_households(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Household detection run; writes its outputs when ``out_dir`` is given."""
    form, choices = inputs.household_forms(spark, folder)
    result = detect(
        inputs.consolidate_households(spark, folder, named_rows=True), form, choices,
        tables.read_gazetteer(spark, folder), None, logs.HOUSEHOLD_RULES,
    )
    return write_detection(result, out_dir) if out_dir else result.entries


def detect_key_informants(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Key informant detection run; writes its outputs when ``out_dir`` is given."""
    form, choices = inputs.key_informant_forms(spark, folder)
    result = detect(
        inputs.consolidate_key_informants(spark, folder, named_rows=True), form, choices,
        tables.read_gazetteer(spark, folder), None, logs.KEY_INFORMANT_RULES,
    )
    return write_detection(result, out_dir) if out_dir else result.entries


def household_catalog(spark: SparkSession, folder: str) -> DataFrame:
    form, choices = inputs.household_forms(spark, folder)
    return select_catalog(form, choices)
