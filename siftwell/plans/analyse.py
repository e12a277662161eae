"""Analysis run: cleaned rows and the plan give the district indicator report.

Every plan row present in the data is estimated in one pass per kind (shares,
means), shares are scaled to percent, the results are pivoted to one row per
district and joined with district names and the district profile. The Arabic
edition renders every figure in Arabic-Indic digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftwell.functions.columns import col
from siftwell.functions.numbers import ascii_digits
from siftwell.operators import analysis, display, geo
from siftwell.plans import inputs
from siftwell.plans.correct import correct, correct_households
from siftwell.session import materialise
from siftwell.sources import ingest, tables


def analyse(
    cleaned: DataFrame, plan: DataFrame, plan_name: str, gazetteer: DataFrame, offered: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(report in figures, report in Arabic-Indic digits).

    The report has a column per planned mean and per choice that a planned question offers.

    The cleaned rows and the long results are written to the shared folder
    once: the pivot, the profile and both editions read them from there.
    """
    rows_ = ingest.read_analysis_plan(plan, plan_name, cleaned.columns)
    # Counts can be typed in any digit script.
    counts = {r.dependent_variable for r in rows_.filter("dependent_variable_type = 'numerical'").collect()}
    cleaned = materialise(
        cleaned.select([(ascii_digits(col(c)) if c in counts else col(c)).alias(c) for c in cleaned.columns])
    )
    results = materialise(analysis.report_results(cleaned, analysis.plan_analyses(rows_), offered))
    wide = analysis.pivot_indicators(analysis.scale_shares(results))
    profile = analysis.spread_agencies(materialise(analysis.district_profile(cleaned)))
    report = materialise(analysis.district_report(wide, geo.district_names(gazetteer), profile))
    return report, display.localise_numeric_columns(report)


def cleaned_key_informants(spark: SparkSession, folder: str) -> DataFrame:
    """Key informant rows ready for analysis, reviewed logs replayed."""
    return correct(inputs.consolidate_key_informants(spark, folder, named_rows=True), tables.read_feedback(spark, folder))


def write_reports(report: DataFrame, arabic: DataFrame, out_dir: str) -> None:
    report.write.parquet(f"{out_dir}/district_report")
    arabic.write.parquet(f"{out_dir}/district_report_ar")


def analyse_households(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    report, arabic = analyse(
        correct_households(spark, folder), tables.read_plan(spark, folder), "hh",
        tables.read_gazetteer(spark, folder), inputs.household_choices(spark, folder),
    )
    if out_dir:
        write_reports(report, arabic, out_dir)
        return spark.read.parquet(f"{out_dir}/district_report")
    return report


def analyse_key_informants(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    report, arabic = analyse(
        cleaned_key_informants(spark, folder), tables.read_plan(spark, folder), "ki",
        tables.read_gazetteer(spark, folder), inputs.key_informant_choices(spark, folder),
    )
    if out_dir:
        write_reports(report, arabic, out_dir)
        return spark.read.parquet(f"{out_dir}/district_report")
    return report
