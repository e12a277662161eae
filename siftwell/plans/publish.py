"""Publication runs: cleaned interviews as anonymised extracts and dashboard feeds.

Every select question gets 0/1 indicator columns that follow its answer, place names
and the survey month are added, and identifying columns are removed before anything is
written. Internal extracts keep every indicator; the others drop those of single-choice
questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.columns import col
from siftwell.functions.dates import month_start, survey_date
from siftwell.functions.numbers import typed_number
from siftwell.operators import forms, geo, quality
from siftwell.plans import inputs
from siftwell.plans.correct import correct
from siftwell.session import materialise
from siftwell.sources import tables

# Household counts that dashboards read as numbers.
HOUSEHOLD_COUNTS = ("hh_number", "hh_member_infant", "hh_member_child", "hh_member_adult", "hh_member_elderly")


def expand(cleaned: DataFrame, catalog: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Cleaned rows with indicators as numbers, place names and ``date.month``."""
    catalog_rows = forms.catalog_rows(catalog)
    expanded = forms.expand_choices(cleaned, catalog_rows, refresh=True)
    numeric = expanded.select(
        *[(col(c).cast("double") if forms.CHOICE_SEP in c else col(c)).alias(c) for c in expanded.columns],
        month_start(survey_date(F.col("date_survey"))).alias("date.month"),
    )
    return geo.add_place_names(numeric, gazetteer)


def single_choice_questions(catalog: DataFrame) -> list[str]:
    return [r.name for r in catalog.filter(F.col("kind") == "select_one").select("name").collect()]


def expanded_households(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(expanded rows with usable place codes, merged form, catalogue)."""
    form, choices = inputs.household_forms(spark, folder)
    catalog = forms.select_catalog(form, choices)
    kept = inputs.latest_households(spark, folder)
    clean = geo.derive_admin_hierarchy(geo.filter_valid_geo(quality.drop_test_rows(kept)))
    return expand(clean, catalog, tables.read_gazetteer(spark, folder)), form, catalog


def write_labelled(df: DataFrame, form: DataFrame, catalog: DataFrame, lang: str, path: str) -> DataFrame:
    """Write ``df`` with headers in ``lang``, by tool; returns tool and n_rows as written."""
    labelled = forms.relabel_headers(df, form, catalog, lang)
    tool = labelled.columns[df.columns.index("tool")]
    labelled.write.partitionBy(tool).parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.groupBy(col(tool).cast("string").alias("tool")).agg(F.count(F.lit(1)).alias("n_rows"))


def publish(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the extracts; returns extract, language, tool, n_rows, n_columns."""
    data, form, catalog = expanded_households(spark, folder)
    # Four extracts read the same expanded rows: write them once.
    anon = materialise(forms.anonymise(data))
    extracts = {
        "internal": anon,
        "external": forms.drop_single_choice_indicators(anon, single_choice_questions(catalog)),
    }
    out = None
    for extract, df in extracts.items():
        for lang in ("english", "arabic"):
            counts = write_labelled(df, form, catalog, lang, f"{out_dir}/{extract}_{lang}")
            part = counts.select(
                F.lit(extract).alias("extract"), F.lit(lang).alias("language"), "tool", "n_rows",
                F.lit(len(df.columns)).alias("n_columns"),
            )
            out = part if out is None else out.unionByName(part)
    return out


def publish_feeds(cleaned: DataFrame, catalog: DataFrame, gazetteer: DataFrame, out_dir: str) -> DataFrame:
    """Write cleaned rows under their original names: for layout tools with every
    indicator, whole, and as one feed per tool. Returns the whole extract."""
    layout = forms.anonymise(expand(cleaned, catalog, gazetteer))
    layout.write.parquet(f"{out_dir}/layout")
    layout = cleaned.sparkSession.read.parquet(f"{out_dir}/layout")
    extract = forms.drop_single_choice_indicators(layout, single_choice_questions(catalog))
    extract.write.parquet(f"{out_dir}/extract")
    extract.write.partitionBy("tool").parquet(f"{out_dir}/feeds")
    return cleaned.sparkSession.read.parquet(f"{out_dir}/extract")


def publish_household_feeds(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Corrected household rows as an extract, a layout extract and dashboard feeds."""
    form, choices = inputs.household_forms(spark, folder)
    cleaned = correct(inputs.consolidate_households(spark, folder, named_rows=True), tables.read_feedback(spark, folder))
    counted = cleaned.select(
        *[(typed_number(col(c)) if c in HOUSEHOLD_COUNTS else col(c)).alias(c) for c in cleaned.columns]
    )
    return publish_feeds(counted, forms.select_catalog(form, choices), tables.read_gazetteer(spark, folder), out_dir)


def publish_key_informants(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Corrected key informant rows as feeds and with English and Arabic headers."""
    form, choices = inputs.key_informant_forms(spark, folder)
    catalog = forms.select_catalog(form, choices)
    cleaned = correct(inputs.consolidate_key_informants(spark, folder, named_rows=True), tables.read_feedback(spark, folder))
    extract = publish_feeds(cleaned, catalog, tables.read_gazetteer(spark, folder), out_dir)
    for lang in ("english", "arabic"):
        write_labelled(extract, form, catalog, lang, f"{out_dir}/extract_{lang}")
    return extract
