"""One job per operator over a folder of round tables: ``job(spark, folder)``.

Each job reads the tables it needs, runs its operator on them and returns the
result as a DataFrame. Jobs that leave files behind replace their output of the same
run date (see :mod:`siftwell.sources.outputs`).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.columns import col, without_dots
from siftwell.functions.numbers import typed_number
from siftwell.operators import analysis, display, forms, geo, harmonise, logs, quality, rows
from siftwell.plans import analyse as analyse_plan
from siftwell.plans import correct as correct_plan
from siftwell.plans import detect as detect_plan
from siftwell.plans import inputs
from siftwell.plans import publish as publish_plan
from siftwell.session import kept_mark, materialise, output_dir, release_kept
from siftwell.sources import exports as exports_
from siftwell.sources import ingest, outputs, sinks, tables
from siftwell.sources.outputs import Result
from siftwell.sources.tables import ROW

RUN_DATE = "2026-07-01"


def dated(spark: SparkSession, job: str, write: Callable[[str], Result], run_date: str = RUN_DATE) -> Result:
    """Run ``write`` on a new folder, and make that the output of ``job`` for ``run_date``."""
    return outputs.replace_output(spark, output_dir(spark, job), run_date, write)


def saved(spark: SparkSession, job: str, name: str, run_date: str = RUN_DATE) -> DataFrame:
    """The table ``name`` of what ``job`` last wrote for ``run_date``."""
    return spark.read.parquet(f"{outputs.current_output(spark, output_dir(spark, job), run_date)}/{name}")


# Whole runs -----------------------------------------------------------------

def detect_household_issues(spark: SparkSession, folder: str) -> DataFrame:
    return dated(spark, "detect_household_issues", lambda out: detect_plan.detect_households(spark, folder, out))


def detect_key_informant_issues(spark: SparkSession, folder: str) -> DataFrame:
    return dated(spark, "detect_key_informant_issues", lambda out: detect_plan.detect_key_informants(spark, folder, out))


def analyse_households(spark: SparkSession, folder: str) -> DataFrame:
    return dated(spark, "analyse_households", lambda out: analyse_plan.analyse_households(spark, folder, out))


def analyse_key_informants(spark: SparkSession, folder: str) -> DataFrame:
    return dated(spark, "analyse_key_informants", lambda out: analyse_plan.analyse_key_informants(spark, folder, out))


def publish_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return dated(spark, "publish_extracts", lambda out: publish_plan.publish(spark, folder, out))


# Sources and sinks ----------------------------------------------------------

def ingest_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Land every export as text under its declared columns; returns what each row holds."""
    exports = {name: tables.read_export(spark, folder, name) for name in tables.EXPORTS}
    declared = {name: _declared(spark, folder, name) for name in exports}
    paths = dated(spark, "ingest_exports", lambda out: ingest.land_exports(exports, declared, out))
    parts = [ingest.export_summary(spark.read.parquet(p)) for p in paths.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _declared(spark, folder, name):
    return exports_.declared_columns(tables.read_form(spark, folder), tables.read_choices(spark, folder), name)


def check_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Every column that an export has or should have, and how many of its values don't fit."""
    reports = [
        exports_.check_export(tables.read_export(spark, folder, name), name, _declared(spark, folder, name)) for name in tables.EXPORTS
    ]
    return reduce(DataFrame.unionByName, reports)


def read_analysis_plan(spark: SparkSession, folder: str) -> DataFrame:
    headers = inputs.consolidate_households(spark, folder).columns
    return ingest.read_analysis_plan(tables.read_plan(spark, folder), "hh", headers)


def collect_feedback(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.collect_feedback(tables.read_feedback(spark, folder))


def write_logs(spark: SparkSession, folder: str) -> DataFrame:
    entries = detect_plan.detect_households(spark, folder)
    return dated(spark, "write_logs", lambda out: sinks.write_logs(entries, out))


def write_datasets(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.write_datasets(correct_plan.correct_households(spark, folder), output_dir(spark, "write_datasets"), RUN_DATE)


# Harmonisation --------------------------------------------------------------

def rename_questions(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.read_export(spark, folder, "ki_cholera")
    mapping = {"row_index": "index", "export_no": "number", **harmonise.KI_CHOLERA_RENAMES}
    return harmonise.rename_questions(raw, mapping, harmonise.RAW_CHOICE_SEP)


def recode_choices(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.read_export(spark, folder, "hh_common")
    return harmonise.recode_choices(
        raw, "Comm_HH_adapt_lack", harmonise.ADAPT_LACK_RECODES["common"], harmonise.RAW_CHOICE_SEP
    )


def drop_empty_columns(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.read_export(spark, folder, "hh_cholera")
    return harmonise.drop_empty_columns_report(raw).drop("pos")


def column_coverage(spark: SparkSession, folder: str) -> DataFrame:
    sources = {
        v: harmonise.harmonise_variant(tables.read_export(spark, folder, tables.HOUSEHOLD_EXPORTS[v]), harmonise.HOUSEHOLD_VARIANTS[v])
        for v in ("common", "cholera")
    }
    return harmonise.column_coverage(sources)


def merge_forms(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.household_forms(spark, folder)[0].drop("required")


def select_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return detect_plan.household_catalog(spark, folder)


def allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    return forms.allowed_values(detect_plan.household_catalog(spark, folder))


# Rows and duplicates --------------------------------------------------------

def consolidate_households(spark: SparkSession, folder: str) -> DataFrame:
    """Both household exports under one set of names and codes."""
    return without_dots(inputs.consolidate_households(spark, folder))


def consolidate_key_informants(spark: SparkSession, folder: str) -> DataFrame:
    """Both key informant exports under one set of names."""
    return without_dots(inputs.consolidate_key_informants(spark, folder))


def assign_row_id(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.households(spark, folder, ["uuid", "tool", "index"])


def flag_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    flagged = materialise(rows.flag_duplicates(inputs.households(spark, folder, ["uuid"])))
    counts = flagged.agg(F.count_if("duplicate").alias("n_flagged"), F.count("*").alias("n_rows"))
    dated(spark, "flag_duplicates", lambda out: counts.write.parquet(f"{out}/summary"))
    return flagged.select("id", "uuid", "n", "duplicate")


def keep_latest(spark: SparkSession, folder: str) -> DataFrame:
    return rows.latest_per_key(inputs.households(spark, folder, ["uuid", "end"])).select("id", "uuid", "end")


def deduplicate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the latest row of each interview; returns the log of the others, for the correction run."""
    exports = inputs.consolidate_households(spark, folder, named_rows=True)
    latest, deletions = inputs.latest(exports)

    def write(out: str) -> DataFrame:
        inputs.whole_rows(exports, latest).write.parquet(f"{out}/kept")
        deletions.write.parquet(f"{out}/deletion_log")
        return spark.read.parquet(f"{out}/deletion_log")

    return dated(spark, "deduplicate_submissions", write)


def first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    gaz = tables.read_gazetteer(spark, folder)
    cols = ["admin2Pcode", "admin3Pcode", "admin2Name_ar", "admin2Name_en", "admin1Name_ar", "admin1Name_en"]
    return rows.first_per_key(gaz, "admin2Pcode", "admin3Pcode", cols)


# Places ---------------------------------------------------------------------

def _places_and_gazetteer(spark, folder, *columns):
    return inputs.households(spark, folder, ["uuid", *columns]), tables.read_gazetteer(spark, folder)


def flag_invalid_codes(spark: SparkSession, folder: str) -> DataFrame:
    h, gaz = _places_and_gazetteer(spark, folder, "g_district", "g_sub_district")
    return geo.flag_invalid_codes(h, gaz)


def resolve_by_name(spark: SparkSession, folder: str) -> DataFrame:
    h, gaz = _places_and_gazetteer(spark, folder, "g_governorate", "g_sub_district")
    out = geo.resolve_by_name(h, gaz)
    return out.select("id", "uuid", "g_sub_district", "code", "matched_by")


def resolve_from_child(spark: SparkSession, folder: str) -> DataFrame:
    h = inputs.households(spark, folder, ["uuid", "g_governorate", "g_sub_district"])
    return geo.resolve_from_child(h)


def resolve_by_substring(spark: SparkSession, folder: str) -> DataFrame:
    h, gaz = _places_and_gazetteer(spark, folder, "g_governorate", "g_sub_district")
    out = geo.resolve_by_substring(h, gaz)
    return out.select("id", "uuid", "g_sub_district", "code", "matched_name")


def unmatched_worklist(spark: SparkSession, folder: str) -> DataFrame:
    h, gaz = _places_and_gazetteer(spark, folder, "g_governorate", "g_sub_district")
    return geo.unmatched_worklist(h, gaz)


def unmatched_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Interviews whose district must be matched by hand, with candidate codes."""
    h, gaz = _places_and_gazetteer(spark, folder, "g_governorate", "g_district", "g_sub_district")
    return geo.district_worklist(geo.resolve_places(h, gaz, tables.read_followup(spark, folder)), gaz)


def merge_manual_matches(spark: SparkSession, folder: str) -> DataFrame:
    h, gaz = _places_and_gazetteer(spark, folder, "g_governorate", "g_sub_district")
    out = geo.merge_manual_matches(h, gaz, tables.read_followup(spark, folder))
    return out.select("id", "uuid", "code", "source")


def log_hierarchy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    h, gaz = _places_and_gazetteer(spark, folder, *(c for c in geo.PLACE_COLUMNS if c not in ("id", "uuid")))
    matches = geo.merge_manual_matches(h, gaz, tables.read_followup(spark, folder))
    return geo.log_hierarchy_conflicts(h, matches)


def resolve_places(spark: SparkSession, folder: str) -> DataFrame:
    exports = inputs.consolidate_households(spark, folder, named_rows=True)
    h = inputs.number(exports, [*(c for c in geo.PLACE_COLUMNS if c != "id"), ROW])
    gaz = tables.read_gazetteer(spark, folder)
    mark = kept_mark()
    resolved = materialise(geo.resolve_places(h.select(*geo.PLACE_COLUMNS), gaz, tables.read_followup(spark, folder)))
    release_kept(mark)

    def write(out: str) -> DataFrame:
        resolved.select(
            "id", "uuid", "sub_district_code", "sub_district_step", "district_code", "district_step"
        ).write.parquet(f"{out}/resolution")
        codes = h.select("id", ROW).join(resolved.select("id", "sub_district_code", "district_code"), "id", "left")
        geo.patch_places(inputs.whole_rows(exports, codes)).write.parquet(f"{out}/patched")
        geo.place_log(resolved).write.parquet(f"{out}/log")
        geo.worklist_from(resolved, gaz, "sub_district_code").write.parquet(f"{out}/worklist")
        geo.district_worklist(resolved, gaz).write.parquet(f"{out}/district_worklist")
        return spark.read.parquet(f"{out}/resolution")

    return dated(spark, "resolve_places", write)


def derive_admin_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    h = inputs.households(spark, folder, ["uuid", "g_governorate", "g_district", "g_sub_district"])
    return geo.derive_admin_hierarchy(h)


def rollup_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    return geo.rollup_gazetteer(tables.read_gazetteer(spark, folder))


def enrich_admin_names(spark: SparkSession, folder: str) -> DataFrame:
    h, gaz = _places_and_gazetteer(spark, folder, "g_governorate", "g_district")
    return geo.enrich_admin_names(h, gaz)


# Checks and the log ---------------------------------------------------------

def check_rules(spark: SparkSession, folder: str) -> DataFrame:
    h = logs.check_rules(inputs.consolidate_households(spark, folder), logs.HOUSEHOLD_RULES)
    k = logs.check_rules(inputs.consolidate_key_informants(spark, folder), logs.KEY_INFORMANT_RULES)
    return h.unionByName(k)


def check_skip_logic(spark: SparkSession, folder: str) -> DataFrame:
    """Household answers that break the questionnaire's own conditions."""
    form, _ = inputs.household_forms(spark, folder)
    h = inputs.consolidate_households(spark, folder)
    return logs.check_rules(h, logs.skip_logic_rules(form, h.columns))


def flags_to_log(spark: SparkSession, folder: str) -> DataFrame:
    h = inputs.consolidate_households(spark, folder)
    rule = logs.HOUSEHOLD_RULES[1]
    return logs.flags_to_log(h, rule.test(h), rule.check_id, rule.variables, rule.issue)


def check_choice_domain(spark: SparkSession, folder: str) -> DataFrame:
    _, choices = inputs.household_forms(spark, folder)
    codes = quality.choice_codes(choices, "enum_agency")
    entries = quality.check_choice_domain(inputs.consolidate_households(spark, folder), codes)
    dated(spark, "check_choice_domain", lambda out: entries.write.parquet(f"{out}/external"))
    return saved(spark, "check_choice_domain", "external")


def check_missingness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_missingness(inputs.consolidate_households(spark, folder))


def _integer_questions(spark, folder, h):
    form, _ = inputs.household_forms(spark, folder)
    return [q for q in quality.integer_questions(form) if q in h.columns]


def _outliers(spark, folder, method):
    h = inputs.consolidate_households(spark, folder)
    return quality.detect_outliers(h, _integer_questions(spark, folder, h), method)


def outliers_sd_linear(spark: SparkSession, folder: str) -> DataFrame:
    return _outliers(spark, folder, "sd-linear")


def outliers_iqr_linear(spark: SparkSession, folder: str) -> DataFrame:
    return _outliers(spark, folder, "iqr-linear")


def outliers_sd_log(spark: SparkSession, folder: str) -> DataFrame:
    return _outliers(spark, folder, "sd-log")


def outliers_iqr_log(spark: SparkSession, folder: str) -> DataFrame:
    return _outliers(spark, folder, "iqr-log")


def outliers_iqr_log_approx(spark: SparkSession, folder: str) -> DataFrame:
    return _outliers(spark, folder, "iqr-log-approx")


def outlier_log(spark: SparkSession, folder: str) -> DataFrame:
    clean = quality.drop_test_rows(inputs.latest_households(spark, folder))
    return quality.outlier_log(clean, _integer_questions(spark, folder, clean), "iqr-log")


def delete_rows(spark: SparkSession, folder: str, ids: DataFrame) -> DataFrame:
    kept, deletions = rows.delete_rows(inputs.households(spark, folder, [source for _, source in rows.DELETION_LOG]), ids)
    dated(spark, "delete_rows", lambda out: deletions.write.parquet(f"{out}/deletion_log"))
    return kept.select("id", "uuid")


def _entries(spark, folder):
    return detect_plan.detect_households(spark, folder)


def route_log(spark: SparkSession, folder: str) -> DataFrame:
    routed = materialise(logs.route_log(_entries(spark, folder)))

    def write(out: str) -> None:
        for route in ("internal", "external"):
            routed.filter(F.col("route") == route).drop("route").write.parquet(f"{out}/{route}")

    dated(spark, "route_log", write)
    return routed


def sort_log(spark: SparkSession, folder: str) -> DataFrame:
    # Sorting reads its input twice, first to find the ranges: don't run the checks twice.
    return logs.sort_log(materialise(_entries(spark, folder)))


def label_log(spark: SparkSession, folder: str) -> DataFrame:
    form, _ = inputs.household_forms(spark, folder)
    return logs.label_log(_entries(spark, folder), form)


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    form, choices = inputs.household_forms(spark, folder)
    labelled = logs.label_log(_entries(spark, folder), form)
    return logs.review_queue(labelled, forms.select_catalog(form, choices))


def check_summary(spark: SparkSession, folder: str) -> DataFrame:
    return logs.check_summary(_entries(spark, folder))


def merge_logs(spark: SparkSession, folder: str) -> DataFrame:
    return logs.merge_logs(ingest.align_feedback(tables.read_feedback(spark, folder)))


# Form tables ----------------------------------------------------------------

def translate_choices(spark: SparkSession, folder: str) -> DataFrame:
    _, choices = inputs.household_forms(spark, folder)
    h = inputs.households(spark, folder, ["water_source"])
    return forms.translate_choices(h, choices, "water_source", "water_source")


def _others(spark, folder):
    form, choices = inputs.household_forms(spark, folder)
    return form, forms.other_questions(form, forms.select_catalog(form, choices))


def other_responses(spark: SparkSession, folder: str) -> DataFrame:
    _, others = _others(spark, folder)
    pairs = [(r.question, r.parent, list(r.parent_codes)) for r in others.collect()]
    return forms.other_responses(inputs.households(spark, folder), pairs)


def other_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    form, others = _others(spark, folder)
    return forms.other_dependencies(form, others)


def relabel_headers(spark: SparkSession, folder: str) -> DataFrame:
    data, form, catalog = publish_plan.expanded_households(spark, folder)
    return forms.relabel_headers(data, form, catalog, "english")


# Estimates and report -------------------------------------------------------

def estimate_shares(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.estimate_shares(inputs.consolidate_households(spark, folder), "access_issues", "g_district")


def estimate_means(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.estimate_means(inputs.consolidate_households(spark, folder), "hh_number", "g_district")


def _plan_results(spark, folder, keep_counts=False):
    h = inputs.consolidate_households(spark, folder)
    plan = ingest.read_analysis_plan(tables.read_plan(spark, folder), "hh", h.columns)
    return analysis.run_analysis_plan(h, analysis.plan_analyses(plan), keep_counts)


def run_analysis_plan(spark: SparkSession, folder: str) -> DataFrame:
    return _plan_results(spark, folder)


def attach_p_values(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.attach_p_values(_plan_results(spark, folder))


def format_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return display.format_estimates(_plan_results(spark, folder))


def pivot_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Districts by indicator: a column per planned mean and per choice that a planned question offers."""
    h = inputs.consolidate_households(spark, folder)
    plan = ingest.read_analysis_plan(tables.read_plan(spark, folder), "hh", h.columns)
    results = analysis.report_results(h, analysis.plan_analyses(plan), inputs.household_choices(spark, folder))
    return analysis.pivot_indicators(analysis.scale_shares(materialise(results)))


def district_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.district_profile(inputs.consolidate_households(spark, folder))


def spread_agencies(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.spread_agencies(analysis.district_profile(inputs.consolidate_households(spark, folder)))


def district_report(spark: SparkSession, folder: str) -> DataFrame:
    h = inputs.consolidate_households(spark, folder)
    gazetteer, offered = tables.read_gazetteer(spark, folder), inputs.household_choices(spark, folder)
    report, _ = analyse_plan.analyse(h, tables.read_plan(spark, folder), "hh", gazetteer, offered)
    return report


def summarise_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Per district, the share of households that chose each answer of the multiple-choice questions."""
    cleaned = correct_plan.correct_households(spark, folder)
    offered = inputs.household_choices(spark, folder).filter("kind = 'select_multiple'")
    return analysis.summarise_choices(cleaned, offered)


def track_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Every answer's share per governorate and month, beside that of the month before."""
    cleaned = correct_plan.correct_households(spark, folder)
    offered = inputs.household_choices(spark, folder).filter("kind = 'select_multiple' or not startswith(question, 'g_')")
    return analysis.track_indicators(display.add_survey_period(cleaned), offered)


def modes(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.modes(inputs.consolidate_households(spark, folder), "water_source", "g_district")


def add_survey_period(spark: SparkSession, folder: str) -> DataFrame:
    h = inputs.households(spark, folder, ["date_survey"])
    return display.add_survey_period(h)


def scale_percent(spark: SparkSession, folder: str) -> DataFrame:
    return display.scale_percent(estimate_shares(spark, folder))


def localise_digits(spark: SparkSession, folder: str) -> DataFrame:
    means = estimate_means(spark, folder).select("independent_var_value", "numbers", "se", "min", "max")
    return display.localise_estimates(means)


def normalise_digits(spark: SparkSession, folder: str) -> DataFrame:
    h = inputs.households(spark, folder, ["hh_number"])
    return display.normalise_digit_column(h, "hh_number")


# Correction and expansion ----------------------------------------------------

def apply_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Household rows with the reviewed logs replayed, the last entry per cell winning."""
    exports = inputs.consolidate_households(spark, folder, named_rows=True)
    return without_dots(correct_plan.corrected_rows(exports, inputs.number(exports, ["uuid", ROW]), merge_logs(spark, folder)))


def apply_late_feedback(spark: SparkSession, folder: str, late: str = "/sama_relief/") -> DataFrame:
    """Bring the cleaned households up to date with reviewed logs that came late: what changed.

    ``late`` is a part of the late files' paths. The updated table is written by tool.
    """
    exports, feedback = inputs.consolidate_households(spark, folder, named_rows=True), tables.read_feedback(spark, folder)
    return dated(
        spark, "apply_late_feedback",
        lambda out: correct_plan.apply_late_feedback(exports, feedback, F.col("log_file").contains(late), out),
    )


def audit_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """What each reviewed log entry did to the household and key informant rows."""
    tables_ = [inputs.consolidate_households(spark, folder), inputs.consolidate_key_informants(spark, folder)]
    return logs.audit_corrections(materialise(merge_logs(spark, folder)), tables_)


def cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Household counts and choice indicators as numbers, whatever their digit script."""
    h = inputs.consolidate_households(spark, folder)
    counts = (*publish_plan.HOUSEHOLD_COUNTS, "hh_share_facility", "days_since_case")
    names = [*counts, *(c for c in h.columns if forms.CHOICE_SEP in c)]
    numbered = inputs.households(spark, folder, ["uuid", *names])
    return without_dots(numbered.select("id", "uuid", *[typed_number(col(c)).alias(c) for c in names]))


def correct_key_informants(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned key informant rows, written by run date and tool with the deletion log."""
    return without_dots(
        dated(spark, "correct_key_informants", lambda out: correct_plan.correct_key_informants(spark, folder, out))
    )


def publish_dashboard_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned household rows under their original names, for dashboards and layout tools."""
    return without_dots(
        dated(spark, "publish_dashboard_feeds", lambda out: publish_plan.publish_household_feeds(spark, folder, out))
    )


def publish_key_informant_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned key informant rows as extracts and dashboard feeds."""
    return without_dots(
        dated(spark, "publish_key_informant_extracts", lambda out: publish_plan.publish_key_informants(spark, folder, out))
    )


def correct_submissions(spark: SparkSession, folder: str, deletions: DataFrame | None = None) -> DataFrame:
    """Cleaned household rows: latest per uuid, reviewed logs replayed, test
    interviews and rows without usable place codes dropped, hierarchy derived.

    With ``deletions``, such as ``saved(spark, "deduplicate_submissions", "deletion_log")``,
    the rows that an earlier run removed go, instead of being looked for again."""
    return correct_plan.correct_households(spark, folder, deletions)


def expand_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Household rows with a 0/1 column per declared choice of each select question."""
    form, choices = inputs.household_forms(spark, folder)
    catalog = forms.catalog_rows(forms.select_catalog(form, choices))
    return forms.expand_choices(inputs.households(spark, folder), catalog, refresh=True)


def drop_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Household rows that are not test interviews (id, uuid and the name columns)."""
    h = inputs.households(spark, folder, ["uuid", "g_enum_name", "g_enum_last_name"])
    return quality.drop_test_rows(h)
