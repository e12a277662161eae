"""Laws of whole runs and writers on the smallest round."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from siftwell.functions.numbers import localise_digits, normalise_digits
from siftwell.plans import inputs, jobs
from siftwell.session import shared_dir
from siftwell.sources import outputs


def test_write_logs_laws(spark, small, scratch):
    spark.conf.set("spark.siftwell.output.dir", scratch)
    written = {(r.log, r.agency): r.n_entries for r in jobs.write_logs(spark, small).collect()}
    entries = jobs.detect_household_issues(spark, small).count()
    internal, external = written[("internal", None)], written[("external", None)]
    assert internal + external == entries
    assert sum(n for (log, _), n in written.items() if log == "agency") == external


def test_a_failed_rerun_leaves_the_earlier_output(spark, scratch):
    outputs.replace_output(spark, scratch, "2026-07-01", lambda out: spark.range(3).write.parquet(out))

    def fail(out):
        spark.range(5).write.parquet(out)
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        outputs.replace_output(spark, scratch, "2026-07-01", fail)
    assert spark.read.parquet(outputs.current_output(spark, scratch, "2026-07-01")).count() == 3
    with pytest.raises(FileNotFoundError):
        outputs.current_output(spark, scratch, "2026-07-02")


WRITERS = {
    jobs.detect_household_issues: "entries", jobs.deduplicate_submissions: "deletion_log", jobs.resolve_places: "resolution",
    jobs.publish_extracts: "internal_english", jobs.analyse_key_informants: "district_report", jobs.write_logs: "external",
    jobs.correct_key_informants: "cleaned", jobs.publish_key_informant_extracts: "extract",
}


@pytest.mark.parametrize("job", WRITERS, ids=lambda job: job.__name__)
def test_a_rerun_leaves_one_readable_output(spark, small, scratch, job):
    spark.conf.set("spark.siftwell.output.dir", scratch)
    job(spark, small)
    first = jobs.saved(spark, job.__name__, WRITERS[job])
    job(spark, small)
    second = jobs.saved(spark, job.__name__, WRITERS[job])
    assert second.count() == first.count() > 0
    assert outputs.manifest(spark, f"{scratch}/{job.__name__}").count() == 2
    assert set(first.inputFiles()).isdisjoint(second.inputFiles())


def test_correction_reads_the_saved_deletion_log(spark, small, scratch):
    spark.conf.set("spark.siftwell.output.dir", scratch)
    jobs.deduplicate_submissions(spark, small)
    log = jobs.saved(spark, "deduplicate_submissions", "deletion_log")
    cleaned = jobs.correct_submissions(spark, small, log)
    expected = jobs.correct_submissions(spark, small)
    assert cleaned.exceptAll(expected).count() == 0 and cleaned.count() == expected.count() > 0
    with pytest.raises(ValueError):
        jobs.correct_submissions(spark, small, log.withColumn("id", F.col("id") + 1))
    with pytest.raises(ValueError):
        jobs.correct_submissions(spark, small, log.limit(1))


def test_deduplication_keeps_one_row_per_uuid(spark, small):
    ids = jobs.assign_row_id(spark, small)
    removed = jobs.deduplicate_submissions(spark, small)
    kept = jobs.keep_latest(spark, small)
    assert kept.count() + removed.count() == ids.count()
    assert kept.count() == ids.select("uuid").distinct().count()
    assert removed.join(kept, "uuid", "left_anti").count() == 0


def test_resolution_keeps_rows_and_codes_are_gazetteer_codes(spark, small):
    resolved = jobs.resolve_places(spark, small)
    assert resolved.count() == jobs.assign_row_id(spark, small).count()
    gaz = spark.read.parquet(f"{small}/admin_areas.parquet")
    bad_sub = resolved.filter(F.col("sub_district_code").isNotNull()).join(
        gaz, resolved.sub_district_code == gaz.admin3Pcode, "left_anti")
    bad_dis = resolved.filter(F.col("district_code").isNotNull()).join(
        gaz.select("admin2Pcode").distinct(), resolved.district_code == F.col("admin2Pcode"), "left_anti")
    assert bad_sub.count() == 0 and bad_dis.count() == 0


def test_shares_sum_to_one_per_district(spark, small):
    sums = jobs.estimate_shares(spark, small).groupBy("independent_var_value").agg(F.sum("numbers").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums.collect())


def test_p_values_are_probabilities_shared_by_an_analysis(spark, small):
    out = jobs.attach_p_values(spark, small)
    per = out.groupBy("plan_row", "repeat_var_value").agg(
        F.countDistinct("p_value").alias("k"), F.min("p_value").alias("lo"), F.max("p_value").alias("hi"))
    for r in per.collect():
        assert r.k <= 1
        assert r.lo is None or 0.0 <= r.lo <= r.hi <= 1.0


def test_report_has_one_row_per_district(spark, small, scratch):
    spark.conf.set("spark.siftwell.output.dir", scratch)
    report = jobs.analyse_households(spark, small)
    assert report.count() == report.select("district").distinct().count()
    assert report.columns[0] == "district"


def test_localised_numbers_normalise_back(spark, small):
    means = jobs.estimate_means(spark, small).select("numbers")
    back = means.select(
        F.bround("numbers", 4).alias("x"),
        normalise_digits(localise_digits(F.col("numbers"))).cast("double").alias("y"),
    )
    assert back.filter(~F.col("x").eqNullSafe(F.col("y"))).count() == 0


def test_pivot_fills_gaps_with_zero(spark, small):
    wide = jobs.pivot_indicators(spark, small)
    assert wide.count() == wide.select("district").distinct().count()
    numeric = [c for c, t in wide.dtypes if t == "double"]
    assert numeric
    assert wide.filter(F.greatest(*[F.col(f"`{c}`").isNull() for c in numeric])).count() == 0


def test_spread_agencies_width(spark, small):
    widest = jobs.district_profile(spark, small).agg(F.max("n_agencies")).first()[0]
    spread = jobs.spread_agencies(spark, small)
    assert [c for c in spread.columns if c.startswith("g_enum_agency_")] == [
        f"g_enum_agency_{i}" for i in range(1, widest + 1)]


def test_row_ids_do_not_depend_on_file_splits(spark, small, scratch):
    """The ids stay with their interviews when executors, and so splits, change in between."""
    for name in ("hh_common", "hh_cholera"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(9).write.parquet(f"{scratch}/{name}.parquet")
    setting = "spark.sql.leafNodeDefaultParallelism"
    try:
        spark.conf.set(setting, "2")
        numbered = inputs.households(spark, scratch).select("id", "uuid", "end")
        first = sorted(numbered.collect(), key=lambda r: r.id)
        spark.conf.set(setting, "64")
        again = sorted(numbered.collect(), key=lambda r: r.id)
    finally:
        spark.conf.unset(setting)
    assert [r.id for r in first] == list(range(1, inputs.consolidate_households(spark, small).count() + 1))
    assert first == again


def test_rows_without_a_number_come_last(spark):
    from siftwell.operators.rows import assign_row_id

    rows = [("common", "x5", "a"), ("common", "10", "b"), ("common", "9", "d"), ("common", "9", "c"), ("cholera", None, "e"),
            ("cholera", "007", "f"), ("common", "1" * 40, "g"), ("common", "", "h"), ("cholera", "5", "i")]
    numbered = assign_row_id(spark.createDataFrame(rows, "tool string, index string, uuid string")).orderBy("id").collect()
    assert "".join(r.uuid for r in numbered) == "ifecdbgah"


def test_feeds_hold_the_corrected_rows_without_names(spark, small, scratch):
    from siftwell.functions.columns import col
    from siftwell.plans import publish

    extract = publish.publish_household_feeds(spark, small, scratch)
    assert extract.count() == jobs.correct_submissions(spark, small).count()
    assert not [c for c in extract.columns if c.startswith("g_enum")]
    wrong = col("adapt_lack.none") != F.array_contains(F.split("adapt_lack", r"\s+"), "none").cast("double")
    assert extract.filter(wrong).count() == 0
    feeds = spark.read.parquet(f"{scratch}/feeds")
    assert feeds.groupBy("tool").count().count() == 2 and feeds.count() == extract.count()


def test_runs_keep_no_copies_of_whole_rows_to_number_or_choose_them(spark, small):
    def tables():
        return set(Path(f"{shared_dir(spark)}/siftwell-tables".removeprefix("file:")).glob("*"))

    for job in (jobs.correct_submissions, jobs.apply_corrections, jobs.expand_choices, jobs.label_log):
        earlier = tables()
        assert job(spark, small).count() > 0
        written = tables() - earlier
        assert written
        # Whole rows have over a hundred columns.
        assert max(len(spark.read.parquet(str(path)).columns) for path in written) < 30
