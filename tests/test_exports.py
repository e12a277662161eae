"""Declared columns, rules kept as data and the form's own conditions."""

from __future__ import annotations

import re

import pytest

from siftwell.functions.columns import col
from siftwell.operators import geo
from siftwell.plans import inputs, jobs
from siftwell.sources import exports, tables

FORM = [
    ("f", 1, "start", "start"), ("f", 2, "begin_group", "grp"), ("f", 3, "integer", "n"), ("f", 4, "select_one yn", "one"),
    ("f", 5, "select_multiple ab", "many"), ("f", 6, "date", "day"), ("f", 7, "text", "words"), ("f", 8, "note", "hint"), ("g", 1, "text", "other"),
]
CHOICES = [("f", 1, "yn", "yes"), ("f", 2, "yn", "no"), ("f", 3, "ab", "a"), ("f", 4, "ab", "b"), ("f", 5, "ab", "a"), ("g", 1, "ab", "c")]


def test_a_changed_export_is_reported(spark):
    declared = exports.declared_columns(
        spark.createDataFrame(FORM, "form string, row_no long, type string, name string"),
        spark.createDataFrame(CHOICES, "form string, row_no long, list_name string, name string"), "f",
    )
    assert list(declared) == ["uuid", "row_index", "export_no", "submission_time", "start", "n", "one", "many", "many__a", "many__b", "day", "words"]
    rows = [
        ("1", "4.0", "yes", "a  b ", "1", "2026-02-28 00:00", "x"), ("2", "4.5", "Yes", "a c", "2", "2026-02-30", "x"),
        ("3", "٣", "NA", " ", None, "46085", "NA"), ("4", "NA", "", "b", "", None, ""), ("5", "many", "no", "b a", "0", "2026-01-01", "x"),
    ]
    export = spark.createDataFrame(rows, "uuid string, n string, one string, many string, many__a string, day string, renamed string")
    found = {r.column: tuple(r)[2:] for r in exports.check_export(export, "f", declared).collect()}
    assert found["n"] == (True, True, 4, 2)
    assert found["one"] == (True, True, 3, 1)
    assert found["many"] == (True, True, 4, 1)
    assert found["many__a"] == (True, True, 3, 1)
    assert found["day"] == (True, True, 4, 2)
    assert found["words"] == found["many__b"] == (True, False, None, None)
    assert found["renamed"] == (False, True, 3, None)
    landed = exports.conform(export, declared)
    assert landed.columns == [*declared, "renamed"] and landed.filter("words is null").count() == 5
    assert {r.n_values for r in exports.check_export(export.limit(0), "f", declared).collect()} == {0, None}


def test_exports_of_a_round_have_their_columns(spark, small, scratch):
    spark.conf.set("spark.siftwell.output.dir", scratch)
    report = jobs.check_exports(spark, small)
    present = {(r.source, r.column) for r in report.filter("present").collect()}
    assert present == {(name, c) for name in ("hh_common", "hh_cholera", "ki_common", "ki_cholera") for c in spark.read.parquet(f"{small}/{name}.parquet").columns}
    jobs.ingest_exports(spark, small)
    saved = jobs.saved(spark, "ingest_exports", "columns/hh_common")
    assert saved.exceptAll(report.filter("source = 'hh_common'")).count() == 0


def rule_table(spark, *rows):
    return spark.createDataFrame(rows, "check_id string, predicate string, issue string, variables array<string>")


def test_skip_logic_of_a_round(spark, small):
    """Counted again from the questionnaire's two conditions on one question."""
    found = jobs.check_skip_logic(spark, small).filter("variable = 'treatment_reason'").groupBy("check_id").count().collect()
    expected = {"FORM.1": 0, "FORM.2": 0}
    for row in inputs.consolidate_households(spark, small).select("treat_drinking_water", "treatment_reason").collect():
        asked = bool({"never", "sometimes"} & set((row.treat_drinking_water or "").split()))
        answered = bool((row.treatment_reason or "").strip()) and row.treatment_reason != "NA"
        if asked != answered:
            expected["FORM.2" if asked else "FORM.1"] += 1
    assert {r.check_id: r["count"] for r in found} == {k: n for k, n in expected.items() if n}


def test_late_feedback_equals_a_full_replay(spark, small, scratch):
    spark.conf.set("spark.siftwell.output.dir", scratch)
    changes = {r.id: r for r in jobs.apply_late_feedback(spark, small).collect()}
    updated = jobs.saved(spark, "apply_late_feedback", "cleaned")
    full = {r.id: r for r in jobs.correct_submissions(spark, small).collect()}
    columns = [col(c) for c in next(iter(full.values())).asDict()]
    found = {r.id: r for r in updated.select(columns).collect()}
    assert found == full
    before = {r.id: r for r in jobs.saved(spark, "apply_late_feedback", "before").select(columns).collect()}
    expected = {}
    for id_ in before.keys() | full.keys():
        old, new = before.get(id_), full.get(id_)
        if old is None or new is None:
            expected[id_] = ("added" if old is None else "removed", None)
        elif old != new:
            expected[id_] = ("changed", sorted(c for c in old.asDict() if old[c] != new[c]))
    assert {id_: (r.change, r.variables) for id_, r in changes.items()} == expected
    assert changes


def test_late_feedback_moves_whole_rows_once(spark, small, scratch, monkeypatch):
    spark.conf.set("spark.siftwell.output.dir", scratch)
    whole_rows, calls = inputs.whole_rows, []
    monkeypatch.setattr(inputs, "whole_rows", lambda *given: calls.append(given) or whole_rows(*given))
    jobs.apply_late_feedback(spark, small)
    assert len(calls) == 1


def test_manual_answers_of_all_levels_join_the_rows_once(spark, small, capsys):
    resolved = geo.resolve_places(
        inputs.households(spark, small, geo.PLACE_COLUMNS[1:]), tables.read_gazetteer(spark, small), tables.read_followup(spark, small)
    )
    capsys.readouterr()
    resolved.explain()
    assert len(re.findall(r"Join \[uuid#\d+\], \[[^\]]+\], LeftOuter", capsys.readouterr().out)) == 1
