"""Shares per choice: worked by hand, and counted again in plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest

from siftwell.operators import analysis, forms
from siftwell.operators.analysis import Analysis
from siftwell.plans import inputs, jobs

OFFERED = [("common", "q", "a"), ("common", "q", "b"), ("cholera", "q", "b"), ("cholera", "q", "c"), ("common", "one", "x")]


@pytest.fixture()
def offered(spark):
    return spark.createDataFrame(OFFERED, "tool string, question string, choice string")


def test_shares_count_interviews_not_answers(spark, offered):
    rows = [
        ("common", "d", "a b", "x"), ("common", "d", " b  a b", "x"), ("common", "d", "b zz", "y"), ("common", "d", "zz", None),
        ("common", "d", None, "x"), ("common", "d", " ", "NA"), ("common", "d", "NA", ""), ("cholera", "d", "a b", None),
        ("common", None, "a", "x"), ("cholera", "e", "A", None),
    ]
    table = spark.createDataFrame(rows, "tool string, g_district string, q string, one string")
    found = {(r.g_district, r.question, r.choice): r for r in analysis.summarise_choices(table, offered).collect()}
    # Worked by hand: four common interviews of district d answered q, and one of the other tool.
    assert {key: (r.n, r.n_chosen) for key, r in found.items()} == {
        ("d", "q", "a"): (4, 2), ("d", "q", "b"): (5, 4), ("d", "q", "c"): (1, 0), ("d", "one", "x"): (4, 3),
        ("e", "q", "b"): (1, 0), ("e", "q", "c"): (1, 0),
    }
    b = found["d", "q", "b"]
    se = math.sqrt(0.8 * 0.2 / 5)
    assert (b.share, b.se, b.min, b.max) == pytest.approx((0.8, se, 0.8 - 1.959964 * se, 1.0))


def test_columns_of_a_report_depend_on_the_form_alone(spark, offered):
    plan = [Analysis(1, "q", "categorical", "g_district"), Analysis(2, "q", "categorical", "g_district", "tool"), Analysis(3, "n", "numerical", "g_district")]
    answers = {"few": [("common", "d", "a", "1"), ("cholera", "d", "c", "2")]}
    answers["many"] = answers["few"] + [("common", "d", f"a typed{n} b", str(n)) for n in range(30)]
    headers = []
    for rows in answers.values():
        table = spark.createDataFrame(rows, "tool string, g_district string, q string, n string")
        headers.append(analysis.pivot_indicators(analysis.report_results(table, plan, offered)).columns)
    assert headers[0] == headers[1]
    assert headers[0] == ["district", "n", "q_a", "q_a_common", "q_b", "q_b_cholera", "q_b_common", "q_c", "q_c_cholera"]


def test_months_follow_each_other_over_the_new_year(spark, offered):
    rows = [("common", "g", month, "a") for month in ("2025-12-01", "2026-01-01", "2026-01-01", "2026-03-01", None)]
    table = spark.createDataFrame(rows, "tool string, g_governorate string, m string, q string").selectExpr("*", "cast(m as date) survey_month")
    found = {(r.survey_month, r.choice): r for r in analysis.track_indicators(table, offered).collect()}
    assert len(found) == 6
    january, march = found[dt.date(2026, 1, 1), "a"], found[dt.date(2026, 3, 1), "a"]
    assert (january.n, january.share, january.previous_n, january.previous_share) == (2, 1.0, 1, 1.0)
    assert (march.n, march.previous_n, march.previous_share) == (1, None, None)


def test_shares_come_from_counted_answers(spark, small, offered):
    """Interviews are read once, to count their answers."""
    analyses = [Analysis(None, "access_issues", "categorical", "g_district")]
    shares = analysis.choice_shares(inputs.consolidate_households(spark, small), analyses, offered)
    assert not [path for path in shares.inputFiles() if "/hh_" in path]


def test_each_answer_is_taken_apart_once(spark):
    table = spark.createDataFrame([("a  c",), (" b",), (" ",), ("ab",), (None,)], "q string")
    expanded = forms.expand_choices(table, [("q", ["a", "b", "c"])])
    assert [tuple(row)[1:] for row in expanded.collect()] == [(1, 0, 1), (0, 1, 0), (None,) * 3, (0, 0, 0), (None,) * 3]
    assert expanded._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_summary_equals_counting_in_python(spark, small):
    offered = {}
    for r in inputs.household_choices(spark, small).filter("kind = 'select_multiple'").collect():
        offered.setdefault((r.tool, r.question), set()).add(r.choice)
    assert {question for _, question in offered} == {"what_access_issues", "difficulty_access2", "adapt_lack"}
    n, chosen = Counter(), Counter()
    for row in jobs.correct_submissions(spark, small).collect():
        for (tool, question), codes in offered.items():
            tokens = set((row[question] or "").split())
            if row.tool == tool and tokens and row[question] != "NA":
                n.update((row.g_district, question, code) for code in codes)
                chosen.update((row.g_district, question, code) for code in codes & tokens)
    found = {(r.g_district, r.question, r.choice): (r.n, r.n_chosen) for r in jobs.summarise_choices(spark, small).collect()}
    assert found == {key: (count, chosen[key]) for key, count in n.items()}


def test_report_values(spark, small):
    """A district's report holds the shares and means that single estimates give."""
    report = {r.district: r for r in jobs.district_report(spark, small).collect()}
    share = {(r.independent_var_value, r.dependent_var_value): r.numbers for r in jobs.estimate_shares(spark, small).collect()}
    mean = {r.independent_var_value: r.numbers for r in jobs.estimate_means(spark, small).collect()}
    assert len(report) > 10
    for district, row in report.items():
        if district in mean and (district, "no") in share:
            # Shares are rounded to four places of a percentage.
            assert row["access_issues_no"] == pytest.approx(100 * share[district, "no"], abs=1e-4)
    assert sum(row.sample_size for row in report.values()) > 0
