"""Hand-worked cases for single operators, on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siftwell.functions.numbers import localise_digits, normalise_digits, to_number
from siftwell.operators import analysis, forms, geo, harmonise, quality, rows

S = T.StringType()


def text_df(spark, names, data):
    return spark.createDataFrame(data, T.StructType([T.StructField(n, S, True) for n in names]))


def test_rename_all_at_once(spark):
    df = text_df(spark, ["a", "b"], [("1", "2")])
    out = harmonise.rename_questions(df, {"a": "b", "b": "c"})
    assert out.columns == ["b", "c"]
    assert out.first() == ("1", "2")


def test_rename_refuses_repeated_headers(spark):
    df = text_df(spark, ["a", "b"], [("1", "2")])
    with pytest.raises(ValueError):
        harmonise.rename_questions(df, {"a": "b"})


def test_recode_whole_tokens(spark):
    mapping = harmonise.ADAPT_LACK_RECODES["common"]
    df = text_df(
        spark, ["adapt_lack", "adapt_lack.surface_water"],
        [("surface_water_other  surface_water ", "1"), (None, None), ("", None), ("borrow", "0")],
    )
    out = harmonise.recode_choices(df, "adapt_lack", mapping)
    assert out.columns == ["adapt_lack", "adapt_lack.surface_drinking"]
    got = [r[0] for r in out.collect()]
    assert got == ["less_preferred_drinking surface_drinking", None, "", "borrow"]


def test_filter_valid_geo(spark):
    df = text_df(spark, ["g_district", "g_sub_district"],
                 [("YE1110", "YE111010"), ("YE1110", "YE"), ("YE1110", "NA"), ("YE1110", ""), ("YE1110", None)])
    assert [r.g_sub_district for r in geo.filter_valid_geo(df).collect()] == ["YE111010"]


def test_expand_choices_whole_tokens(spark):
    df = text_df(spark, ["q"], [("no",), ("none",), ("few no",), ("",), (None,)])
    out = forms.expand_choices(df, [("q", ["no"])])
    assert out.columns == ["q", "q.no"]
    assert [r["q.no"] for r in out.collect()] == [1, 0, 1, None, None]


def test_keep_latest_ties(spark):
    df = spark.createDataFrame(
        [(1, "u", "2026-01-01"), (2, "u", "2026-01-02"), (3, "u", "2026-01-02"), (4, "u", None)],
        "id long, uuid string, end string",
    )
    assert [r.id for r in rows.keep_latest(df).collect()] == [2]
    assert sorted(r.id for r in rows.keep_latest(df, ties="keep").collect()) == [2, 3]


def test_deduplicate_keeps_plus_removed_is_input(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (2, "a", "x"), (3, "b", None), (4, "c", "1"), (5, "c", "2")],
        "id long, uuid string, end string",
    )
    kept, removed = rows.deduplicate(df)
    assert sorted(r.id for r in kept.collect()) == [2, 3, 5]
    assert sorted(r.id for r in removed.collect()) == [1, 4]


def test_delete_rows_refuses_ids_outside_duplicate_groups(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id long, uuid string")
    ids = spark.createDataFrame([(3,)], "id long")
    with pytest.raises(ValueError):
        rows.delete_rows(df, ids)
    kept, log = rows.delete_rows(df, spark.createDataFrame([(1,)], "id long"))
    assert sorted(r.id for r in kept.collect()) == [2, 3]
    assert [(r.id, r.issue) for r in log.collect()] == [(1, "Duplicate survey")]


def gazetteer(spark):
    # Made-up gazetteer rows: one name in two governorates, another twice in one.
    cols = ["admin3Pcode", "admin3RefName_ar", "admin3RefName_en", "admin3Name_ar", "admin3Name_en",
            "admin2Pcode", "admin2Name_ar", "admin2Name_en", "admin1Name_ar", "admin1Name_en"]
    data = [
        ("YE111010", "س", "Sa", "سالم", "Salem", "YE1110", "د", "Da", "م", "Ma"),
        ("YE121010", "س", "Sa", "سالم", "Salem", "YE1210", "د", "Db", "م", "Mb"),
        ("YE111011", "ق", "Qa", "قرية", "Qarya", "YE1110", "د", "Da", "م", "Ma"),
        ("YE111012", "ق", "Qa", "قرية", "Qarya", "YE1110", "د", "Da", "م", "Ma"),
        ("YE111013", "ب", "Ba", "بني سعد", "Bani Saad", "YE1110", "د", "Da", "م", "Ma"),
    ]
    return text_df(spark, cols, data)


def test_flag_invalid_codes(spark):
    df = text_df(spark, ["id", "g_district", "g_sub_district"],
                 [("1", "YE1110", "YE111010"), ("2", "YE9999", "YE999999"), ("3", None, None)])
    out = {r.id: (r.district_invalid, r.sub_district_invalid) for r in geo.flag_invalid_codes(df, gazetteer(spark)).collect()}
    assert out == {"1": (False, False), "2": (True, True), "3": (True, True)}


def test_resolve_by_name_is_scoped_and_refuses_ambiguity(spark):
    df = text_df(spark, ["id", "uuid", "g_governorate", "g_sub_district"],
                 [("1", "u1", "YE12", "سالم"), ("2", "u2", "YE11", "Salem"), ("3", "u3", "YE11", "قرية"),
                  ("4", "u4", None, "سالم"), ("5", "u5", "YE11", "YE111010")])
    out = {r.id: (r.code, r.matched_by) for r in geo.resolve_by_name(df, gazetteer(spark)).collect()}
    assert out == {"1": ("YE121010", "arabic"), "2": ("YE111010", "english"), "3": (None, None), "4": (None, None)}


def test_resolve_by_substring_takes_longest_name(spark):
    df = text_df(spark, ["id", "uuid", "g_governorate", "g_sub_district"],
                 [("1", "u1", "YE11", "عزلة بني سعد الشرقية"), ("2", "u2", "YE11", "لا شيء")])
    out = {r.id: (r.code, r.matched_name) for r in geo.resolve_by_substring(df, gazetteer(spark)).collect()}
    assert out == {"1": ("YE111013", "بني سعد"), "2": (None, None)}


def test_resolve_places_keeps_row_count(spark):
    df = text_df(spark, ["id", "uuid", "g_governorate", "g_district", "g_sub_district"],
                 [("1", "u1", "YE11", "x", "سالم"), ("2", "u2", "YE11", "YE1110", None), ("3", "u3", None, None, None)])
    out = geo.resolve_places(df, gazetteer(spark), None)
    got = {r.id: (r.sub_district_code, r.sub_district_step, r.district_code, r.district_step) for r in out.collect()}
    assert got == {
        "1": ("YE111010", "arabic", "YE1110", "child"),
        "2": (None, None, "YE1110", "code"),
        "3": (None, None, None, None),
    }


def test_missingness_threshold(spark):
    width = 20
    names = ["uuid", "tool"] + [f"c{i}" for i in range(width)]
    data = []
    for i, nulls in enumerate([1, 2, 2, 3, 20]):
        data.append(tuple([f"u{i}", "common"] + [None if j < nulls else "x" for j in range(width)]))
    out = quality.check_missingness(text_df(spark, names, data)).collect()
    assert [(r.uuid, r.old_value, r.variable) for r in out] == [("u4", "20", "Number of NA entries")]


OUTLIER_INPUT = [("1",), ("2",), ("3",), ("4",), ("100",), ("0",), ("-5",), (None,)]


@pytest.mark.parametrize("method, expected", [
    ("sd-linear", []), ("iqr-linear", ["100"]), ("sd-log", []), ("iqr-log", ["100"]),
])
def test_outlier_methods(spark, method, expected):
    df = text_df(spark, ["uuid", "x"], [(f"u{i}", v[0]) for i, v in enumerate(OUTLIER_INPUT)])
    out = quality.detect_outliers(df, ["x"], method)
    assert sorted(r.old_value for r in out.collect()) == expected


def test_numbers_are_read_without_copying_the_text(spark):
    texts = ["5", " 5\t", "\n-1e3 ", ".5", "5.", "", " ", "5 5", "1d", "NaN", "NA", "\u0665", None]
    read = text_df(spark, ["x"], [(text,) for text in texts]).select(to_number(F.col("x")).alias("x"))
    assert [r.x for r in read.collect()] == [5.0, 5.0, -1000.0, 0.5, 5.0, *[None] * 8]
    assert "regexp_replace" not in read._jdf.queryExecution().optimizedPlan().toString()


def test_unknown_outlier_method(spark):
    df = text_df(spark, ["uuid", "x"], [("u", "1")])
    with pytest.raises(ValueError):
        quality.detect_outliers(df, ["x"], "median")


def test_shares(spark):
    df = text_df(spark, ["g", "a"], [("d", "yes"), ("d", "yes"), ("d", "yes"), ("d", "no"), ("d", None)])
    out = {r.dependent_var_value: r for r in analysis.estimate_shares(df, "a", "g").collect()}
    assert out["yes"].n == 4 and out["yes"].numbers == 0.75 and out["no"].numbers == 0.25
    assert math.isclose(out["yes"].se, math.sqrt(0.75 * 0.25 / 4))


def test_modes_count_null(spark):
    df = text_df(spark, ["g", "v"], [("d", "a"), ("d", "a"), ("d", None), ("d", None), ("d", "b")])
    assert sorted((r.value or "") for r in analysis.modes(df, "v", "g").collect()) == ["", "a"]


def test_localise_and_normalise_digits(spark):
    df = spark.createDataFrame([(12.5,), (5.0,), (-0.00001,), (None,)], "x double")
    assert [r[0] for r in df.select(localise_digits(F.col("x"))).collect()] == ["١٢.٥", "٥", "٠", None]
    # Arabic-Indic and Persian digits as a respondent might type them.
    words = text_df(spark, ["s"], [("۱٢",), ("abc٣",), ("4.0",), (" 05 ",), (None,)])
    assert [r[0] for r in words.select(normalise_digits(F.col("s"))).collect()] == ["12", "abc٣", "4", "5", None]


def test_chi_squared_upper_tail():
    import numpy as np
    p = analysis.chi2_upper_tail(np.array([3.841458820694124, 0.0, 10.0]), np.array([1.0, 2.0, 4.0]))
    assert math.isclose(p[0], 0.05, rel_tol=1e-9)
    assert p[1] == 1.0
    assert math.isclose(p[2], 0.04042768199451279, rel_tol=1e-9)


def test_pivot_headers_unique_ignoring_case(spark):
    df = spark.createDataFrame(
        [("d", "share", "Yes", None, 0.5), ("d", "share", "yes", None, 0.5), ("e", "share", "Yes", None, 1.0)],
        "independent_var_value string, dependent_var string, dependent_var_value string, "
        "repeat_var_value string, numbers double",
    )
    out = analysis.pivot_indicators(df)
    assert out.columns == ["district", "share_Yes", "share_yes__2"]
    assert {r.district: (r[1], r[2]) for r in out.collect()} == {"d": (0.5, 0.5), "e": (1.0, 0.0)}


def test_numbering_is_dense_and_ignores_partitioning(spark):
    from siftwell.operators.numbering import number_by_range

    # A large group of identical rows next to ordinary ones.
    data = [("b", 5)] * 500 + [("a", i) for i in range(300)] + [("c", None)]
    df = spark.createDataFrame(data, "k string, v int")
    order = [F.col("k"), F.col("v")]
    results = []
    for parts in (1, 7):
        out = number_by_range(df.repartition(parts), order, name="n", partitions=5)
        results.append(sorted((r.n, r.k, r.v) for r in out.collect()))
    # Without a partition count, adaptive execution may merge range partitions.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        out = number_by_range(df.repartition(3), order, name="n")
        results.append(sorted((r.n, r.k, r.v) for r in out.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]
    assert [n for n, _, _ in results[0]] == list(range(1, len(data) + 1))
    assert results[0][0][1:] == ("a", 0) and results[0][-1][1:] == ("c", None)


def test_typed_numbers(spark):
    from siftwell.functions.numbers import typed_number

    cases = {
        "4.0": 4.0, "05": 5.0, " 5 ": 5.0, "۱٢": 12.0, "-1": -1.0, "+2": 2.0, "": None, "NA": None, "NaN": None,
        "3 or 4": None, "1e3": None, "1,000": None, "1 2": None, "1.": None, ".5": None, "5d": None,
    }
    df = text_df(spark, ["x"], [(c,) for c in cases])
    assert {r.x: r.n for r in df.select("x", typed_number(df.x).alias("n")).collect()} == cases


def test_pivot_takes_a_repeated_request_once(spark):
    row = ("d", "share", "yes", None, 0.5)
    df = spark.createDataFrame(
        [row, row, ("d", "share_yes", None, None, 7.0)],
        "independent_var_value string, dependent_var string, dependent_var_value string, "
        "repeat_var_value string, numbers double",
    )
    out = analysis.pivot_indicators(df)
    assert len(out.columns) == 3
    assert sorted(out.first()[1:]) == [0.5, 7.0]


def test_refreshed_indicators_follow_the_answer(spark):
    df = text_df(spark, ["q", "q.a", "q.old"], [("a b", "0", "1"), ("old", "1", None), (" ", "1", "1"), (None, "1", "1")])
    out = forms.expand_choices(df, [("q", ["a", "b"])], refresh=True)
    assert out.columns == ["q", "q.b", "q.a", "q.old"]
    assert [tuple(r)[1:] for r in out.collect()] == [(1, 1, 0), (0, 0, 1), (None,) * 3, (None,) * 3]


def test_headers_get_labels_unless_their_name_has_parentheses():
    labels = {"q": "Water (litres)", "r(1)": "Other", "s": None}
    names = forms.header_labels(["q", "q.a", "r(1)", "s"], labels, {("q", "a"): "Yes"})
    assert names == ["Water (litres)", "Water (litres).Yes", "r(1)", "s"]


def test_district_child_step_uses_the_typed_code_of_a_known_district(spark):
    gazetteer = text_df(
        spark,
        ["admin3Pcode", "admin3Name_ar", "admin3Name_en", "admin2Pcode", "admin2Name_ar", "admin2Name_en"],
        [("YE110101", "ا", "A", "YE1101", "ب", "B")],
    )
    df = text_df(
        spark,
        ["uuid", "g_governorate", "g_district", "g_sub_district"],
        [("known", "YE11", None, "YE110199"), ("unknown", "YE11", None, "YE119999"), ("blank", None, "", None)],
    ).withColumn("id", F.lit(1).cast("long"))
    resolved = geo.resolve_places(df, gazetteer, None)
    assert {r.uuid: (r.district_code, r.district_step) for r in resolved.collect()} == {
        "known": ("YE1101", "child"), "unknown": (None, None), "blank": (None, None),
    }
    listed = geo.district_worklist(resolved, gazetteer).collect()
    assert {r.uuid: r.candidates for r in listed} == {"unknown": ["YE1101"], "blank": []}


def test_names_in_free_text_are_looked_up_by_fragment(spark):
    """Few names are held against each value, and every name that occurs is among them."""
    from siftwell.operators.geo import PAIR_KEYS, name_candidates, substring_matches

    letters = "ابتثجحخدذرزسشصضطظعغفقكلمنهوي"
    names = [f"{letters[n % 28]}{letters[n // 28 % 28]}{letters[n * 7 % 28]} ال{letters[n * 5 % 28]}"[: 2 + n % 7] for n in range(600)]
    areas = spark.createDataFrame([(f"YE11{n:04}", name, "") for n, name in enumerate(names)], "admin3Pcode string, admin3Name_ar string, admin3Name_en string")
    values = [f"قرية {names[n]} القديمة" for n in range(0, 600, 9)] + ["", "x", names[5]]
    pairs = spark.createDataFrame([("YE11", value) for value in values], ", ".join(f"{k} string" for k in PAIR_KEYS)).distinct()
    candidates = name_candidates(pairs, areas, "admin3").collect()
    assert len(candidates) < 0.1 * len(values) * len(names)
    assert {(c["__value"], c.name_ar) for c in candidates} >= {(v, name) for v in values for name in names if name in v}
    longest = {v: max((name for name in names if name in v), key=len, default=None) for v in values}
    for row in substring_matches(pairs, areas, "admin3").collect():
        if row.matched_name:
            assert len(row.matched_name) == len(longest[row["__value"]]) and row.matched_name in row["__value"]
