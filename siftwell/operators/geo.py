"""Resolving typed place names to gazetteer codes.

The gazetteer has one row per sub-district. Spark broadcasts its lookups while they are
small by its own measure, and else shuffles and splits skewed places: one sub-district can
hold a large share of the rows. Name matching runs once per distinct (governorate, value)
pair and is joined back.

"Starts with the governorate" is an equi-join: every gazetteer code is
expanded into all its prefixes, and the prefix equals the row's governorate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import col, col_or_null, is_missing
from siftwell.operators.logs import entry, log_rows
from siftwell.operators.rows import first_per_key
from siftwell.session import keep_small

INVALID_CODE_ISSUE = "This is no place code of the gazetteer."
DISTRICT_CONFLICT_ISSUE = "District code lies outside the resolved sub-district code."
GOVERNORATE_CONFLICT_ISSUE = "Governorate code lies outside the resolved sub-district code."

# Gazetteer columns per level: code, Arabic name, English name.
LEVELS = {
    "admin3": ("admin3Pcode", "admin3Name_ar", "admin3Name_en"),
    "admin2": ("admin2Pcode", "admin2Name_ar", "admin2Name_en"),
}
# Code widths: governorate, district and sub-district codes.
GOVERNORATE_WIDTH = 4
DISTRICT_WIDTH = 6
SUB_DISTRICT_WIDTH = 8


def level_table(gazetteer: DataFrame, level: str) -> DataFrame:
    """One row per code of the level: code, name_ar, name_en."""
    code, ar, en = LEVELS[level]
    return gazetteer.select(F.col(code).alias("code"), F.col(ar).alias("name_ar"), F.col(en).alias("name_en")).distinct()


def with_prefixes(codes: DataFrame) -> DataFrame:
    """Each code once per prefix (lengths 0..len), for "starts with" joins."""
    lengths = F.sequence(F.lit(0), F.length("code"))
    return codes.select("*", F.explode(F.transform(lengths, lambda n: F.substring("code", 1, n))).alias("prefix"))


def code_set(gazetteer: DataFrame, level: str) -> DataFrame:
    return gazetteer.select(F.col(LEVELS[level][0]).alias("__code")).distinct()


def is_known(df: DataFrame, column: str, gazetteer: DataFrame, level: str, name: str) -> DataFrame:
    """Add boolean ``name``: the value is exactly a code of the level."""
    codes = code_set(gazetteer, level).withColumn("__hit", F.lit(True))
    joined = df.join(codes, col(column) == F.col("__code"), "left")
    return joined.withColumn(name, F.coalesce(F.col("__hit"), F.lit(False))).drop("__code", "__hit")


def flag_invalid_codes(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Flag district and sub-district values that are not gazetteer codes."""
    out = is_known(df, "g_sub_district", gazetteer, "admin3", "__sub_ok")
    out = is_known(out, "g_district", gazetteer, "admin2", "__dis_ok")
    return out.withColumn("district_invalid", ~F.col("__dis_ok")).withColumn(
        "sub_district_invalid", ~F.col("__sub_ok")
    ).drop("__sub_ok", "__dis_ok")


def resolve_from_child(df: DataFrame, sub: str = "g_sub_district", gov: str = "g_governorate") -> DataFrame:
    """District from the sub-district code when it lies in the row's governorate."""
    s, g = col_or_null(df, sub), col_or_null(df, gov)
    derived = s.isNotNull() & g.isNotNull() & s.contains(g)
    outcome = F.when(derived, F.lit("derived")).when(s.contains("YE"), F.lit("mismatch"))
    code = F.when(derived, F.substring(s, 1, DISTRICT_WIDTH))
    return df.withColumn("district_code", code).withColumn("outcome", outcome)


# Name matching ---------------------------------------------------------------
#
# Typed names repeat across many interviews, so matching runs once per
# distinct (governorate, value) pair. The pair tables are bounded by the
# distinct typed values, not by the rows, and are computed once and kept:
# every later step reads them rather than recomputing the submissions.

PAIR_KEYS = ["__gov", "__value"]
# Letters of a name that its index holds.
FRAGMENT = 4


def value_pairs(df: DataFrame, value: str, gov: str, gazetteer: DataFrame, level: str) -> DataFrame:
    """Distinct (governorate, value) pairs whose value is filled, not a code
    of the level, and whose governorate is filled (others have no candidate)."""
    pairs = df.select(col(gov).alias("__gov"), col(value).alias("__value")).filter(
        F.col("__gov").isNotNull() & F.col("__value").isNotNull()
    ).distinct()
    codes = code_set(gazetteer, level)
    return pairs.join(codes, F.col("__value") == F.col("__code"), "left_anti")


def name_matches(pairs: DataFrame, gazetteer: DataFrame, level: str) -> DataFrame:
    """Per pair: the code whose Arabic name, else English name, equals the
    value exactly and uniquely within the governorate (``code``, ``matched_by``)."""
    names = with_prefixes(level_table(gazetteer, level))
    found = {}
    for lang in ("ar", "en"):
        hits = names.select(F.col("prefix").alias("__gov"), F.col(f"name_{lang}").alias("__value"), "code")
        found[lang] = (
            pairs.join(hits, PAIR_KEYS, "inner")
            .groupBy(*PAIR_KEYS)
            .agg(F.count_distinct("code").alias("n"), F.min("code").alias("code"))
            .select(*PAIR_KEYS, F.when(F.col("n") == 1, F.col("code")).alias(f"code_{lang}"))
        )
    out = pairs.join(found["ar"], PAIR_KEYS, "left").join(found["en"], PAIR_KEYS, "left")
    code = F.coalesce("code_ar", "code_en")
    by = F.when(F.col("code_ar").isNotNull(), F.lit("arabic")).when(F.col("code_en").isNotNull(), F.lit("english"))
    return out.select(*PAIR_KEYS, code.alias("code"), by.alias("matched_by"))


def name_candidates(pairs: DataFrame, gazetteer: DataFrame, level: str) -> DataFrame:
    """Arabic names whose first letters occur somewhere in the value of a pair.

    Names are indexed by governorate and their first ``FRAGMENT`` letters, and every value is
    cut into fragments of up to that length. An equal join on both gives the few names that can
    lie in the value, however many its governorate has.
    """
    names = with_prefixes(level_table(gazetteer, level)).filter(F.col("name_ar") != "").select(
        F.col("prefix").alias("__gov"), F.left("name_ar", F.lit(FRAGMENT)).alias("__fragment"), "code", "name_ar"
    )
    starts = F.sequence(F.lit(1), F.length("__value"))
    cut = F.flatten(F.transform(starts, lambda at: F.array(*[F.substring(F.col("__value"), at, F.lit(n)) for n in range(1, FRAGMENT + 1)])))
    fragments = pairs.filter(F.length("__value") > 0).select(*PAIR_KEYS, F.explode(F.array_distinct(cut)).alias("__fragment"))
    return fragments.join(names, ["__gov", "__fragment"]).drop("__fragment")


def substring_matches(pairs: DataFrame, gazetteer: DataFrame, level: str) -> DataFrame:
    """Per pair: the code whose Arabic name occurs inside the value; the
    longest name wins and a tie between codes gives null (``code``,
    ``matched_name``). Pairs without a candidate are absent."""
    cand = name_candidates(pairs, gazetteer, level).filter(F.instr("__value", F.col("name_ar")) > 0)
    per_len = cand.groupBy(*PAIR_KEYS, F.length("name_ar").alias("len")).agg(
        F.count_distinct("code").alias("n"), F.min("code").alias("code"), F.min("name_ar").alias("name")
    )
    best = per_len.groupBy(*PAIR_KEYS).agg(F.max_by(F.struct("n", "code", "name"), "len").alias("b"))
    unique = F.col("b.n") == 1
    return best.select(
        *PAIR_KEYS, F.when(unique, F.col("b.code")).alias("code"), F.when(unique, F.col("b.name")).alias("matched_name")
    )


def resolve_pairs(df: DataFrame, gazetteer: DataFrame, level: str, value: str, gov: str) -> DataFrame:
    """The resolution table of one level, one row per unresolved pair:
    ``__name_code``, ``matched_by``, then (only where no name matched)
    ``__sub_code`` and ``matched_name``. Computed once and kept."""
    pairs = keep_small(value_pairs(df, value, gov, gazetteer, level))
    named = name_matches(pairs, gazetteer, level).withColumnRenamed("code", "__name_code")
    pending = named.filter(F.col("__name_code").isNull()).select(*PAIR_KEYS)
    subs = substring_matches(pending, gazetteer, level).withColumnRenamed("code", "__sub_code")
    return keep_small(named.join(subs, PAIR_KEYS, "left"))


def attach_pairs(df: DataFrame, table: DataFrame, value: str, gov: str) -> DataFrame:
    """Join a pair table back to the rows."""
    cond = (col(gov) == F.col("__gov")) & (col(value) == F.col("__value"))
    return df.join(table, cond, "left").drop(*PAIR_KEYS)


def _with_resolution(df: DataFrame, gazetteer: DataFrame, level: str, value: str, gov: str) -> DataFrame:
    """Rows plus ``__known``, ``__name_code``, ``matched_by``, ``__sub_code``
    and ``matched_name`` for one level."""
    out = is_known(df, value, gazetteer, level, "__known")
    return attach_pairs(out, resolve_pairs(df, gazetteer, level, value, gov), value, gov)


def resolve_by_name(df: DataFrame, gazetteer: DataFrame, level: str = "admin3",
                    value: str = "g_sub_district", gov: str = "g_governorate") -> DataFrame:
    """Rows with a filled non-code value, plus ``code`` and ``matched_by``."""
    out = _with_resolution(df.filter(col(value).isNotNull()), gazetteer, level, value, gov)
    return out.filter(~F.col("__known")).withColumnRenamed("__name_code", "code").drop(
        "__known", "__sub_code", "matched_name"
    )


def resolve_by_substring(df: DataFrame, gazetteer: DataFrame, level: str = "admin3",
                         value: str = "g_sub_district", gov: str = "g_governorate") -> DataFrame:
    """Rows left unresolved by name, plus ``code`` and ``matched_name``."""
    out = _with_resolution(df.filter(col(value).isNotNull()), gazetteer, level, value, gov)
    return out.filter(~F.col("__known") & F.col("__name_code").isNull()).withColumnRenamed(
        "__sub_code", "code"
    ).drop("__known", "__name_code", "matched_by")


def manual_answers(followup: DataFrame, gazetteer: DataFrame, level: str = "admin3") -> DataFrame:
    """Per uuid, the last valid hand-entered code of the level (uuid, manual_code)."""
    column = f"{level}Pcode_final"
    answer = F.upper(F.trim(F.col(column)))
    rows = followup.filter(F.col("level") == level).select("uuid", answer.alias("manual_code"), "followup_file", "followup_row")
    rows = rows.filter(F.col("manual_code").isNotNull() & (F.col("manual_code") != ""))
    rows = rows.join(code_set(gazetteer, level), F.col("manual_code") == F.col("__code"), "left_semi")
    return rows.groupBy("uuid").agg(F.max_by("manual_code", F.struct("followup_file", "followup_row")).alias("manual_code"))


def add_manual_answers(df: DataFrame, gazetteer: DataFrame, followup: DataFrame | None, levels: Sequence[str]) -> DataFrame:
    """Add ``manual_<level>``, the hand-entered code of the interview, for each level.

    Follow-up answers grow with the round, so a join can move every row: one serves all levels.
    """
    if followup is None:
        return df.withColumns({f"manual_{level}": F.lit(None).cast("string") for level in levels})
    answers = [manual_answers(followup, gazetteer, level).withColumnRenamed("manual_code", f"manual_{level}") for level in levels]
    return df.join(reduce(lambda one, other: one.join(other, "uuid", "full"), answers), on="uuid", how="left")


def cascade(
    df: DataFrame,
    gazetteer: DataFrame,
    level: str,
    value: str,
    gov: str = "g_governorate",
    child: Column | None = None,
) -> DataFrame:
    """Add ``__resolved`` and ``__step`` for one level: known code, child
    (districts), Arabic name, English name, Arabic substring, manual answer
    (see :func:`add_manual_answers`)."""
    out = _with_resolution(df, gazetteer, level, value, gov)
    steps = [(F.when(F.col("__known"), col(value)), "code")]
    if child is not None:
        steps.append((child, "child"))
    steps += [
        (F.when(F.col("matched_by") == "arabic", F.col("__name_code")), "arabic"),
        (F.when(F.col("matched_by") == "english", F.col("__name_code")), "english"),
        (F.col("__sub_code"), "substring"),
        (F.col(f"manual_{level}"), "manual"),
    ]
    code = F.coalesce(*[c for c, _ in steps])
    step = None
    for c, label in steps:
        step = F.when(c.isNotNull(), F.lit(label)) if step is None else step.when(c.isNotNull(), F.lit(label))
    return out.withColumn("__resolved", code).withColumn("__step", step).drop(
        "__known", "__name_code", "matched_by", "__sub_code", "matched_name", f"manual_{level}"
    )


def merge_manual_matches(df: DataFrame, gazetteer: DataFrame, followup: DataFrame) -> DataFrame:
    """One sub-district resolution per row: code, name, substring or manual."""
    out = cascade(add_manual_answers(df, gazetteer, followup, ["admin3"]), gazetteer, "admin3", "g_sub_district")
    source = F.when(F.col("__step").isin("arabic", "english"), F.lit("name")).otherwise(F.col("__step"))
    return out.withColumnRenamed("__resolved", "code").withColumn("source", source).drop("__step")


# What the cascade and its log read of an interview.
PLACE_COLUMNS = (
    "id", "uuid", "g_enum_agency", "g_enum_name", "g_enum_last_name", "g_governorate", "g_district", "g_sub_district",
)


def resolve_places(df: DataFrame, gazetteer: DataFrame, followup: DataFrame | None) -> DataFrame:
    """Sub-district then district cascade; adds codes and the step that found them.

    Pass the ``PLACE_COLUMNS`` of the interviews alone, and join the codes back by ``id``: the
    cascade joins its rows many times.

    The district's child step takes the first six characters of the resolved
    sub-district code, or of the typed one when none was found, if it lies in the
    row's governorate and they are a gazetteer district.
    """
    answered = add_manual_answers(df, gazetteer, followup, ["admin3", "admin2"])
    sub = cascade(answered, gazetteer, "admin3", "g_sub_district")
    sub = sub.withColumnRenamed("__resolved", "sub_district_code").withColumnRenamed("__step", "sub_district_step")
    leaf = F.coalesce("sub_district_code", col("g_sub_district"))
    inside = leaf.contains(col_or_null(sub, "g_governorate"))
    sub = sub.withColumn("__child", F.when(inside, F.substring(leaf, 1, DISTRICT_WIDTH)))
    sub = is_known(sub, "__child", gazetteer, "admin2", "__child_known")
    child = F.when(F.col("__child_known"), F.col("__child"))
    dis = cascade(sub, gazetteer, "admin2", "g_district", child=child).drop("__child", "__child_known")
    return dis.withColumnRenamed("__resolved", "district_code").withColumnRenamed("__step", "district_step")


def place_log(resolved: DataFrame) -> DataFrame:
    """Log entries (check 1) for each changed or unresolved place value."""
    parts = []
    for value, code, step in (
        ("g_sub_district", "sub_district_code", "sub_district_step"),
        ("g_district", "district_code", "district_step"),
    ):
        changed = F.col(step).isNotNull() & (F.col(step) != "code")
        missing = F.col(code).isNull()
        e = entry(value, col(value), INVALID_CODE_ISSUE, "1", F.coalesce(F.col(code), F.lit("")))
        parts.append(F.when(changed | missing, e))
    return log_rows(resolved, F.filter(F.array(*parts), lambda x: x.isNotNull()))


def patch_places(df: DataFrame) -> DataFrame:
    """Submissions with their ``sub_district_code`` and ``district_code``, if any, moved into the place columns."""
    fix = {
        "g_sub_district": F.coalesce(F.col("sub_district_code"), col("g_sub_district")),
        "g_district": F.coalesce(F.col("district_code"), col("g_district")),
    }
    codes = ("sub_district_code", "district_code")
    return df.select([fix[c].alias(c) if c in fix else col(c) for c in df.columns if c not in codes])


def district_worklist(resolved: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Rows whose district only a reviewer can find, with the district codes of
    their governorate and a blank final-code column."""
    rows = resolved.filter(F.col("district_step").isNull() | (F.col("district_step") == "manual"))
    codes = gazetteer.groupBy(F.substring("admin2Pcode", 1, GOVERNORATE_WIDTH).alias("__gov")).agg(
        F.sort_array(F.collect_set("admin2Pcode")).alias("candidates")
    )
    joined = rows.join(codes, col("g_governorate") == F.col("__gov"), "left")
    return joined.select(
        "id", "uuid", "g_governorate", "g_district", "g_sub_district",
        F.coalesce(F.col("candidates"), F.array().cast("array<string>")).alias("candidates"),
        F.lit(None).cast("string").alias("admin2Pcode_final"),
    )


def governorate_candidates(gazetteer: DataFrame) -> DataFrame:
    """Per governorate code (any code prefix): the sorted sub-district codes."""
    codes = with_prefixes(level_table(gazetteer, "admin3"))
    return codes.groupBy(F.col("prefix").alias("__gov")).agg(F.sort_array(F.collect_set("code")).alias("candidates"))


def worklist_from(resolved: DataFrame, gazetteer: DataFrame, code: str = "__resolved") -> DataFrame:
    """Rows whose sub-district ``code`` is null, with the candidate codes of
    their governorate and a blank final-code column for the reviewer."""
    rows = resolved.filter(F.col(code).isNull())
    joined = rows.join(governorate_candidates(gazetteer), col("g_governorate") == F.col("__gov"), "left")
    return joined.select(
        "id", "uuid", "g_governorate", "g_sub_district",
        F.coalesce(F.col("candidates"), F.array().cast("array<string>")).alias("candidates"),
        F.lit(None).cast("string").alias("admin3Pcode_final"),
    )


def unmatched_worklist(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Rows whose sub-district is neither a code nor matched by name or
    substring, with candidate codes of their governorate."""
    return worklist_from(cascade(add_manual_answers(df, gazetteer, None, ["admin3"]), gazetteer, "admin3", "g_sub_district"), gazetteer)


def log_hierarchy_conflicts(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Entries for districts and governorates that disagree with the resolved code."""
    joined = df.join(matches.select("id", F.col("code").alias("__c")), on="id", how="inner").filter(F.col("__c").isNotNull())
    dis = F.substring("__c", 1, DISTRICT_WIDTH)
    gov = F.substring("__c", 1, GOVERNORATE_WIDTH)
    d, g = col_or_null(df, "g_district"), col_or_null(df, "g_governorate")
    parts = [
        F.when(d.isNull() | (d != dis), entry("g_district", d, DISTRICT_CONFLICT_ISSUE, "1", dis)),
        F.when(g.isNull() | (g != gov), entry("g_governorate", g, GOVERNORATE_CONFLICT_ISSUE, "1", gov)),
    ]
    return log_rows(joined, F.filter(F.array(*parts), lambda x: x.isNotNull()))


def rollup_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Distinct district rows: code and bilingual district and governorate names."""
    return gazetteer.select("admin2Pcode", "admin2Name_ar", "admin2Name_en", "admin1Name_ar", "admin1Name_en").distinct()


def district_names(gazetteer: DataFrame) -> DataFrame:
    """District rollup made unique on its code (first row by code order)."""
    return first_per_key(rollup_gazetteer(gazetteer), "admin2Pcode", "admin2Name_ar")


def enrich_admin_names(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add bilingual governorate and district names; place columns first."""
    names = district_names(gazetteer).withColumnRenamed("admin2Pcode", "__code")
    joined = df.join(names, col("g_district") == F.col("__code"), "left").drop("__code")
    front = ["id", "g_governorate", "g_district", "admin1Name_en", "admin1Name_ar", "admin2Name_en", "admin2Name_ar"]
    front = [c for c in front if c in joined.columns]
    return joined.select(*[col(c) for c in front], *[col(c) for c in df.columns if c not in front])


def add_place_names(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add bilingual names for the sub-district code and the areas around it; places come first."""
    names = {f"admin{n}": [f"admin{n}Name_en", f"admin{n}Name_ar"] for n in (1, 2, 3)}
    areas = gazetteer.select(F.col("admin3Pcode").alias("__code"), *sum(names.values(), []))
    joined = df.join(areas, col("g_sub_district") == F.col("__code"), "left")
    front = ["g_governorate", *names["admin1"], "g_district", *names["admin2"], "g_sub_district", *names["admin3"]]
    return joined.select(*[col(c) for c in front], *[col(c) for c in df.columns if c not in front])


def filter_valid_geo(df: DataFrame, columns: tuple[str, ...] = ("g_district", "g_sub_district"), marker: str = "YE") -> DataFrame:
    """Keep rows whose place columns are filled and look like codes (marker and a digit)."""
    cond = F.lit(True)
    for c in columns:
        v = col_or_null(df, c)
        cond = cond & ~is_missing(v) & F.coalesce(v.contains(marker) & v.rlike("[0-9]"), F.lit(False))
    return df.filter(cond)


def derive_admin_hierarchy(df: DataFrame, leaf: str = "g_sub_district") -> DataFrame:
    """Overwrite governorate and district with the prefixes of the sub-district."""
    s = col(leaf)
    fix = {"g_governorate": F.substring(s, 1, GOVERNORATE_WIDTH), "g_district": F.substring(s, 1, DISTRICT_WIDTH)}
    return df.select([fix[c].alias(c) if c in fix else col(c) for c in df.columns])
