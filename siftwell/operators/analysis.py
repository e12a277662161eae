"""Unweighted district estimates, tests and the district report.

Estimates go long before they aggregate: every (plan row, answer) of a
submission becomes one entry of a single exploded array, and one aggregate
over the entries computes every statistic of the plan in one scan and one
shuffle of partial counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siftwell.functions.columns import col, col_or_null, is_missing
from siftwell.functions.dates import survey_date
from siftwell.functions.numbers import to_number
from siftwell.session import materialise

# Two-sided 95% normal quantile.
Z95 = 1.959964

RESULT_COLUMNS = [
    "dependent_var", "dependent_var_value", "independent_var", "independent_var_value",
    "n", "numbers", "se", "min", "max",
]


@dataclass(frozen=True)
class Analysis:
    """One requested statistic: a share (categorical) or a mean (numerical)."""

    plan_row: int | None
    dependent: str
    kind: str
    independent: str
    repeat: str | None = None


def _entries(df: DataFrame, analyses: Sequence[Analysis], numeric: bool, keep: Sequence[str] = ()) -> DataFrame:
    parts = []
    for a in analyses:
        dep = col_or_null(df, a.dependent)
        grp = col_or_null(df, a.independent)
        rep = col_or_null(df, a.repeat).cast("string") if a.repeat else F.lit(None).cast("string")
        if numeric:
            value = to_number(dep)
            ok = value.isNotNull() & ~is_missing(grp)
        else:
            value = dep
            ok = ~is_missing(dep) & ~is_missing(grp)
        if a.repeat:
            ok = ok & ~is_missing(rep)
        parts.append(
            F.when(
                ok,
                F.struct(
                    F.lit(a.plan_row).cast("long").alias("plan_row"),
                    F.lit(a.dependent).alias("dependent_var"),
                    F.lit(a.independent).alias("independent_var"),
                    F.lit(a.repeat).cast("string").alias("repeat_var"),
                    grp.cast("string").alias("independent_var_value"),
                    rep.alias("repeat_var_value"),
                    (value.cast("double") if numeric else value.cast("string")).alias("value"),
                ),
            )
        )
    return df.select(*map(col, keep), F.inline(F.filter(F.array(*parts), lambda x: x.isNotNull())))


KEYS = ["plan_row", "dependent_var", "independent_var", "repeat_var", "repeat_var_value", "independent_var_value"]


def share_counts(df: DataFrame, analyses: Sequence[Analysis]) -> DataFrame:
    """k per (analysis, group, answer) and n per (analysis, group)."""
    counts = _entries(df, analyses, numeric=False).groupBy(*KEYS, "value").agg(F.count(F.lit(1)).alias("k"))
    group = Window.partitionBy(*KEYS)
    # The window runs over the aggregated counts, one row per (group, answer).
    return counts.withColumn("n", F.sum("k").over(group))


def shares_from_counts(counts: DataFrame) -> DataFrame:
    p = F.col("k") / F.col("n")
    se = F.sqrt(p * (1 - p) / F.col("n"))
    return counts.select(
        *KEYS, F.col("value").alias("dependent_var_value"), "n", "k",
        p.alias("numbers"), se.alias("se"),
        F.greatest(F.lit(0.0), p - Z95 * se).alias("min"),
        F.least(F.lit(1.0), p + Z95 * se).alias("max"),
    )


def choice_shares(df: DataFrame, analyses: Sequence[Analysis], offered: DataFrame) -> DataFrame:
    """Share of the interviews per group that chose each choice of a question.

    ``offered`` (tool, question, choice) says which choices a questionnaire has. An answer holds
    the codes chosen, separated by blanks; their order and repeats don't matter. ``n`` counts the
    interviews with an answer whose questionnaire offers the choice, and ``k`` those that chose it.
    Choices that nobody chose have a share of zero; codes that aren't offered have no row. The
    number of rows per group depends on the questionnaires, not on what was answered.
    """
    # Many interviews give the same answer: count the different ones, and take only those apart.
    answers = materialise(
        _entries(df, analyses, numeric=False, keep=["tool"]).groupBy("tool", *KEYS, "value").agg(F.count("*").alias("count"))
    )
    tokens = F.array_distinct(F.filter(F.split("value", r"\s+"), lambda token: token != ""))
    entries = answers.withColumn("tokens", tokens).filter(F.size("tokens") > 0)
    # One aggregate counts the answers (a null choice) and every code in them.
    nothing = F.array(F.lit(None).cast("string"))
    counts = entries.select("tool", *KEYS, "count", F.explode(F.concat(nothing, "tokens")).alias("choice")).groupBy(
        "tool", *KEYS, "choice"
    ).agg(F.sum("count").alias("count"))
    choices = offered.select("tool", F.col("question").alias("dependent_var"), "choice").distinct()
    zero = F.lit(0).cast("long")
    answered = counts.filter("choice is null").drop("choice").join(choices, ["tool", "dependent_var"])
    chosen = counts.join(choices, ["tool", "dependent_var", "choice"], "left_semi")
    both = answered.withColumns({"n": F.col("count"), "k": zero}).unionByName(chosen.withColumns({"n": zero, "k": F.col("count")}))
    totals = both.groupBy(*KEYS, F.col("choice").alias("value")).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    return shares_from_counts(totals)


def means(df: DataFrame, analyses: Sequence[Analysis]) -> DataFrame:
    stats = _entries(df, analyses, numeric=True).groupBy(*KEYS).agg(
        F.count("value").alias("n"), F.avg("value").alias("m"), F.stddev_samp("value").alias("s")
    )
    se = F.when(F.col("n") > 1, F.col("s") / F.sqrt(F.col("n")))
    return stats.select(
        *KEYS, F.lit(None).cast("string").alias("dependent_var_value"), "n",
        F.lit(None).cast("long").alias("k"),
        F.col("m").alias("numbers"), se.alias("se"),
        (F.col("m") - Z95 * se).alias("min"), (F.col("m") + Z95 * se).alias("max"),
    )


def estimate_shares(df: DataFrame, dependent: str, independent: str) -> DataFrame:
    """Share of each answer per group, with standard error and 95% interval."""
    out = shares_from_counts(share_counts(df, [Analysis(None, dependent, "categorical", independent)]))
    return out.select(*RESULT_COLUMNS)


def estimate_means(df: DataFrame, dependent: str, independent: str) -> DataFrame:
    """Mean of a numeric answer per group, with standard error and 95% interval."""
    return means(df, [Analysis(None, dependent, "numerical", independent)]).select(*RESULT_COLUMNS)


def plan_analyses(plan_rows: DataFrame) -> list[Analysis]:
    """Collect the (small, fixed-size) plan rows that are present in the data."""
    rows = plan_rows.filter("present").orderBy("row_no").collect()
    return [
        Analysis(r.row_no, r.dependent_variable, r.dependent_variable_type, r.independent_variable, r.repeat_variable)
        for r in rows
    ]


def run_analysis_plan(df: DataFrame, analyses: Sequence[Analysis], keep_counts: bool = False) -> DataFrame:
    """Every plan row as a share or a mean, stacked; one scan per kind."""
    cats = [a for a in analyses if a.kind == "categorical"]
    nums = [a for a in analyses if a.kind == "numerical"]
    cols = RESULT_COLUMNS + ["repeat_var", "repeat_var_value", "plan_row"] + (["k"] if keep_counts else [])
    parts = []
    if cats:
        parts.append(shares_from_counts(share_counts(df, cats)).select(*cols))
    if nums:
        parts.append(means(df, nums).select(*cols))
    if not parts:
        raise ValueError("the plan has no analysis present in the data")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def questions_offered(df: DataFrame, offered: DataFrame) -> list[str]:
    """Questions of the forms that ``df`` has a column for (as many as the forms ask)."""
    names = {row.question for row in offered.select("question").distinct().collect()}
    return [name for name in df.columns if name in names]


def summarise_choices(df: DataFrame, offered: DataFrame, by: str = "g_district") -> DataFrame:
    """Share of interviews per ``by`` that chose each choice of ``offered``, with standard error and 95% interval."""
    analyses = [Analysis(None, question, "categorical", by) for question in questions_offered(df, offered)]
    return choice_shares(df, analyses, offered).select(
        F.col("independent_var_value").alias(by), F.col("dependent_var").alias("question"),
        F.col("dependent_var_value").alias("choice"), "n", F.col("k").alias("n_chosen"),
        F.col("numbers").alias("share"), "se", "min", "max",
    )


def track_indicators(df: DataFrame, offered: DataFrame, by: str = "g_governorate", month: str = "survey_month") -> DataFrame:
    """Shares per ``by`` and month, with those of the calendar month before (null if it has none)."""
    analyses = [Analysis(None, question, "categorical", by, month) for question in questions_offered(df, offered)]
    shares = materialise(
        choice_shares(df, analyses, offered).select(
            F.col("independent_var_value").alias(by), F.col("repeat_var_value").cast("date").alias(month),
            F.col("dependent_var").alias("question"), F.col("dependent_var_value").alias("choice"), "n", F.col("numbers").alias("share"),
        )
    )
    following = F.add_months(month, 1).alias(month)
    before = shares.select(by, following, "question", "choice", F.col("n").alias("previous_n"), F.col("share").alias("previous_share"))
    return shares.join(before, [by, month, "question", "choice"], "left")


def report_results(df: DataFrame, analyses: Sequence[Analysis], offered: DataFrame) -> DataFrame:
    """The plan's results for a report: a share per choice of each question, and means.

    A categorical question without choices, such as one answered in free text, has no place in
    a report, since its answers would need columns of their own.
    """
    cols = [*RESULT_COLUMNS, "repeat_var", "repeat_var_value", "plan_row"]
    shares = choice_shares(df, [a for a in analyses if a.kind == "categorical"], offered).select(*cols)
    numbers = [a for a in analyses if a.kind == "numerical"]
    return shares.unionByName(means(df, numbers).select(*cols)) if numbers else shares


def chi2_upper_tail(stat: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Upper tail of the chi-squared distribution: Q(dof/2, stat/2).

    The regularised incomplete gamma function by its series (x < a + 1) or
    its continued fraction (Lentz's method).
    """
    out = np.full(len(stat), np.nan)
    for i, (x2, k) in enumerate(zip(stat, dof)):
        if x2 is None or k is None or np.isnan(x2) or np.isnan(k) or k <= 0:
            continue
        a, x = k / 2.0, max(x2, 0.0) / 2.0
        if x == 0:
            out[i] = 1.0
            continue
        lg = math.lgamma(a)
        if x < a + 1:
            term = total = 1.0 / a
            ap = a
            for _ in range(10000):
                ap += 1
                term *= x / ap
                total += term
                if abs(term) < abs(total) * 1e-15:
                    break
            else:
                raise ArithmeticError(f"no p-value found for {x2} with {k} degrees of freedom")
            out[i] = max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - lg))
        else:
            tiny = 1e-300
            b = x + 1 - a
            c = 1 / tiny
            d = 1 / b
            h = d
            for n in range(1, 10000):
                an = -n * (n - a)
                b += 2
                d = an * d + b
                d = tiny if abs(d) < tiny else d
                c = b + an / c
                c = tiny if abs(c) < tiny else c
                d = 1 / d
                delta = d * c
                h *= delta
                if abs(delta - 1) < 1e-15:
                    break
            else:
                raise ArithmeticError(f"no p-value found for {x2} with {k} degrees of freedom")
            out[i] = math.exp(-x + a * math.log(x) - lg) * h
    return out


@F.pandas_udf(T.DoubleType())
def chi2_p_value(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(chi2_upper_tail(stat.to_numpy(dtype=float), dof.to_numpy(dtype=float)))


def attach_p_values(results: DataFrame) -> DataFrame:
    """Pearson chi-squared p-value per categorical analysis (plan_row, repeat value).

    Observed counts come from the result rows (k = share * n); the statistic
    is sum(O^2 / E) - N over observed cells. Null when fewer than two answers
    or groups, and for means.
    """
    keys = ["plan_row", "repeat_var_value"]
    cells = results.filter(F.col("dependent_var_value").isNotNull()).select(
        *keys, "independent_var_value", "dependent_var_value",
        F.round(F.col("numbers") * F.col("n")).cast("long").alias("o"),
    )
    rows = cells.groupBy(*keys, "dependent_var_value").agg(F.sum("o").alias("r_tot"))
    cols = cells.groupBy(*keys, "independent_var_value").agg(F.sum("o").alias("c_tot"))
    tot = cells.groupBy(*keys).agg(
        F.sum("o").alias("total"),
        F.count_distinct("dependent_var_value").alias("r"),
        F.count_distinct("independent_var_value").alias("c"),
    )
    on = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    e = cells.alias("a").join(rows.alias("b"), on + [F.col("a.dependent_var_value") == F.col("b.dependent_var_value")])
    e = e.select("a.*", "b.r_tot")
    e = e.alias("a").join(cols.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys] + [F.col("a.independent_var_value") == F.col("b.independent_var_value")]).select("a.*", "b.c_tot")
    e = e.alias("a").join(tot.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]).select("a.*", "b.total", "b.r", "b.c")
    stat = e.groupBy(*keys).agg(
        (F.sum(F.col("o").cast("double") * F.col("o") * F.col("total") / (F.col("r_tot").cast("double") * F.col("c_tot"))) - F.first("total")).alias("stat"),
        F.first("r").alias("r"), F.first("c").alias("c"),
    )
    dof = (F.col("r") - 1) * (F.col("c") - 1)
    p = stat.select(
        *keys, F.when((F.col("r") >= 2) & (F.col("c") >= 2), chi2_p_value(F.col("stat"), dof.cast("double"))).alias("p_value")
    )
    joined = results.alias("a").join(
        p.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], "left"
    )
    return joined.select("a.*", F.when(F.col("a.dependent_var_value").isNotNull(), F.col("b.p_value")).alias("p_value"))


def modes(df: DataFrame, column: str, by: str) -> DataFrame:
    """All most frequent values per group; null is a value and a group."""
    counts = df.groupBy(col(by).alias(by), col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    top = Window.partitionBy(by)
    # The window runs over one row per (group, value), not over submissions.
    return counts.withColumn("__top", F.max("n").over(top)).filter(F.col("n") == F.col("__top")).drop("__top")


def district_profile(df: DataFrame, by: str = "g_district") -> DataFrame:
    """Sample size, governorates, agencies and survey month per district."""
    month = F.trunc(survey_date(col("date_survey")), "month")
    agg = df.filter(col(by).isNotNull()).groupBy(col(by).alias(by)).agg(
        F.count(F.lit(1)).alias("sample_size"),
        F.count_distinct(col("g_governorate")).alias("n_governorates"),
        F.sort_array(F.collect_set(col("g_enum_agency"))).alias("agencies"),
        F.min(month).alias("survey_month"),
    )
    return agg.select(
        by, "sample_size", "n_governorates", "agencies", F.size("agencies").alias("n_agencies"),
        "survey_month", F.year("survey_month").alias("survey_year"),
    )


def spread_agencies(profile: DataFrame, prefix: str = "g_enum_agency_") -> DataFrame:
    """Agencies over numbered columns, as many as the largest agency count."""
    widest = profile.agg(F.max("n_agencies").alias("m")).first().m or 0
    spread = [F.get(F.col("agencies"), i).alias(f"{prefix}{i + 1}") for i in range(widest)]
    return profile.select(*[c for c in profile.columns if c != "agencies"], *spread)


INDICATOR_PARTS = ("dependent_var", "dependent_var_value", "repeat_var_value")


def unique_headers(names: Sequence[str]) -> list[str]:
    """Headers made unique ignoring case, as Spark resolves names: a later
    header equal to an earlier one up to case gets a ``__2``, ``__3`` suffix."""
    seen: dict[str, int] = {}
    out = []
    for name in names:
        key = name.lower()
        seen[key] = seen.get(key, 0) + 1
        out.append(name if seen[key] == 1 else f"{name}__{seen[key]}")
    return out


def pivot_indicators(summary: DataFrame, by: str = "independent_var_value", sep: str = "_", fill: float | None = 0.0) -> DataFrame:
    """One row per non-null group, one column per variable, value (and repeat value).

    The column list is collected from the summary (bounded by the plan and
    its choice lists). Each group's cells are gathered into one map by a
    single aggregation, and the columns are read out of the map, so the
    expression size does not grow with the product of rows and columns.
    Gaps take ``fill``. A variable that the plan asks for twice gives one column.
    """
    staged = summary.filter(F.col(by).isNotNull()).select(
        F.col(by).alias("district"),
        F.to_json(F.struct(*INDICATOR_PARTS)).alias("__key"),
        F.concat_ws(sep, *INDICATOR_PARTS).alias("__header"),
        F.col("numbers"),
    )
    found = staged.select("__header", "__key").distinct().orderBy("__header", "__key").collect()
    keys, headers = [r["__key"] for r in found], [r["__header"] for r in found]
    once = staged.groupBy("district", "__key").agg(F.max("numbers").alias("numbers"))
    cells = once.groupBy("district").agg(
        F.map_from_entries(F.collect_list(F.struct("__key", "numbers"))).alias("__cells")
    )
    out = []
    for key, header in zip(keys, unique_headers(headers)):
        value = F.try_element_at(F.col("__cells"), F.lit(key))
        if fill is not None:
            value = F.coalesce(value, F.lit(float(fill)))
        out.append(value.alias(header))
    return cells.select("district", *out)


def scale_shares(summary: DataFrame) -> DataFrame:
    """Shares (rows with an answer value) as percentages, rounded half to even."""
    is_share = F.col("dependent_var_value").isNotNull()
    out = summary
    for c in ("numbers", "se", "min", "max"):
        out = out.withColumn(c, F.when(is_share, F.bround(F.col(c) * 100, 4)).otherwise(F.col(c)))
    return out


def district_report(wide: DataFrame, names: DataFrame, profile: DataFrame, by: str = "g_district") -> DataFrame:
    """District names and profile first, then the indicator columns."""
    meta = names.withColumnRenamed("admin2Pcode", "district")
    prof = profile.withColumnRenamed(by, "district")
    out = wide.join(meta, on="district", how="left").join(prof, on="district", how="left")
    front = ["district"] + [c for c in meta.columns if c != "district"] + [c for c in prof.columns if c != "district"]
    return out.select(*[col(c) for c in front], *[col(c) for c in wide.columns if c != "district"])
