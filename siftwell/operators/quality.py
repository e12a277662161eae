"""Statistical and domain checks: outliers, empty interviews, choice domains.

Statistics are computed per variable or per tool with aggregates (partial
aggregation runs map-side) and joined back to the rows through a table with
one row per variable or tool, which is small by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import TEST_MARKER, col, col_or_null
from siftwell.functions.numbers import to_number
from siftwell.operators.logs import entry, flags_to_log, log_rows
from siftwell.operators.logs import METADATA
from siftwell.operators.quantiles import exact_quantiles

METHODS = ("sd-linear", "iqr-linear", "sd-log", "iqr-log", "iqr-log-approx")
OUTLIER_ISSUE = "value seems too high/too low."
MISSINGNESS_ISSUE = "The majority of entries are NAs"
MISSINGNESS_VARIABLE = "Number of NA entries"
AGENCY_ISSUE = "The agency is missing, unlisted or given as other."


def drop_test_rows(
    df: DataFrame,
    first_name: str = "g_enum_name",
    last_name: str = "g_enum_last_name",
    marker: str = TEST_MARKER,
) -> DataFrame:
    """Drop test interviews: first name equal to the marker, or a last name
    containing it in upper or title case. Null names are kept."""
    first = col_or_null(df, first_name)
    last = col_or_null(df, last_name)
    is_test = (
        F.coalesce(first == marker, F.lit(False))
        | F.coalesce(last.contains(marker), F.lit(False))
        | F.coalesce(last.contains(marker.title()), F.lit(False))
    )
    return df.filter(~is_test)


def numeric_cells(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long table (keep..., variable, old_value, x) of usable positive numbers."""
    present = [c for c in columns if c in df.columns]
    if not present:
        raise ValueError("none of the numeric columns is in the table")
    cells = F.inline(
        F.array(
            *[F.struct(F.lit(c).alias("variable"), col(c).cast("string").alias("old_value")) for c in present]
        )
    )
    long = df.select(*[col(k).alias(k) for k in keep], cells)
    return long.withColumn("x", to_number(F.col("old_value"))).filter(F.col("x") > 0)


def outlier_fences(cells: DataFrame, method: str, k: float = 3.0, accuracy: int = 10000) -> DataFrame:
    """Lower and upper fence per variable, on the scale the method compares."""
    if method not in METHODS:
        raise ValueError(f"unknown outlier method: {method}")
    y = F.ln("x") if "log" in method else F.col("x")
    staged = cells.select("variable", y.alias("y"))
    if method.startswith("sd"):
        stats = staged.groupBy("variable").agg(
            F.count("y").alias("n"), F.avg("y").alias("m"), F.stddev_samp("y").alias("s")
        )
        lo, hi = F.col("m") - k * F.col("s"), F.col("m") + k * F.col("s")
    else:
        if method.endswith("approx"):
            q = F.percentile_approx("y", F.array(F.lit(0.25), F.lit(0.75)), accuracy)
            stats = staged.groupBy("variable").agg(F.count("y").alias("n"), q.alias("q"))
        else:
            stats = exact_quantiles(staged, "variable", "y", (0.25, 0.75))
        q1, q3 = F.col("q")[0], F.col("q")[1]
        lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
    return stats.filter(F.col("n") >= 2).select("variable", lo.alias("lo"), hi.alias("hi"))


def detect_outliers(
    df: DataFrame,
    columns: Sequence[str],
    method: str = "iqr-log",
    k: float = 3.0,
    keep: Sequence[str] = ("uuid",),
    accuracy: int = 10000,
) -> DataFrame:
    """Flag cells beyond the fences of their column; fences are strict.

    Nulls, text and values <= 0 are left out of the statistics and never
    flagged. Returns ``keep`` columns plus ``variable`` and ``old_value``.
    """
    cells = numeric_cells(df, columns, keep)
    fences = outlier_fences(cells, method, k, accuracy)
    y = F.ln("x") if "log" in method else F.col("x")
    # One fence row per column: the table is bounded by the column count.
    joined = cells.join(F.broadcast(fences), on="variable", how="inner")
    flagged = joined.filter((y < F.col("lo")) | (y > F.col("hi")))
    return flagged.select(*keep, "variable", "old_value")


def integer_questions(form: DataFrame) -> list[str]:
    """Names of the form's integer questions (the form is small and collected)."""
    return [r.name for r in form.filter(F.col("type") == "integer").select("name").distinct().collect()]


def outlier_log(df: DataFrame, columns: Sequence[str], method: str = "iqr-log", k: float = 3.0) -> DataFrame:
    """Outlier flags as cleaning-log entries with the interview's metadata."""
    keep = ["uuid"] + [src for _, src in METADATA if src in df.columns]
    hits = detect_outliers(df, columns, method, k, keep)
    e = entry(F.col("variable"), F.col("old_value"), OUTLIER_ISSUE, "3")
    return log_rows(hits, F.array(e))


def null_count(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """How many cells of the row are null (through an array, not a + chain)."""
    names = list(columns or df.columns)
    return F.size(F.array_remove(F.array(*[col(c).isNull() for c in names]), False))


def check_missingness(df: DataFrame, by: str = "tool", c: float = 2.5, nulls: str | None = None) -> DataFrame:
    """Flag interviews with many more null cells than others of their group.

    Threshold per group: q3 + c * (q3 - q1) of the null counts (exact type-7
    quartiles; the counts take few distinct values so exact state is small).
    ``nulls`` names a column that holds the counts, if ``df`` has not all cells.
    """
    counted = df.withColumn("__nulls", col(nulls) if nulls else null_count(df))
    stats = counted.groupBy(col(by).alias("__by")).agg(
        F.percentile("__nulls", F.array(F.lit(0.25), F.lit(0.75))).alias("q")
    )
    limit = stats.select("__by", (F.col("q")[1] + c * (F.col("q")[1] - F.col("q")[0])).alias("__limit"))
    # One limit row per group value (the tools of a round), so the broadcast is bounded.
    joined = counted.join(F.broadcast(limit), counted[by].eqNullSafe(limit["__by"]), "inner")
    flagged = joined.filter(F.col("__nulls") > F.col("__limit"))
    e = entry(MISSINGNESS_VARIABLE, F.col("__nulls").cast("string"), MISSINGNESS_ISSUE, "2")
    return log_rows(flagged, F.array(e))


def choice_codes(choices: DataFrame, list_name: str) -> list[str]:
    """Codes of one choice list (a fixed-size form table, collected)."""
    rows = choices.filter(F.col("list_name") == list_name).select("name").distinct().collect()
    return sorted(r.name for r in rows if r.name is not None)


def check_choice_domain(
    df: DataFrame,
    codes: Sequence[str],
    column: str = "g_enum_agency",
    other_column: str | None = "g_enum_agency_other",
    reject: Sequence[str] = ("other",),
    issue: str = AGENCY_ISSUE,
    check_id: str = "2",
) -> DataFrame:
    """Flag answers that are null, outside the list or rejected; log the answer
    and its free-text companion for partner review."""
    value = col_or_null(df, column)
    allowed = [c for c in codes if c not in reject]
    flag = ~F.coalesce(value.isin(allowed), F.lit(False)) if allowed else F.lit(True)
    variables = [column] + ([other_column] if other_column else [])
    return flags_to_log(df, flag, check_id, variables, issue)
