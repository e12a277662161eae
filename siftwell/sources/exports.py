"""What the questionnaire says an export should hold, and what it does hold."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import col, is_blank
from siftwell.functions.dates import survey_date
from siftwell.functions.numbers import typed_number
from siftwell.operators.forms import question_kind
from siftwell.operators.harmonise import RAW_CHOICE_SEP

# Columns that the collection server adds to every export.
SERVER_COLUMNS = ("uuid", "row_index", "export_no", "submission_time")
# Form rows that structure the form or show text, and hold no answer.
NO_ANSWER = ("begin_group", "end_group", "begin_repeat", "end_repeat", "note")


@dataclass(frozen=True)
class Declared:
    """The kind of question behind a column, and the codes it may hold."""

    kind: str
    codes: tuple[str, ...] = ()

    def misfit(self, value: Column) -> Column:
        """Whether an answer doesn't fit; other kinds, such as text, hold anything."""
        if self.kind == "integer":
            number = typed_number(value)
            return number.isNull() | (number != F.floor(number))
        if self.kind == "date":
            return survey_date(value).isNull()
        if self.kind in ("select_one", "indicator"):
            return ~value.isin(*self.codes)
        if self.kind == "select_multiple":
            codes = F.array(*map(F.lit, self.codes)).cast("array<string>")
            return F.exists(F.split(value, r"\s+"), lambda code: (code != "") & ~F.array_contains(codes, code))
        return F.lit(False)


def declared_columns(questions: DataFrame, choices: DataFrame, form: str) -> dict[str, Declared]:
    """The columns that ``form`` declares for its export, in order (forms are small, and collected)."""
    lists: dict[str, list[str]] = {}
    for row in choices.filter(F.col("form") == form).orderBy("row_no").collect():
        codes = lists.setdefault(row.list_name, [])
        if row.name not in codes:
            codes.append(row.name)
    declared = {name: Declared("text") for name in SERVER_COLUMNS}
    for row in question_kind(questions.filter(F.col("form") == form)).orderBy("row_no").collect():
        if row.kind in NO_ANSWER:
            continue
        codes = tuple(lists.get(row.list_name, ()))
        declared[row.name] = Declared(row.kind, codes)
        if row.kind == "select_multiple":
            declared.update({f"{row.name}{RAW_CHOICE_SEP}{code}": Declared("indicator", ("0", "1")) for code in codes})
    return declared


def conform(df: DataFrame, declared: dict[str, Declared]) -> DataFrame:
    """``df`` with the declared columns first and in order, null where it lacks them."""
    wanted = [col(name) if name in df.columns else F.lit(None).cast("string").alias(name) for name in declared]
    return df.select(*wanted, *[col(name) for name in df.columns if name not in declared])


def check_export(df: DataFrame, source: str, declared: dict[str, Declared]) -> DataFrame:
    """One row per column that is declared (``expected``) or ``present`` in ``df``, an export read as text.

    ``n_values`` counts its answers, and ``n_misfits`` those that don't fit the question. Names
    are exact, so a renamed column is reported as missing under its old name and as undeclared
    under the new one. One scan counts everything.
    """
    names = list(dict.fromkeys([*declared, *df.columns]))
    present = set(df.columns)
    counts = []
    for at, name in enumerate(names):
        if name in present:
            answered = ~is_blank(col(name)) & (col(name) != "NA")
            counts.append(F.count_if(answered).alias(f"values{at}"))
            if name in declared:
                counts.append(F.count_if(answered & declared[name].misfit(col(name))).alias(f"misfits{at}"))

    def count(kind: str, at: int, known: bool) -> Column:
        return (F.col(f"{kind}{at}") if known else F.lit(None).cast("long")).alias(f"n_{kind}")

    rows = [
        F.struct(
            F.lit(source).alias("source"), F.lit(name).alias("column"),
            F.lit(name in declared).alias("expected"), F.lit(name in present).alias("present"),
            count("values", at, name in present), count("misfits", at, name in present and name in declared),
        )
        for at, name in enumerate(names)
    ]
    return df.agg(*counts).select(F.inline(F.array(*rows)))
