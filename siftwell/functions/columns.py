"""Name quoting and the three spellings of a missing answer.

Exports carry dotted headers such as ``what_access_issues.none``; every name
goes through :func:`col` so that Spark never reads the dot as a struct field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that marks a test interview in the enumerator name columns.
TEST_MARKER = "TEST"


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and blanks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that is safe for dotted names."""
    return F.col(quote(name))


def col_or_null(df: DataFrame, name: str) -> Column:
    """The column when the table has it, else a typed null (absent = unanswered)."""
    if name in df.columns:
        return col(name)
    return F.lit(None).cast("string")


def is_empty(c: Column) -> Column:
    """Null or the empty string: how skip logic leaves a cell."""
    return c.isNull() | (c == "")


def is_missing(c: Column) -> Column:
    """Null, ``''`` or the text ``'NA'``: every spelling of a missing answer."""
    return c.isNull() | (c == "") | (c == "NA")


def is_blank(c: Column) -> Column:
    """Null or only white space."""
    return c.isNull() | ~c.rlike(r"\S")


def strip(c: Column) -> Column:
    """Trim every kind of white space, not only the space character."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def select_renamed(df: DataFrame, names: list[str]) -> DataFrame:
    """Give every column a new name in one projection (no chained renames)."""
    return df.select([col(old).alias(new) for old, new in zip(df.columns, names)])


def without_dots(df: DataFrame) -> DataFrame:
    """Headers with ``__`` for each dot, for readers that take a dot as a struct field."""
    return select_renamed(df, [c.replace(".", "__") for c in df.columns])
