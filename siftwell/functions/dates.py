"""Survey dates typed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def survey_date(c: Column) -> Column:
    """The first ten characters read as ``yyyy-MM-dd``; not a real date -> null.

    Spreadsheet day serials, blanks and trailing times other than the ten
    leading characters therefore give null or the date part respectively.
    """
    head = F.substring(c, 1, 10)
    return F.when(
        head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(head, "yyyy-MM-dd"),
    )


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def month_name(d: Column) -> Column:
    """English three-letter month abbreviation."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.get(names, F.month(d) - 1)


# English month abbreviations, January to December.
MONTH_ABBREVIATIONS = [
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
]
