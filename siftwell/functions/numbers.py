"""Numbers typed as text: parsing, digit scripts, rounding and display.

Spark's own casts accept ``'1d'`` and ``'NaN'``, so answers are checked
against a decimal pattern before they are cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from siftwell.functions.columns import strip

# A plain decimal number with an optional exponent, as a form answer holds it, perhaps between white space.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A plain decimal without exponent: sign, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Arabic-Indic digits U+0660..U+0669 and Persian digits U+06F0..U+06F9, in
# order 0-9, and the ASCII digits they stand for.
ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"
PERSIAN_DIGITS = "۰۱۲۳۴۵۶۷۸۹"
ASCII_DIGITS = "0123456789"


def to_number(c: Column) -> Column:
    """Read an answer as a double; anything that is not a decimal is null.

    White space around the number is ignored (``' 5 '`` is 5), ``'4.0'`` and
    ``'05'`` are numbers, words, ``'NA'``, blanks and other digit scripts are
    not.
    """
    # The cast ignores white space too, so that no answer is copied without it first.
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def typed_number(c: Column) -> Column:
    """Read a count typed in any digit script as a double; other text is null.

    Only a sign, digits and a fraction make a number, so ``'1e3'`` and ``'1.'`` are text.
    """
    s = strip(ascii_digits(c))
    return F.when(s.rlike(r"^[+-]?[0-9]+([.][0-9]+)?$"), s.try_cast("double"))


def ascii_digits(c: Column) -> Column:
    """Replace Arabic-Indic and Persian digits by ASCII digits."""
    return F.translate(c, ARABIC_INDIC_DIGITS + PERSIAN_DIGITS, ASCII_DIGITS * 2)


def plain_text(x: Column, places: int = 4) -> Column:
    """Render a double in plain notation, half-to-even rounded to ``places``.

    No exponent and no grouping; trailing fraction zeros and a trailing point
    are dropped, so 12.5 gives ``'12.5'`` and 5.0 gives ``'5'``.
    """
    d = F.bround(x, places).try_cast(f"decimal(38,{places})")
    s = d.cast("string")
    s = F.when(s.contains("."), F.regexp_replace(s, r"\.?0+$", "")).otherwise(s)
    return F.when(s == "-0", F.lit("0")).otherwise(s)


def normalise_digits(c: Column) -> Column:
    """Turn an answer typed in any digit script into a plain number text.

    The digits are mapped to ASCII and white space trimmed; if the result is a
    decimal number it is rendered without trailing fraction zeros (``'۱٢'`` ->
    ``'12'``, ``'4.0'`` -> ``'4'``). Anything else keeps its original text.
    """
    s = strip(ascii_digits(c))
    as_decimal = F.when(s.rlike(PLAIN_DECIMAL_PATTERN), s)
    digits_only = F.regexp_replace(as_decimal, r"^\+", "")
    sign = F.when(digits_only.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(digits_only, r"^-", "")
    body = F.when(body.startswith("."), F.concat(F.lit("0"), body)).otherwise(body)
    int_part = F.regexp_replace(F.split_part(body, F.lit("."), F.lit(1)), r"^0+(?=[0-9])", "")
    frac = F.regexp_replace(F.split_part(body, F.lit("."), F.lit(2)), r"0+$", "")
    number = F.when(frac == "", int_part).otherwise(F.concat(int_part, F.lit("."), frac))
    is_zero = F.regexp_replace(number, r"[0.]", "") == ""
    rendered = F.when(is_zero, F.lit("0")).otherwise(F.concat(sign, number))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        as_decimal.isNotNull(), rendered
    ).otherwise(c)


def localise_digits(x: Column, places: int = 4) -> Column:
    """Render a number in Arabic-Indic digits; sign and decimal point stay."""
    return F.translate(plain_text(x, places), ASCII_DIGITS, ARABIC_INDIC_DIGITS)
