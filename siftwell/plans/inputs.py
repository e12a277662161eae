"""The consolidated inputs every job starts from.

``consolidate_households`` and ``consolidate_key_informants`` stack the two form variants of
each questionnaire, harmonise their headers and answers, and number the rows.

Rows have some hundred columns, so moving them between tasks costs more than all else. Jobs
number and choose rows by a few columns, and then join them to the whole rows once
(:func:`whole_rows`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.columns import col
from siftwell.operators.harmonise import (
    ADAPT_LACK_RECODES,
    HOUSEHOLD_PREFIXES,
    HOUSEHOLD_VARIANTS,
    KEY_INFORMANT_VARIANTS,
    KI_CHOLERA_RENAMES,
    VariantSpec,
    consolidate,
    recode_tokens,
)
from siftwell.operators.forms import merge_forms, question_kind, strip_prefixes
from siftwell.operators.rows import DELETION_LOG, assign_row_id, deduplicate, keep_latest
from siftwell.sources import tables
from siftwell.sources.tables import ROW

VARIANT_ORDER = ["cholera", "common"]
HOUSEHOLD_FORMS = ["hh_cholera", "hh_common"]
KEY_INFORMANT_FORMS = ["ki_cholera", "ki_common"]


def consolidate_households(spark: SparkSession, folder: str, named_rows: bool = False) -> DataFrame:
    """Cholera then common household exports, harmonised and stacked."""
    return consolidate(
        [(HOUSEHOLD_VARIANTS[v], tables.read_export(spark, folder, tables.HOUSEHOLD_EXPORTS[v], named_rows)) for v in VARIANT_ORDER]
    )


def consolidate_key_informants(spark: SparkSession, folder: str, named_rows: bool = False) -> DataFrame:
    """Cholera then common key informant exports, harmonised and stacked."""
    return consolidate(
        [(KEY_INFORMANT_VARIANTS[v], tables.read_export(spark, folder, tables.KEY_INFORMANT_EXPORTS[v], named_rows)) for v in VARIANT_ORDER]
    )


def number(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``id`` 1..n of the rows of ``df``, and those columns alone."""
    # Numbering writes its rows: leave out what is not asked for before, not after.
    needed = dict.fromkeys(["uuid", "tool", "index", *columns])
    return assign_row_id(df.select(*map(col, needed)), VARIANT_ORDER).select("id", *map(col, columns))


def whole_rows(exports: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``exports`` that ``chosen`` names by ``ROW``, with its ``id`` and what else it adds."""
    added = [name for name in chosen.columns if name not in exports.columns]
    # Hashing the few columns of the chosen rows spares a sort of the whole ones.
    joined = exports.join(chosen.select(ROW, *map(col, added)).hint("shuffle_hash"), ROW)
    first = ["id", "uuid"]
    return joined.select(*map(col, first), *[col(name) for name in (*exports.columns, *added) if name not in (*first, ROW)])


def latest_rows(exports: DataFrame) -> DataFrame:
    """The latest row of each interview by ``ROW`` and ``id``, without a log of the others."""
    return keep_latest(number(exports, ["uuid", "end", ROW])).select("id", "uuid", ROW)


def latest(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(the latest row of each interview by ``ROW`` and ``id``, the deletion log of the others)."""
    logged = [name for _, name in DELETION_LOG if name in exports.columns]
    kept, deletions = deduplicate(number(exports, [*logged, "end", ROW]))
    return kept.select("id", "uuid", ROW), deletions


def households(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """H: consolidated household rows with ``id`` 1..n, all columns or some."""
    if columns is not None:
        return number(consolidate_households(spark, folder), columns)
    exports = consolidate_households(spark, folder, named_rows=True)
    return whole_rows(exports, number(exports, [ROW]))


def latest_households(spark: SparkSession, folder: str) -> DataFrame:
    """The latest row of each household interview, with the ``id`` it has in H."""
    exports = consolidate_households(spark, folder, named_rows=True)
    return whole_rows(exports, latest_rows(exports))


def household_forms(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Merged household questions and choices (cholera definitions first)."""
    return merge_forms(
        tables.read_form(spark, folder),
        tables.read_choices(spark, folder),
        HOUSEHOLD_FORMS,
        prefixes=list(HOUSEHOLD_PREFIXES.values()),
        recodes={
            "hh_cholera": {"adapt_lack": ADAPT_LACK_RECODES["cholera"]},
            "hh_common": {"adapt_lack": ADAPT_LACK_RECODES["common"]},
        },
    )


def key_informant_forms(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Merged key informant questions and choices, shifted names repaired."""
    return merge_forms(
        tables.read_form(spark, folder),
        tables.read_choices(spark, folder),
        KEY_INFORMANT_FORMS,
        renames={"ki_cholera": KI_CHOLERA_RENAMES},
    )


def offered_choices(
    spark: SparkSession, folder: str, exports: Mapping[str, str], variants: Mapping[str, VariantSpec]
) -> DataFrame:
    """What each questionnaire lets people choose: tool, question, kind, choice.

    Questions and codes are named as in the consolidated exports.
    """
    questions, choices = tables.read_form(spark, folder), tables.read_choices(spark, folder)
    parts = []
    for variant, spec in variants.items():
        form = F.col("form") == exports[variant]
        name = strip_prefixes(F.col("name"), [spec.prefix]) if spec.prefix else F.col("name")
        for old, new in spec.renames.items():
            name = F.when(F.col("name") == old, new).otherwise(name)
        asked = question_kind(questions.filter(form)).filter(F.col("kind").startswith("select_")).select(name.alias("question"), "kind", "list_name")
        codes = choices.filter(form).select("list_name", F.col("name").alias("choice")).distinct()
        choice = F.col("choice")
        for question, mapping in spec.recodes.items():
            choice = F.when(F.col("question") == question, recode_tokens(F.col("choice"), mapping)).otherwise(choice)
        parts.append(asked.join(codes, "list_name").select(F.lit(spec.tool).alias("tool"), "question", "kind", choice.alias("choice")))
    return reduce(DataFrame.unionByName, parts)


def household_choices(spark: SparkSession, folder: str) -> DataFrame:
    return offered_choices(spark, folder, tables.HOUSEHOLD_EXPORTS, HOUSEHOLD_VARIANTS)


def key_informant_choices(spark: SparkSession, folder: str) -> DataFrame:
    return offered_choices(spark, folder, tables.KEY_INFORMANT_EXPORTS, KEY_INFORMANT_VARIANTS)
