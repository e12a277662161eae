"""Harmonise questionnaire variants so their exports stack by column name.

Each export of a form variant carries a header prefix, its own choice codes
and sometimes shifted question names. The helpers here rewrite headers and
answers in one projection each, then :func:`consolidate` stacks the variants.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import col, select_renamed

# Export headers that name system columns, and their harmonised names.
SYSTEM_RENAMES = {
    "_uuid": "uuid",
    "_index": "index",
    "NO": "number",
    "row_index": "index",
    "export_no": "number",
}

# Choice separator in raw indicator headers and in harmonised ones.
RAW_CHOICE_SEP = "__"
CHOICE_SEP = "."

# Household form prefixes per variant.
HOUSEHOLD_PREFIXES = {"common": "Comm_HH_", "cholera": "Chol_HH_"}

# Recoded choices of the household question adapt_lack, per variant.
ADAPT_LACK_RECODES = {
    "common": {
        "surface_water_other": "less_preferred_drinking",
        "surface_water": "surface_drinking",
        "untreated": "less_preferred_other",
        "other_surface": "surface_other",
    },
    "cholera": {
        "further": "further_source",
        "dangerous": "dangerous_source",
    },
}

# Shifted question names in the cholera key informant form and their real names.
KI_CHOLERA_RENAMES = {
    "w_watersmell": "w_waterneeds",
    "w_waterquality_what": "w_watersmell",
    "w_waterquality_what_list": "w_waterquality_what",
}


@dataclass(frozen=True)
class VariantSpec:
    """How one form variant is harmonised."""

    tool: str
    prefix: str | None = None
    renames: Mapping[str, str] = field(default_factory=dict)
    recodes: Mapping[str, Mapping[str, str]] = field(default_factory=dict)


HOUSEHOLD_VARIANTS = {
    "cholera": VariantSpec(
        "cholera", HOUSEHOLD_PREFIXES["cholera"], recodes={"adapt_lack": ADAPT_LACK_RECODES["cholera"]}
    ),
    "common": VariantSpec(
        "common", HOUSEHOLD_PREFIXES["common"], recodes={"adapt_lack": ADAPT_LACK_RECODES["common"]}
    ),
}

KEY_INFORMANT_VARIANTS = {
    "cholera": VariantSpec("cholera", None, renames=KI_CHOLERA_RENAMES),
    "common": VariantSpec("common", None),
}


def header_rename(name: str, prefix: str | None, sep_from: str, sep_to: str) -> str:
    if prefix and name.startswith(prefix):
        name = name[len(prefix):]
    return name.replace(sep_from, sep_to) if sep_from != sep_to else name


def normalise_headers(
    df: DataFrame, prefix: str | None, sep_from: str = RAW_CHOICE_SEP, sep_to: str = CHOICE_SEP
) -> DataFrame:
    """Strip a leading form prefix and rewrite the choice separator in headers."""
    return select_renamed(df, [header_rename(c, prefix, sep_from, sep_to) for c in df.columns])


def renamed_headers(columns: list[str], mapping: Mapping[str, str], sep: str) -> list[str]:
    """New headers for a simultaneous rename; indicators follow their question."""
    out = []
    for name in columns:
        if name in mapping:
            out.append(mapping[name])
            continue
        new = name
        for old, target in mapping.items():
            if name.startswith(old + sep):
                new = target + name[len(old):]
                break
        out.append(new)
    return out


def rename_questions(df: DataFrame, mapping: Mapping[str, str], sep: str = CHOICE_SEP) -> DataFrame:
    """Rename columns all at once, skipping names the table lacks.

    A name renamed away can be the target of another rename (``b -> c`` while
    ``a -> b``). Indicator headers ``question<sep>choice`` follow their
    question. Two equal headers in the result are an error.
    """
    names = renamed_headers(df.columns, mapping, sep)
    if len(set(names)) != len(names):
        dup = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"renaming gives repeated headers: {dup}")
    return select_renamed(df, names)


def recode_tokens(answer: Column, mapping: Mapping[str, str]) -> Column:
    """Replace whole space-separated tokens; tokens are re-joined by one space."""

    def swap(token: Column) -> Column:
        out = None
        for old, new in mapping.items():
            out = F.when(token == old, F.lit(new)) if out is None else out.when(token == old, F.lit(new))
        return token if out is None else out.otherwise(token)

    tokens = F.filter(F.split(answer, r"\s+"), lambda t: t != "")
    return F.array_join(F.transform(tokens, swap), " ")


def recode_choices(
    df: DataFrame, question: str, mapping: Mapping[str, str], sep: str = CHOICE_SEP
) -> DataFrame:
    """Rename choice codes of one question in its answers and indicator headers.

    A null answer stays null and a blank one becomes ``''``.
    """
    indicator = {f"{question}{sep}{old}": f"{question}{sep}{new}" for old, new in mapping.items()}
    out = []
    for name in df.columns:
        if name == question:
            out.append(recode_tokens(col(name), mapping).alias(name))
        else:
            out.append(col(name).alias(indicator.get(name, name)))
    return df.select(out)


def harmonise_variant(df: DataFrame, spec: VariantSpec, raw_sep: str = RAW_CHOICE_SEP) -> DataFrame:
    """Prefix removal, separator, system and question renames, choice recodes."""
    out = normalise_headers(df, spec.prefix, raw_sep, CHOICE_SEP)
    renames = {k: v for k, v in SYSTEM_RENAMES.items() if k in out.columns}
    renames.update(spec.renames)
    out = rename_questions(out, renames, CHOICE_SEP)
    for question, mapping in spec.recodes.items():
        if question in out.columns:
            out = recode_choices(out, question, mapping, CHOICE_SEP)
    return out


def add_tool(df: DataFrame, tool: str, after: str = "date_survey") -> DataFrame:
    """Insert ``tool`` and the 0/1 ``tool_cholera`` after the survey date."""
    flag = F.lit(1 if tool == "cholera" else 0).cast("int")
    cols = []
    for name in df.columns:
        cols.append(col(name))
        if name == after:
            cols += [F.lit(tool).alias("tool"), flag.alias("tool_cholera")]
    if after not in df.columns:
        cols += [F.lit(tool).alias("tool"), flag.alias("tool_cholera")]
    return df.select(cols)


def consolidate(sources: list[tuple[VariantSpec, DataFrame]]) -> DataFrame:
    """Harmonise each variant and stack them in the given order, padding nulls."""
    if not sources:
        raise ValueError("no export to consolidate")
    out = None
    for spec, df in sources:
        part = add_tool(harmonise_variant(df, spec), spec.tool)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def drop_empty_columns_report(df: DataFrame) -> DataFrame:
    """One row per column: its non-null count and whether it is kept.

    ``''`` and ``'NA'`` count as values. A single aggregate scans the table once.
    """
    counts = df.agg(*[F.count(col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column"), F.lit(i).alias("pos"), F.col(f"c{i}").alias("n_values"))
                for i, c in enumerate(df.columns)
            ]
        )
    )
    return counts.select(stacked).select(
        "column", "n_values", (F.col("n_values") > 0).alias("kept"), "pos"
    )


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Remove the columns that are null in every row (one aggregate, collected)."""
    row = df.agg(*[F.count(col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    keep = [c for i, c in enumerate(df.columns) if row[f"c{i}"] > 0]
    return df.select([col(c) for c in keep])


def column_coverage(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Which source carries each column, and how many values it holds there.

    ``sources`` maps a source name to its harmonised export. The result has a
    row per header present anywhere, ``in_<name>`` flags and ``n_<name>``
    counts (null when the header is absent).
    """
    out = None
    for name, df in sources.items():
        counts = drop_empty_columns_report(df).select(
            "column", F.lit(True).alias(f"in_{name}"), F.col("n_values").alias(f"n_{name}")
        )
        out = counts if out is None else out.join(counts, on="column", how="full")
    flags = [F.coalesce(F.col(f"in_{n}"), F.lit(False)).alias(f"in_{n}") for n in sources]
    return out.select("column", *flags, *[F.col(f"n_{n}") for n in sources])
