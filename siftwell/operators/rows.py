"""Row identity and duplicates: ids, duplicate flags, latest submission.

Repeated uuids are handled with aggregates (which combine map-side) and joins
on the unique ``id`` rather than windows over ``uuid``, so one uuid holding a
large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import col
from siftwell.operators.numbering import first_columns, number_by_range

DELETION_ISSUE = "Duplicate survey"

# Deletion log columns and the submission columns they come from.
DELETION_LOG = [
    ("uuid", "uuid"),
    ("agency", "g_enum_agency"),
    ("enum_firstname", "g_enum_name"),
    ("enum_lastname", "g_enum_last_name"),
    ("area", "g_sub_district"),
]


def assign_row_id(df: DataFrame, tool_order: list[str] | None = None, key: str = "index") -> DataFrame:
    """Number consolidated rows 1..n: tools in ``tool_order``, then by ``key``.

    ``key`` is the export row number: digits are ordered as a number of any length, and
    whatever is not all digits comes last. Rows sharing it are ordered by uuid, then by its
    text, and exact copies take their ids in any order. The numbering runs in parallel and
    does not depend on how the input is partitioned.
    """
    order = tool_order or ["cholera", "common"]
    rank = None
    for i, tool in enumerate(order):
        cond = F.col("tool") == tool
        rank = F.when(cond, F.lit(i)) if rank is None else rank.when(cond, F.lit(i))
    rank = rank.otherwise(F.lit(len(order)))
    # Without leading zeros, the longer of two numbers is the greater one.
    digits = F.when(col(key).rlike(r"^[0-9]+$"), F.regexp_replace(col(key), "^0+", ""))
    keys = [rank, digits.isNull(), F.length(digits), digits, F.col("uuid"), col(key)]
    numbered = number_by_range(df, keys, name="id")
    return first_columns(numbered, ["id", "uuid"])


def uuid_counts(df: DataFrame, key: str = "uuid") -> DataFrame:
    return df.groupBy(col(key).alias(key)).agg(F.count(F.lit(1)).alias("n"))


def flag_duplicates(df: DataFrame, key: str = "uuid") -> DataFrame:
    """Add ``n`` (rows sharing the key) and ``duplicate`` (n > 1)."""
    counts = uuid_counts(df, key)
    return df.join(counts, on=key, how="left").withColumn("duplicate", F.col("n") > 1)


def latest_per_key(df: DataFrame, key: str = "uuid", order: str = "end") -> DataFrame:
    """The id of the row kept per key: greatest ``order`` text, null last, lowest id."""
    best = F.max(
        F.struct(
            col(order).isNotNull().alias("has"),
            col(order).alias("value"),
            (-F.col("id")).alias("neg_id"),
        )
    )
    return df.groupBy(col(key).alias(key)).agg(best.alias("best")).select(
        key, (-F.col("best.neg_id")).alias("id"), F.col("best.value").alias(order)
    )


def keep_latest(df: DataFrame, key: str = "uuid", order: str = "end", ties: str = "first") -> DataFrame:
    """Keep the row closed last per key.

    ``ties='first'`` keeps the lowest id among rows tied on ``order``;
    ``ties='keep'`` keeps every tied row.
    """
    if ties == "first":
        winners = latest_per_key(df, key, order).select("id")
        return df.join(winners, on="id", how="left_semi")
    if ties == "keep":
        best = df.groupBy(col(key).alias(key)).agg(
            F.max(F.struct(col(order).isNotNull().alias("has"), col(order).alias("value"))).alias("best")
        )
        joined = df.join(best, on=key, how="inner")
        tied = (col(order).isNotNull() == F.col("best.has")) & col(order).eqNullSafe(F.col("best.value"))
        return joined.filter(tied).drop("best").select([col(c) for c in df.columns])
    raise ValueError(f"unknown ties rule: {ties}")


def deletion_log(removed: DataFrame, issue: str = DELETION_ISSUE) -> DataFrame:
    cols = [F.col("id")] + [
        (col(src) if src in removed.columns else F.lit(None).cast("string")).alias(dst)
        for dst, src in DELETION_LOG
    ]
    return removed.select(*cols, F.lit(issue).alias("issue"))


def mark_latest(df: DataFrame, key: str = "uuid", order: str = "end") -> DataFrame:
    """Every row plus boolean ``__kept``: it is the latest of its key."""
    winners = latest_per_key(df, key, order).select("id", F.lit(True).alias("__kept"))
    marked = df.join(winners, on="id", how="left")
    return marked.withColumn("__kept", F.coalesce(F.col("__kept"), F.lit(False)))


def split_marked(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows, deletion log) from the output of :func:`mark_latest`."""
    columns = [c for c in marked.columns if c != "__kept"]
    kept = marked.filter(F.col("__kept")).select([col(c) for c in columns])
    return kept, deletion_log(marked.filter(~F.col("__kept")))


def deduplicate(df: DataFrame, key: str = "uuid", order: str = "end") -> tuple[DataFrame, DataFrame]:
    """(kept rows, deletion log of every other row) keeping the latest per key.

    The winner per key comes from an aggregate (combined map-side, so a key
    holding many rows never lands whole in one task) joined back on ``id``.
    """
    return split_marked(mark_latest(df, key, order))


def drop_deleted(df: DataFrame, deletions: DataFrame, key: str = "uuid") -> DataFrame:
    """``df`` without the rows that a saved deletion log removed.

    Ids number the rows of certain exports. A ``ValueError`` is raised if an id of the log
    belongs to another interview here, or if a repeated interview is left: the exports have
    changed since, and the log must be made again.
    """
    gone = deletions.select("id", col(key).alias("__gone"))
    rows = df.select("id", col(key).alias("__key")).join(gone, "id", "full")
    stray = rows.filter(F.col("__gone").isNotNull() & ~F.col("__gone").eqNullSafe(F.col("__key")))
    repeated = rows.filter(F.col("__gone").isNull()).groupBy("__key").count().filter("count > 1")
    if not stray.select("id").union(repeated.select("count")).isEmpty():
        raise ValueError("the deletion log was made for other exports")
    return df.join(gone, "id", "left_anti")


def delete_rows(df: DataFrame, ids: DataFrame, key: str = "uuid") -> tuple[DataFrame, DataFrame]:
    """Remove rows by id and log them as duplicates.

    Every id must belong to a group of rows sharing ``key``; otherwise a
    ``ValueError`` is raised before anything is returned.
    """
    wanted = ids.select(F.col("id").cast("long").alias("id")).distinct()
    in_groups = flag_duplicates(df.select("id", col(key).alias(key)), key).filter("duplicate").select("id")
    stray = wanted.join(in_groups, on="id", how="left_anti")
    if not stray.isEmpty():
        some = [r.id for r in stray.limit(20).collect()]
        raise ValueError(f"{stray.count()} ids not in a duplicate group, among them {some}")
    kept = df.join(wanted, on="id", how="left_anti")
    removed = df.join(wanted, on="id", how="left_semi")
    return kept, deletion_log(removed)


def first_per_key(df: DataFrame, key: str, order: str, columns: list[str] | None = None) -> DataFrame:
    """The whole row with the smallest ``order`` per ``key`` (an aggregate, not a window)."""
    rest = [c for c in (columns or df.columns) if c not in (key, order)]
    best = F.min(F.struct(col(order).alias(order), *[col(c).alias(c) for c in rest]))
    return df.groupBy(col(key).alias(key)).agg(best.alias("__row")).select(
        key, F.col(f"__row.{order}").alias(order), *[F.col("__row").getField(c).alias(c) for c in rest]
    )
