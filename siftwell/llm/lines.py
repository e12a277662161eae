"""Near-duplicate lines by a segment-partition edit join, in DataFrame operations only.

If two lines differ by at most k edits and one of them is cut into k + 1 segments, at
least one segment occurs unchanged in the other, near its own place. So the hashes of
a line's segments, and of the few substrings where another line's segments could be,
lead to all candidates. A bit-parallel edit distance within a band of diagonals then
decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwell.llm.graph import components
from siftwell.session import materialise

# Hash buckets by which lines without any candidate are passed over early.
FILTER_BUCKETS = 1 << 20


def probes(lines: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """Keys of each line's segments, and of substrings that may be other lines' segments.

    A line looks for segments of lines that are as long or up to ``edits`` shorter.
    Substrings are taken where a segment can be if the edits on either side of it are
    as few as they must be for one of the segments. Returns line_hash, key and
    is_segment.
    """
    places = [
        (shorter, number, shift)
        for shorter in range(edits + 1)
        for number in range(edits + 1)
        for shift in range(max(-number, shorter - (edits - number)), min(number, shorter + (edits - number)) + 1)
    ]
    fields = ("shorter", "number", "shift")
    table = F.array(*(F.struct(*(F.lit(v).alias(f) for f, v in zip(fields, p, strict=True))) for p in places))
    parts = F.lit(edits + 1)
    # The longer segments come last.
    n_short = parts - F.col("length") % parts
    size = F.expr(f"length div {edits + 1}") + (F.col("number") >= n_short).cast("int")
    start = F.col("number") * F.expr(f"length div {edits + 1}") + F.greatest(F.lit(0), F.col("number") - n_short) + 1
    part = F.substr("line", (start + F.col("shift")).cast("int"), size.cast("int"))
    return (
        lines.select("line_hash", "line", F.inline(table))
        .withColumn("length", F.char_length("line") - F.col("shorter"))
        .filter(F.col("length") >= min_chars)
        .select(
            "line_hash",
            F.xxhash64(part, "length", "number").alias("key"),
            ((F.col("shorter") == 0) & (F.col("shift") == 0)).alias("is_segment"),
        )
    )


def banded_distance(left: Column, right: Column, edits: int) -> Column:
    """The edit distance of two strings if it is at most ``edits``, else a larger number.

    One pass over ``right`` keeps the differences between neighbouring cells of the
    distance table as bits, for the 2 * edits + 1 diagonals around the main one. The
    lengths must not differ by more than ``edits``.
    """
    width = 2 * edits + 1
    ones = F.lit((1 << width) - 1).cast("long")

    def named(value: Column, use) -> Column:
        """``use(value)``, computing the value once."""
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def column(chars: Column, state: Column, at: Column) -> Column:
        char = F.get(chars["b"], at)
        equal = [
            F.when(F.get(chars["a"], at + (bit - edits)) == char, F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit in range(width)
        ]
        up, down = state["up"], state["down"]

        def from_equal(same: Column) -> Column:
            sums = ((same.bitwiseAND(up) + up).bitwiseXOR(up)).bitwiseOR(same).bitwiseOR(down)
            return named(sums.bitwiseAND(ones), from_diagonal)

        def from_diagonal(diagonal: Column) -> Column:
            right_up = down.bitwiseOR(F.bitwise_not(diagonal.bitwiseOR(up))).bitwiseAND(ones)
            right_down = diagonal.bitwiseAND(up)
            moved = F.shiftright(diagonal, 1)
            return F.struct(
                right_down.bitwiseOR(F.bitwise_not(moved.bitwiseOR(right_up))).bitwiseAND(ones).alias("up"),
                moved.bitwiseAND(right_up).alias("down"),
                (state["distance"] + 1 - F.shiftright(diagonal, width - 1)).alias("distance"),
            )

        total = equal[0]
        for bits in equal[1:]:
            total = total + bits
        return named(total, from_equal)

    start = F.struct(
        F.lit(((1 << (edits + 1)) - 1) << edits).cast("long").alias("up"),
        F.lit(0).cast("long").alias("down"),
        F.lit(edits).cast("long").alias("distance"),
    )
    # The distance is known on the lowest diagonal; step up from there to the last cell.
    low = F.char_length(left) - F.char_length(right) + edits
    steps = F.lit((1 << (width - 1)) - 1) - (F.call_function("shiftleft", F.lit(1), low) - 1)

    def distance(chars: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.size(chars["b"]) - 1),
            start,
            lambda state, at: column(chars, state, at),
            lambda end: end["distance"]
            - F.bit_count(end["up"].bitwiseAND(steps))
            + F.bit_count(end["down"].bitwiseAND(steps)),
        )

    return named(F.struct(F.split(left, "").alias("a"), F.split(right, "").alias("b")), distance)


def common_start(left: Column, right: Column) -> Column:
    """How many characters two strings share from the start, found by halving steps."""

    def longer(found: Column, step: Column) -> Column:
        a, b = (F.substr(c, found + 1, step) for c in (left, right))
        return F.when((F.char_length(a) == step) & (a == b), found + step).otherwise(found)

    largest = F.floor(F.log2(F.char_length(left) + 1)).cast("int")
    steps = F.transform(F.sequence(largest, F.lit(0), F.lit(-1)), lambda n: F.call_function("shiftleft", F.lit(1), n))
    return F.aggregate(steps, F.lit(0), longer)


def within(left: Column, right: Column, edits: int) -> Column:
    """Whether two lines differ by at most ``edits`` edits.

    Most candidates that differ by more do so soon after their first difference, so a
    short piece from there rules them out. Cutting both to the same length adds at most
    as many edits again.
    """
    near_length = F.abs(F.char_length(left) - F.char_length(right)) <= edits
    start = common_start(left, right) + 1
    piece = F.lit(16 * (edits + 1))
    soon = F.levenshtein(F.substr(left, start, piece), F.substr(right, start, piece), 2 * edits) >= 0
    return F.when(near_length & soon, banded_distance(left, right, edits) <= edits).otherwise(F.lit(False))


def similar_lines(lines: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """Classes (node, component) of ``lines`` (line_hash, line), which may repeat.

    Only lines with a near copy are returned. In each set of lines that share a segment,
    all are held against one of them first; only those in other classes than that one
    then meet the others, and only similar pairs leave that join.
    """
    rows = probes(lines.distinct(), edits, min_chars)
    same = Window.partitionBy("key")
    segment_of = F.when(F.col("is_segment"), F.col("line_hash"))
    shared = materialise(
        rows.withColumns({"n": F.count("*").over(same), "first_line": F.min(segment_of).over(same)})
        .filter((F.col("n") > 1) & F.col("first_line").isNotNull())
        .drop("n")
    )
    wanted = shared.select("line_hash").distinct()
    bucket = F.pmod("line_hash", F.lit(FILTER_BUCKETS))
    # At most one row for each bucket, so this is small for any number of lines.
    some = F.broadcast(wanted.select(bucket.alias("bucket")).distinct())
    few = lines.withColumn("bucket", bucket).join(some, "bucket", "left_semi").select("line_hash", "line").distinct()
    texts = materialise(few.join(wanted, "line_hash"))

    links = materialise(
        shared.filter("line_hash != first_line")
        .select(F.col("line_hash").alias("a"), F.col("first_line").alias("b"))
        .distinct()
        .join(texts.toDF("a", "line_a"), "a")
        .join(texts.toDF("b", "line_b"), "b")
        .filter(within(F.col("line_a"), F.col("line_b"), edits))
        .select("a", "b")
    )
    classes = components(links).toDF("line_hash", "class")
    heads = classes.toDF("first_line", "first_class")
    placed = materialise(
        shared.join(texts, "line_hash")
        .join(classes, "line_hash", "left")
        .join(heads, "first_line", "left")
        .withColumn("class", F.coalesce("class", "line_hash"))
        .withColumn("is_apart", F.col("class") != F.coalesce("first_class", "first_line"))
        .select("key", "line_hash", "line", "is_segment", "class", "is_apart")
    )
    x, y = placed.filter("is_apart").alias("x"), placed.alias("y")
    rest = x.join(
        y,
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.class") != F.col("y.class"))
        & (F.col("x.is_segment") | F.col("y.is_segment"))
        & within(F.col("x.line"), F.col("y.line"), edits),
    )
    rest = rest.select(F.col("x.line_hash").alias("a"), F.col("y.line_hash").alias("b"))
    return components(materialise(links.union(rest)))


def repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 30) -> DataFrame:
    """Lines of ``docs`` (doc_id, text) that repeat another line, up to ``edits`` edits.

    Of all lines that are equal, or joined by chains of near copies, the one in the
    smallest doc_id stays, and there the first. Returns one row for each document with
    other such lines: doc_id, ``text_hash`` and ``repeats``, an array of the line's
    number (from 0) and the ``kept_in`` doc_id.

    Lines end at line feeds. Those of fewer than ``min_chars`` characters repeat only
    equal lines, and blank ones never count. Null and empty texts have no lines to repeat. Rows with the same
    doc_id and text are one document. A null doc_id counts as larger than all others.
    An empty table gives an empty result. Other columns are ignored.
    """
    each = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.posexplode(F.split("text", "\n")).alias("number", "line"),
    ).filter(F.col("line").rlike(r"\S"))
    line_hash = F.xxhash64("line").alias("line_hash")
    places = materialise(each.select("doc_id", "text_hash", "number", line_hash))
    lines = each.filter(F.char_length("line") >= min_chars).select(line_hash, "line")
    classes = similar_lines(lines, edits, min_chars).toDF("line_hash", "class")
    placed = materialise(
        places.join(classes, "line_hash", "left").withColumn("class", F.coalesce("class", "line_hash")).drop("line_hash")
    )
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash", "number")
    kept = placed.groupBy("class").agg(F.min(place).alias("kept"), F.count("*").alias("n")).filter("n > 1")
    return (
        placed.join(kept, "class")
        .filter(place != F.col("kept"))
        .select("doc_id", "text_hash", F.struct("number", F.col("kept.doc_id").alias("kept_in")).alias("repeat"))
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_set("repeat")).alias("repeats"))
    )


def without_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """``docs`` with the lines in ``repeats`` taken out of their texts.

    Documents that lose all their lines go; others stay, with all their columns.
    """
    gone = repeats.select(
        F.col("doc_id").alias("of"), "text_hash", F.transform("repeats", lambda r: r["number"]).alias("numbers")
    )
    rows = docs.select(F.struct(*docs.columns).alias("document"))
    text = F.col("document.text")
    joined = rows.join(
        gone,
        F.col("document.doc_id").eqNullSafe(F.col("of")) & (F.xxhash64(text) == F.col("text_hash")),
        "left",
    )
    lines = F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains("numbers", at))
    left = F.when(F.col("numbers").isNull(), text).otherwise(F.array_join(lines, "\n"))
    return (
        joined.withColumn("left", left)
        .filter(F.col("numbers").isNull() | (F.trim("left") != ""))
        .select(*(F.col("left").alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))
    )


def documents_with_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The repeated lines of all ``documents``."""
    return repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
