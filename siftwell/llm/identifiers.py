"""Personal identifiers by rules, and by the contexts in which those found occur.

Rules find e-mail addresses, IP addresses, card numbers and phone numbers. The words
before them are patterns. A pattern is trusted as far as what it precedes is known to
be of one kind, and an unknown identifier as far as it follows trusted patterns. A few
rounds of scoring over that graph lead from the first identifiers to others that no
rule describes, such as phone numbers without a country code.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.session import materialise

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin within a run of digits, so each run is tried once.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# What an unknown identifier consists of, unless it is a number in groups: no space or mark that
# sets it off, some digit or at sign.
MARK = re.compile(r"[0-9@]")
BREAK = re.compile(r"[\s\"'=:<>()\[\],;]|$")
BREAKS = frozenset(" \t\r\n\"'=:<>()[],;")
# Numbers can be written in groups of digits, as in (017) 555 77 13.
GROUP = re.compile(r"\+?[0-9]+(?:[./-][0-9]+)*")
NEXT_GROUP = re.compile(r"(?:\)?[\x20-]\(?|\)|\()[0-9]+(?:[./-][0-9]+)*(?![./-]?\w|@)")
# No card or phone number has more; what goes on after that is another number.
MOST_DIGITS = 19
CONTEXT = re.compile(r"[^\W\d_]+|[:=#]")

Span = tuple[str, int, int]


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right, going from one at sign to the next."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """Everything that the rules find, by kind and place."""
    found = list(emails(text))
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append(("phone", *match.span()))
    return found


def with_groups(text: str, start: int, end: int, lowest: int, highest: int) -> tuple[int, int]:
    """The span of a number with the groups of digits that follow, and the brackets around any group."""
    if not GROUP.fullmatch(text, start, end):
        return start, end
    digits, is_open = sum(map(str.isdigit, text[start:end])), False
    if start > lowest and text[start - 1] == "(" and text[end : end + 1] == ")":
        start, is_open = start - 1, True
    first_end = end
    while group := NEXT_GROUP.match(text, end, highest):
        digits += sum(map(str.isdigit, group[0]))
        if digits > MOST_DIGITS or (")" in group[0]) > is_open:
            break
        is_open = "(" in group[0] or (is_open and ")" not in group[0])
        end = group.end()
    if end == first_end:
        return start + is_open, end
    return start, end + (is_open and end < highest and text[end] == ")")


def unknown_spans(text: str, known: list[Span], shortest: int, longest: int) -> Iterator[tuple[int, int]]:
    """Other strings with digits or at signs, and numbers in groups, that could identify someone."""
    taken = sorted((start, end) for _, start, end in known)
    mark, number = MARK.search(text), 0
    while mark:
        at = mark.start()
        while number < len(taken) and taken[number][1] <= at:
            number += 1
        if number < len(taken) and taken[number][0] <= at:
            mark = MARK.search(text, taken[number][1])
            continue
        lowest = taken[number - 1][1] if number else 0
        start = at
        while start > lowest and at - start <= longest and text[start - 1] not in BREAKS:
            start -= 1
        highest = taken[number][0] if number < len(taken) else len(text)
        end = min(BREAK.search(text, at).start(), highest)
        start, end = with_groups(text, start, end, lowest, highest)
        whole = text[start:end].rstrip(".!?-")
        if shortest <= len(whole) <= longest:
            yield start, start + len(whole)
        mark = MARK.search(text, end)


def context(text: str, start: int, reach: int) -> str:
    """The last two words or marks in the ``reach`` characters before ``start``, in small letters."""
    return " ".join(CONTEXT.findall(text[max(0, start - reach) : start].lower())[-2:])


def find_spans(shortest: int, longest: int, context_chars: int):
    """Find the spans of (row, doc_id, text), with their contexts; unknown ones have no kind."""
    names = ("kind", "start", "end", "value", "pattern")
    span = pa.struct(list(zip(names, (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(2):
                text = text.as_py() or ""
                known = rule_spans(text)
                spans = known + [(None, *ends) for ends in unknown_spans(text, known, shortest, longest)]
                found = [(k, s, e, text[s:e].lower(), context(text, s, context_chars)) for k, s, e in spans]
                rows.append([dict(zip(names, values, strict=True)) for values in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(rows, pa.list_(span))], names=["row", "doc_id", "spans"]
            )

    return find


def trusted_values(spans: DataFrame, rounds: int, least_known: int, least_trust: float) -> DataFrame:
    """Unknown values (pattern, value) with the ``kind`` that trusted patterns give them.

    Patterns count different values, so one that is copied often counts once.
    """
    edges = spans.filter("pattern != ''").select("pattern", "value", "kind").distinct()
    # Only patterns that precede several known values of a kind can come to be trusted.
    rich = edges.filter("kind is not null").groupBy("pattern", "kind").agg(F.count("*").alias("n_known"))
    rich = rich.filter(F.col("n_known") >= least_known).select("pattern", F.col("kind").alias("of"))
    graph = materialise(edges.join(rich, "pattern"))
    sure = F.when(F.col("kind") == F.col("of"), 1.0).when(F.col("kind").isNotNull(), 0.0)
    scores = graph.select("pattern", "value", "kind", "of", F.coalesce(sure, F.lit(0.0)).alias("score"))
    for _ in range(rounds):
        trust = scores.groupBy("pattern", "of").agg(F.avg("score").alias("trust"))
        believed = graph.join(trust, ["pattern", "of"])
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9)))))
        values = believed.groupBy("value", "of").agg((1 - doubt).alias("belief"))
        scores = materialise(
            believed.join(values, ["value", "of"]).select(
                "pattern", "value", "kind", "of", "trust", F.coalesce(sure, F.col("belief")).alias("score")
            )
        )
    good = scores.filter(F.col("kind").isNull() & (F.col("trust") >= least_trust) & (F.col("score") >= least_trust))
    return good.groupBy("pattern", "value").agg(F.max_by("of", F.struct("trust", "of")).alias("found"))


def find_identifiers(
    docs: DataFrame,
    rounds: int = 3,
    least_known: int = 5,
    least_trust: float = 0.8,
    shortest: int = 6,
    longest: int = 64,
    context_chars: int = 48,
) -> DataFrame:
    """Identifiers in the texts of ``docs`` (doc_id, text).

    Returns for each row doc_id, ``by_rule`` and ``by_context``: arrays of kind, start
    and end in code points (end exclusive), by kind as in ``KINDS``, then start.

    A pattern needs ``least_known`` different known values of a kind, and most of what it
    precedes must be of that kind, before it finds others. Those have ``shortest`` to
    ``longest`` characters; what the rules find can have any length. A pattern is the last
    two words of the ``context_chars`` characters before an identifier. Null and empty texts have no
    identifiers. Repeated rows are reported as often as they occur, and count once as
    evidence. An empty table gives an empty result. Other columns are ignored.
    """
    rows = materialise(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")
        ).mapInArrow(
            find_spans(shortest, longest, context_chars),
            "row long, doc_id long, spans array<struct<kind:string,start:bigint,end:bigint,value:string,pattern:string>>",
        )
    )
    spans = rows.select("row", F.inline("spans"))
    trusted = trusted_values(spans, rounds, least_known, least_trust)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("found"))
    more = (
        spans.filter("kind is null")
        .join(trusted, ["pattern", "value"])
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct(order.alias("order"), "start", "end", F.col("found").alias("kind")))).alias("more"))
    )

    def plain(spans: str):
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    nothing = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    by_rule = F.filter("spans", lambda s: s["kind"].isNotNull())
    return rows.withColumn("spans", by_rule).join(more, "row", "left").select(
        "doc_id", plain("spans").alias("by_rule"), F.coalesce(plain("more"), nothing).alias("by_context")
    )


def identifiers_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the places of the identifiers in all ``documents``."""
    found = find_identifiers(spark.read.parquet(f"{folder}/documents.parquet"))

    def of_kind(spans: str, kind: str):
        return F.filter(spans, lambda s: s["kind"] == kind)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of_kind("by_rule", kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    every = [F.array_sort(F.concat(of_kind("by_rule", kind), of_kind("by_context", kind))) for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(listed(F.col("by_rule")), 256).alias("base_sha256"), listed(F.concat(*every)).alias("spans")
    )
