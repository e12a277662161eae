"""Form tables: merged questionnaires, select catalogues and indicator columns.

Forms and choice lists have a fixed size (a few hundred rows), so they are
small dimensions: the operators that turn them into column lists collect
them, while everything applied to submissions stays a single projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.columns import col, is_blank, is_empty
from siftwell.operators.harmonise import CHOICE_SEP, recode_tokens

PLACE_QUESTIONS = ("g_governorate", "g_district", "g_sub_district")
# Labels that mark the "other" choice of a list, in English and Arabic.
OTHER_LABELS_EN = ("Other", "other")
OTHER_LABEL_AR = "أخرى"


def _first_per_name(rows: DataFrame, keys: list[str], form_order: list[str]) -> DataFrame:
    rank = F.array_position(F.array(*[F.lit(f) for f in form_order]), F.col("form"))
    staged = rows.filter(F.col("form").isin(form_order)).withColumn("__rank", rank)
    # Form tables are small and fixed in size, so ordered windows over them are cheap.
    first = Window.partitionBy(*keys).orderBy("__rank", "row_no")
    kept = staged.withColumn("__n", F.row_number().over(first)).filter("__n = 1")
    order = Window.orderBy("__rank", "row_no")
    return kept.withColumn("ord", F.row_number().over(order).cast("long")).drop("__n", "__rank")


def strip_prefixes(c, prefixes: Sequence[str]):
    pattern = "|".join(prefixes)
    return F.regexp_replace(c, f"^({pattern})", "")


def merge_forms(
    questions: DataFrame,
    choices: DataFrame,
    forms: list[str],
    prefixes: Sequence[str] = (),
    renames: Mapping[str, Mapping[str, str]] | None = None,
    recodes: Mapping[str, Mapping[str, Mapping[str, str]]] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Union form variants; the first definition of a question or choice wins.

    ``forms`` lists the variants in priority order. Names lose a leading
    prefix (also inside skip logic), ``renames`` maps form -> {old: new}
    question names, and ``recodes`` maps form -> {question: {old: new}} choice
    codes applied to the list that question uses in that form.
    """
    name = F.col("name")
    relevant = F.col("relevant")
    if prefixes:
        name = strip_prefixes(name, prefixes)
        relevant = F.regexp_replace(relevant, "|".join(prefixes), "")
    q = questions.select("form", "row_no", "type", name.alias("name"), "label_english", "label_arabic", relevant.alias("relevant"), "required")
    for form, mapping in (renames or {}).items():
        new = None
        for old, target in mapping.items():
            cond = (F.col("form") == form) & (F.col("name") == old)
            new = F.when(cond, F.lit(target)) if new is None else new.when(cond, F.lit(target))
        if new is not None:
            q = q.withColumn("name", new.otherwise(F.col("name")))
        refs = F.col("relevant")
        for old, target in mapping.items():
            refs = F.regexp_replace(refs, r"\$\{" + old + r"\}", "\\${" + target + "}")
        q = q.withColumn("relevant", F.when(F.col("form") == form, refs).otherwise(F.col("relevant")))
    merged_q = _first_per_name(q, ["name"], forms).select(
        "ord", "form", "row_no", "type", "name", "label_english", "label_arabic", "relevant", "required"
    )
    c = choices.select("form", "row_no", "list_name", "name", "label_english", "label_arabic")
    for form, per_question in (recodes or {}).items():
        for question, mapping in per_question.items():
            lists = q.filter((F.col("form") == form) & (F.col("name") == question)).select(
                F.trim(F.expr("substr(type, instr(type, ' ') + 1)")).alias("__list")
            )
            c = c.join(lists.withColumn("__hit", F.lit(True)), c["list_name"] == F.col("__list"), "left")
            hit = (F.col("form") == form) & F.col("__hit").isNotNull()
            c = c.withColumn("name", F.when(hit, recode_tokens(F.col("name"), mapping)).otherwise(F.col("name"))).drop("__list", "__hit")
    merged_c = _first_per_name(c, ["list_name", "name"], forms).select(
        "ord", "form", "row_no", "list_name", "name", "label_english", "label_arabic"
    )
    return merged_q, merged_c


def question_kind(form: DataFrame) -> DataFrame:
    """Split ``type`` at its first blank into kind and list name."""
    kind = F.split_part(F.col("type"), F.lit(" "), F.lit(1))
    rest = F.when(F.instr("type", " ") > 0, F.trim(F.expr("substr(type, instr(type, ' ') + 1)")))
    return form.withColumn("kind", kind).withColumn("list_name", rest)


def select_catalog(form: DataFrame, choices: DataFrame) -> DataFrame:
    """One row per select question with its ordered codes and labels."""
    sel = question_kind(form).filter(F.col("kind").startswith("select_one") | F.col("kind").startswith("select_multiple"))
    lists = choices.groupBy("list_name").agg(
        F.sort_array(F.collect_list(F.struct("ord", "name", "label_english", "label_arabic"))).alias("__c")
    )
    joined = sel.select("name", "kind", "list_name").join(lists, on="list_name", how="inner")
    return joined.select(
        "name", "kind", "list_name",
        F.transform("__c", lambda x: x["name"]).alias("codes"),
        F.transform("__c", lambda x: x["label_english"]).alias("labels_english"),
        F.transform("__c", lambda x: x["label_arabic"]).alias("labels_arabic"),
    )


def allowed_values(catalog: DataFrame) -> DataFrame:
    """Valid answers as (question, 1-based position, value) rows."""
    return catalog.select(F.col("name").alias("question"), F.posexplode("codes").alias("pos", "value")).select(
        "question", (F.col("pos") + 1).cast("int").alias("position"), "value"
    )


def allowed_values_wide(catalog: DataFrame) -> DataFrame:
    """One null-padded column of valid answers per question (drop-down lists)."""
    long = allowed_values(catalog)
    names = [r.question for r in catalog.select(F.col("name").alias("question")).orderBy("question").collect()]
    return long.groupBy("position").pivot("question", names).agg(F.first("value")).orderBy("position")


def chosen_codes(answer: Column) -> Column:
    """The codes of an answer, null if unanswered."""
    return F.when(~is_blank(answer), F.split(answer, r"\s+"))


def indicator(codes: Column, code: str) -> Column:
    """1 when ``code`` is one of the ``codes`` chosen, 0 if not, null if unanswered."""
    return F.array_contains(codes, F.lit(code)).cast("int")


def expand_choices(
    df: DataFrame,
    catalog_rows: Sequence[tuple[str, Sequence[str]]],
    skip: Sequence[str] = PLACE_QUESTIONS,
    sep: str = CHOICE_SEP,
    refresh: bool = False,
) -> DataFrame:
    """Add ``question<sep>choice`` 0/1 columns for every declared choice.

    ``catalog_rows`` holds (question, codes) pairs, as collected from the
    select catalogue. Existing indicators are kept, or with ``refresh`` follow their
    answer, also those of choices that the catalogue lacks; new ones are placed right after their question.
    """
    codes = {q: list(c) for q, c in catalog_rows if q in df.columns and q not in skip}
    # Take each answer apart once, not once per choice.
    chosen = {q: f"__chosen{at}" for at, q in enumerate(codes)}
    existing = set(df.columns)
    out = []
    added = set()
    for name in df.columns:
        question, _, choice = name.partition(sep)
        if refresh and choice and question in codes:
            out.append(indicator(F.col(chosen[question]), choice).alias(name))
            continue
        out.append(col(name))
        if name in codes:
            for code in codes[name]:
                header = f"{name}{sep}{code}"
                if header not in existing and header not in added:
                    out.append(indicator(F.col(chosen[name]), code).alias(header))
                    added.add(header)
    return df.select("*", *[chosen_codes(col(q)).alias(name) for q, name in chosen.items()]).select(out)


def catalog_rows(catalog: DataFrame) -> list[tuple[str, list[str]]]:
    """Collect the (fixed-size) catalogue as (question, codes) pairs."""
    return [(r.name, list(r.codes)) for r in catalog.select("name", "codes").collect()]


def translate_choices(df: DataFrame, choices: DataFrame, column: str, list_name: str, to_label: bool = True, lang: str = "english") -> DataFrame:
    """Map an answer column between choice code and label within one list."""
    label = f"label_{lang}"
    lookup = choices.filter(F.col("list_name") == list_name)
    if to_label:
        lookup = lookup.select(F.col("name").alias("__from"), F.col(label).alias("__to"))
    else:
        lookup = lookup.select(F.col(label).alias("__from"), F.col("name").alias("__to"))
    lookup = lookup.dropDuplicates(["__from"])
    joined = df.join(lookup, col(column) == F.col("__from"), "left")
    suffix = "_label" if to_label else "_code"
    return joined.withColumn(column + suffix, F.col("__to")).drop("__from", "__to")


def other_questions(form: DataFrame, catalog: DataFrame) -> DataFrame:
    """"Other, specify" questions: text questions whose skip logic names a
    parent select question through a quoted code labelled Other."""
    texts = form.filter(F.col("type") == "text").select(
        F.col("name").alias("question"),
        F.regexp_extract("relevant", r"\$\{([^}]+)\}", 1).alias("parent"),
        F.regexp_extract_all("relevant", F.lit(r"'([^']*)'"), 1).alias("quoted"),
    ).filter(F.col("parent") != "")
    cat = catalog.select(F.col("name").alias("parent"), "codes", "labels_english", "labels_arabic")
    joined = texts.join(cat, on="parent", how="inner")
    zipped = F.arrays_zip("codes", "labels_english", "labels_arabic")
    is_other = F.exists(
        zipped,
        lambda z: F.array_contains(F.col("quoted"), z["codes"])
        & (z["labels_english"].isin(*OTHER_LABELS_EN) | (z["labels_arabic"] == OTHER_LABEL_AR)),
    )
    return joined.filter(is_other).select("question", "parent", F.col("codes").alias("parent_codes"))


def other_responses(df: DataFrame, others: Sequence[tuple[str, str, Sequence[str]]], key: str = "id") -> DataFrame:
    """Submitted "other" texts with their parent answer and the parent's codes.

    ``others`` holds (question, parent, parent_codes) as collected from
    :func:`other_questions`. One projection and one explode over the rows.
    """
    parts = [
        F.struct(
            F.lit(q).alias("question"), F.lit(p).alias("parent"), col(q).alias("text"),
            col(p).alias("parent_answer"), F.array(*[F.lit(c) for c in codes]).cast("array<string>").alias("parent_codes"),
        )
        for q, p, codes in others
        if q in df.columns and p in df.columns
    ]
    if not parts:
        raise ValueError("no other-question of the form is in the table")
    rows = df.select(col(key).alias(key), col("uuid").alias("uuid"), F.inline(F.array(*parts)))
    return rows.filter(~is_blank(F.col("text")))


def other_dependencies(form: DataFrame, others: DataFrame) -> DataFrame:
    """How many select, text and integer questions depend on each "other"
    question or its parent, ignoring the conditions that pick 'other'."""
    kinds = question_kind(form).filter(
        F.col("kind").startswith("select_") | F.col("kind").isin("text", "integer")
    )
    cleaned = F.regexp_replace("relevant", r"selected\(\$\{[^}]+\},\s*'other'\)", "")
    refs = kinds.select(
        F.col("name").alias("dependent"),
        F.explode(F.array_distinct(F.regexp_extract_all(cleaned, F.lit(r"\$\{([^}]+)\}"), 1))).alias("ref"),
    )
    counts = refs.groupBy("ref").agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("dependent")).alias("names"))
    on_q = counts.select(F.col("ref").alias("question"), F.col("n").alias("n_on_question"), F.col("names").alias("dependents_of_question"))
    on_p = counts.select(F.col("ref").alias("parent"), F.col("n").alias("n_on_parent"), F.col("names").alias("dependents_of_parent"))
    out = others.select("question", "parent").join(on_q, "question", "left").join(on_p, "parent", "left")
    return out.select(
        "question", "parent",
        F.coalesce("n_on_question", F.lit(0)).alias("n_on_question"),
        F.coalesce("n_on_parent", F.lit(0)).alias("n_on_parent"),
        "dependents_of_question", "dependents_of_parent",
    )


def anonymise(df: DataFrame, columns: Sequence[str] = ("g_enum_name", "g_enum_last_name", "g_enum_agency"), sep: str = CHOICE_SEP) -> DataFrame:
    """Drop identifying columns together with what is derived from them
    (indicators and the free-text companion)."""
    derived = set()
    for c in columns:
        derived.add(c)
        derived.add(c + "_other")
        derived.update(x for x in df.columns if x.startswith(c + sep))
    return df.select([col(c) for c in df.columns if c not in derived])


def drop_single_choice_indicators(df: DataFrame, single_questions: Sequence[str], sep: str = CHOICE_SEP) -> DataFrame:
    """Remove indicator columns of select_one questions."""
    qs = set(single_questions)
    keep = [c for c in df.columns if not (sep in c and c.split(sep, 1)[0] in qs)]
    return df.select([col(c) for c in keep])


def header_labels(
    columns: Sequence[str],
    question_labels: Mapping[str, str],
    choice_labels: Mapping[tuple[str, str], str],
    sep: str = CHOICE_SEP,
) -> list[str]:
    """New headers: question and choice parts replaced by their labels.

    A lookup is exact on (question, choice). Names with parentheses keep their header,
    '\\' becomes '-', unmatched headers stay, and a label that repeats
    gets the original header appended.
    """

    def usable(label):
        return label is not None and label != ""

    out = []
    for name in columns:
        new = name
        is_plain = "(" not in name and ")" not in name
        if is_plain and usable(question_labels.get(name)):
            new = question_labels[name]
        elif is_plain and sep in name:
            q, choice = name.split(sep, 1)
            ql, cl = question_labels.get(q), choice_labels.get((q, choice))
            if usable(ql) and usable(cl):
                new = f"{ql}{sep}{cl}"
        out.append(new.replace("\\", "-"))
    seen: dict[str, int] = {}
    for n in out:
        seen[n] = seen.get(n, 0) + 1
    return [n if seen[n] == 1 or n == c else f"{n} [{c}]" for n, c in zip(out, columns)]


def relabel_headers(df: DataFrame, form: DataFrame, catalog: DataFrame, lang: str = "english") -> DataFrame:
    """Give every header its English or Arabic label (the form is collected)."""
    label = f"label_{lang}"
    q_labels = {r.name: r[label] for r in form.select("name", label).collect()}
    c_labels = {}
    for r in catalog.select("name", "codes", f"labels_{lang}").collect():
        for code, lab in zip(r.codes, r[f"labels_{lang}"]):
            c_labels[(r.name, code)] = lab
    names = header_labels(df.columns, q_labels, c_labels)
    if len(set(names)) != len(names):
        names = [f"{n} ({i})" if names.count(n) > 1 else n for i, n in enumerate(names)]
    return df.toDF(*names)
