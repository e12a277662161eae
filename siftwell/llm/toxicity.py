"""Toxicity scores from gradient-boosted trees over dense features of a text.

The features are densities of lexicon words, their closeness to words that address
the reader, and rates of capitals, punctuation and obfuscated spellings. Besides a
short given lexicon there is one that is learned: word beginnings that occur in
labelled toxic texts far more often than in others, which covers inflected forms
in any language. Isotonic regression turns the trees' output into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.session import materialise

# Common insults in English.
INSULTS = frozenset((
    "bastard", "bitch", "clown", "disgusting", "dumb", "fool", "idiot", "loser", "moron",
    "pathetic", "pig", "scum", "stupid", "trash", "ugly", "worthless",
))
# Words that address the reader in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine euch euer ihr tu te toi ton ta tes "
    "vous votre vos tú ti tus usted ustedes vosotros".split()
)
NEAR = 5

WORDS = re.compile(r"[^\W\d_]+")
OBFUSCATED = re.compile(r"[^\W\d_]+(?:[0-9@$!*.+-]+[^\W\d_]+)+")
PLAIN = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
DROPPED = re.compile(r"[^\w]|[0-9_]")

# Word beginnings that can enter the learned lexicon have so many letters.
SHORTEST, LONGEST = 4, 8
TERMS = 4000
FOLDS = 3

Lexicon = dict[str, float]


def beginnings(word: str) -> Iterator[str]:
    yield word[:SHORTEST]
    for end in range(SHORTEST + 1, min(len(word), LONGEST) + 1):
        yield word[:end]


def weigh(word: str, lexicon: Lexicon) -> float:
    """The weight of the heaviest beginning of ``word`` in the lexicon, or 0."""
    return max(lexicon.get(term, 0.0) for term in beginnings(word))


def features(text: str, lexicon: Lexicon, heads: frozenset[str]) -> list[float]:
    """The dense features of one text; ``heads`` are the lexicon's shortest beginnings."""
    words = WORDS.findall(text.lower())
    n_words, n_chars = len(words) + 1.0, len(text) + 1.0
    given = sum(map(INSULTS.__contains__, words))
    weights, near = [], 0
    for at, word in enumerate(words):
        if word[:SHORTEST] in heads and (weight := weigh(word, lexicon)):
            weights.append(weight)
            near += not SECOND_PERSON.isdisjoint(words[max(0, at - NEAR) : at + NEAR + 1])
    hidden, obfuscated = 0, 0
    for found in OBFUSCATED.finditer(text):
        obfuscated += 1
        word = DROPPED.sub("", found[0].lower().translate(PLAIN))
        hidden += word in INSULTS or (word[:SHORTEST] in heads and weigh(word, lexicon) > 0)
    strong = sum(w for w in weights if w > 0)
    return [
        given / n_words,
        float(given),
        len(weights) / n_words,
        strong,
        strong / n_words,
        max(weights, default=0.0),
        near / (len(weights) + 1.0),
        hidden / n_words,
        obfuscated / n_words,
        sum(map(str.isupper, text)) / n_chars,
        (text.count("!") + text.count("?")) / n_chars,
        sum(map(text.count, ".,;:*#$%&")) / n_chars,
        math.log(n_words),
    ]


def feature_column(text: Column, lexicons: list[Lexicon], which: Column) -> Column:
    """The features of ``text`` by the lexicon numbered ``which``."""
    heads = [frozenset(term[:SHORTEST] for term in lexicon) for lexicon in lexicons]

    @F.pandas_udf("array<double>")
    def compute(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series(
            [features(t or "", lexicons[n], heads[n]) for t, n in zip(texts, numbers, strict=True)],
            dtype=object,
        )

    return compute(text, which)


def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count the labelled texts that hold each word beginning, by label and fold."""
    for batch in batches:
        counts: Counter = Counter()
        for text, toxic, fold in batch[["text", "toxic", "fold"]].itertuples(index=False):
            words = set(WORDS.findall((text or "").lower()))
            counts.update((term, toxic, fold) for term in {t for w in words for t in beginnings(w)})
        yield pd.DataFrame(
            [(*key, n) for key, n in counts.items()], columns=["term", "toxic", "fold", "n"]
        )


def learn_lexicons(rows: DataFrame) -> list[Lexicon]:
    """One lexicon without each fold of ``rows`` (text, toxic, fold), and one from all.

    Texts are described for training by the lexicon that has not seen their fold,
    or the trees would trust it too much.
    """
    n = {(r.toxic, r.fold): r.n for r in rows.groupBy("toxic", "fold").agg(F.count("*").alias("n")).collect()}
    counted = rows.mapInPandas(count_terms, "term string, toxic int, fold int, n long")
    sums = [
        F.sum(F.when((F.col("toxic") == label) & (F.col("fold") != fold), F.col("n")).otherwise(0)).alias(f"n{label}_{fold}")
        for fold in range(FOLDS + 1)
        for label in (0, 1)
    ]
    # Terms that no toxic text holds can't enter.
    terms = materialise(counted.groupBy("term").agg(*sums).filter(F.col(f"n1_{FOLDS}") >= 2))
    lexicons = []
    for fold in range(FOLDS + 1):
        seen = [sum(v for (label, f), v in n.items() if label == want and f != fold) for want in (0, 1)]
        toxic, clean = F.col(f"n1_{fold}"), F.col(f"n0_{fold}")
        odds = F.log((toxic + 0.1) / (seen[1] + 1.0)) - F.log((clean + 0.5) / (seen[0] + 1.0))
        best = (
            terms.filter(toxic >= 2)
            .select("term", odds.alias("weight"), toxic.alias("n"))
            .filter(F.col("weight") > 1.5)
            .orderBy((F.col("weight") * F.sqrt("n")).desc(), "term")
            .limit(TERMS)
        )
        lexicons.append({r.term: r.weight for r in best.collect()})
    return lexicons


def score_toxicity(docs: DataFrame, labelled: DataFrame, sample: int = 12_000, seed: int = 0) -> DataFrame:
    """Score ``docs`` (text) by what ``labelled`` (doc_id, text, toxic) teaches.

    Lexicon, trees and calibration are fitted on at most about ``sample`` labelled
    texts, chosen by a hash of doc_id. Only their texts and labels are used.
    Returns each row of ``docs`` as the struct ``document``, with ``score``, the
    probability that the text is toxic.

    Null texts count as empty and get a score like all others. Long texts are read
    whole. Labels other than 0 and 1 are ignored. If the labelled texts don't hold
    both labels, every score is the share of toxic ones among them (0 if there are
    none). An empty table gives an empty result. Other columns stay within
    ``document``.
    """
    known = labelled.filter(F.col("toxic").isin(0, 1))
    total = known.count()
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30))
    rows = materialise(
        known.filter(place < int((1 << 30) * min(1.0, sample / max(total, 1)))).select(
            "text",
            F.col("toxic").cast("int").alias("toxic"),
            F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(FOLDS)).cast("int").alias("fold"),
            (F.pmod(F.xxhash64(F.lit(seed + 2), "doc_id"), F.lit(4)) == 0).alias("calibrates"),
        )
    )
    scored = docs.select(F.struct(*docs.columns).alias("document"))
    share = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(share) < 2:
        return scored.withColumn("score", F.lit(1.0 if 1 in share else 0.0))

    lexicons = learn_lexicons(rows)
    described = materialise(
        rows.select(
            feature_column(F.col("text"), lexicons, F.col("fold")).alias("values"),
            F.col("toxic").cast("double").alias("label"),
            "calibrates",
        )
    ).select("label", "calibrates", array_to_vector("values").alias("features"))
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.3, subsamplingRate=0.8, seed=seed)
    fitted = trees.fit(described.filter(~F.col("calibrates")))

    def raw(table: DataFrame) -> DataFrame:
        return fitted.transform(table).withColumn("raw", vector_to_array("probability")[1])

    held = raw(described).filter("calibrates").select("raw", "label")
    levels = IsotonicRegression(featuresCol="raw", labelCol="label").fit(held)
    bounds, values = np.array(levels.boundaries.toArray()), np.array(levels.predictions.toArray())

    values_of = feature_column(F.col("document.text"), lexicons, F.lit(FOLDS))
    table = raw(scored.withColumn("features", array_to_vector(values_of)))
    # Within a level of the calibration, the trees' own order is kept.
    return table.select(
        "document", (0.98 * interpolate(F.col("raw"), bounds, values) + 0.02 * F.col("raw")).alias("score")
    )


def interpolate(x: Column, bounds: np.ndarray, values: np.ndarray) -> Column:
    """The piecewise linear function through ``bounds`` and ``values``, constant outside them."""
    if not len(bounds):
        return x
    result = F.lit(float(values[-1]))
    for at in range(len(bounds) - 1, 0, -1):
        left, right = float(bounds[at - 1]), float(bounds[at])
        low, high = float(values[at - 1]), float(values[at])
        inside = F.lit(low) + (x - left) * ((high - low) / (right - left) if right > left else 0.0)
        result = F.when(x < right, inside).otherwise(result)
    return F.when(x <= float(bounds[0]), float(values[0])).otherwise(result)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring: a fifth of all, by a checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def read_labelled(docs: DataFrame, folder: str) -> DataFrame:
    """Texts of ``docs`` with their labels, without those that are held out."""
    labels = docs.sparkSession.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(labels, "doc_id").filter(~is_held_out(F.col("doc_id")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of all ``documents``, learned from those of ``labels`` that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_toxicity(docs.select("doc_id", "text"), read_labelled(docs, folder)).select(
        "document.doc_id",
        is_held_out(F.col("document.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
