"""Quality rules from how well the vocabularies of public tokenizers fit a text.

Ordinary text of a language takes about the same number of characters per token, needs few
single bytes, and spreads over many tokens. Text that lies far from its language's documents
of similar length in any of these is rejected, as are texts that are too short or repeat
themselves.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from siftwell.llm.packing import encoder, read_ranks
from siftwell.llm.shingles import hash_shingles
from siftwell.session import materialise

BLANKS = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
PHRASE = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")
FITS = ("chars_per_token", "fallback_share", "token_entropy")
MEASURES = pa.schema(
    [("doc_id", pa.int64()), ("lang", pa.string())]
    + [(name, pa.int64()) for name in COUNTS]
    + [(name, pa.float64()) for name in FITS]
)

# Quartiles closer than this count as so far apart, so that groups of copies don't narrow a band.
LEAST_SPREAD = {"chars_per_token": 0.05, "fallback_share": 0.01, "token_entropy": 0.1}


def read_characters(folder: str | None = None) -> str:
    """Characters that the 32k vocabulary in ``folder`` (default: TOKENIZER_DIR) has a piece for.

    It writes any other character as its UTF-8 bytes. Blanks are written as the piece ``▁``.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(number) for number in range(model.get_piece_size()))
    return " " + "".join(sorted(piece for piece in pieces if len(piece) == 1))


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in phrases that occur twice or more."""
    if len(words) <= PHRASE:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    phrases, _ = hash_shingles(codes, np.zeros(len(words), dtype=np.int8), PHRASE)
    _, numbers, counts = np.unique(phrases, return_inverse=True, return_counts=True)
    again = counts[numbers] > 1
    covered = np.zeros(len(words), dtype=bool)
    for at in range(PHRASE):
        covered[at : at + len(again)] |= again
    return int(covered.sum())


def measure(text: str, encode, byte_costs: np.ndarray) -> tuple:
    """The measures of one text, in the order of COUNTS and FITS."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    _, times = np.unique(encode(text, allowed_special="all"), return_counts=True)
    tokens = int(times.sum())
    entropy = float(np.log2(tokens) - (times * np.log2(times)).sum() / tokens) if tokens else 0.0
    fallback = int(byte_costs[np.frombuffer(text.encode("utf-32-le"), np.uint32)].sum())
    return (
        len(words),
        len(text) - sum(data.count(blank) for blank in BLANKS),
        sum(data.count(symbol) for symbol in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        tokens,
        len(text) / max(tokens, 1),
        fallback / max(len(data), 1),
        entropy,
    )


def measure_texts(docs: DataFrame, ranks: bytes, characters: str) -> DataFrame:
    """How each text of ``docs`` (doc_id, text, lang) is made up, and how vocabularies fit it.

    ``n_words`` words (runs without blanks) have ``word_chars`` characters; ``n_symbols`` are
    of ``#*$%&|<>``; ``n_dup_lines`` lines with a word equal an earlier one; ``n_repeat_words``
    words lie in phrases of five words that occur more than once. The vocabulary of ``ranks``
    gives ``n_tokens``, ``chars_per_token`` and ``token_entropy`` in bits; ``fallback_share`` is
    the part of the text's bytes that lie outside ``characters``.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks).encode_to_numpy
        costs = np.array([1, 2, 3, 4], dtype=np.int8).repeat([0x80, 0x780, 0xF800, 0x100000])
        costs[[ord(character) for character in characters]] = 0
        for batch in batches:
            found = [measure(text.as_py() or "", encode, costs) for text in batch.column(2)]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), MEASURES.types[2:], strict=True)]
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], schema=MEASURES)

    narrow = docs.select(*(F.col(name).cast(kind) for name, kind in (("doc_id", "long"), ("lang", "string"), ("text", "string"))))
    return narrow.mapInArrow(find, from_arrow_schema(MEASURES))


def judge_texts(measured: DataFrame, width: float = 2.0) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    A text fails the base rules with under ten words, or with over a fifth of its words in
    repeated phrases. The others set the bands: for each language and each doubling of the
    number of characters, the quartiles of every measure. A text is rejected if its characters per
    token lie more than ``width`` interquartile ranges outside them, its share of fallback bytes
    as far above, or its entropy as far below. Equal measures count once, so that copies of one
    text don't set the band. All texts take part, whatever their number.

    Texts without a language share their bands. A null or empty text fails the base rules.
    Repeated rows are judged alike. An empty table gives an empty result.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    size = F.floor(F.log2(F.greatest("word_chars", F.lit(1)))).cast("int")
    texts = measured.withColumns({"base_failed": failed, "size": size})
    quartiles = [F.percentile_approx(name, [0.25, 0.75], 1000).alias(f"{name}_quartiles") for name in FITS]
    bands = texts.filter("not base_failed").select("lang", "size", *FITS).distinct().groupBy("lang", "size").agg(*quartiles)

    def outside(name: str, below: bool, above: bool):
        low, high = F.col(f"{name}_quartiles")[0], F.col(f"{name}_quartiles")[1]
        room = width * F.greatest(high - low, F.lit(LEAST_SPREAD[name]))
        return (F.lit(below) & (F.col(name) < low - room)) | (F.lit(above) & (F.col(name) > high + room))

    misfit = outside("chars_per_token", True, True) | outside("fallback_share", False, True) | outside("token_entropy", True, False)
    bands = bands.withColumnsRenamed({"lang": "band_lang", "size": "band_size"})
    same = F.col("lang").eqNullSafe(F.col("band_lang")) & (F.col("size") == F.col("band_size"))
    return texts.join(bands, same, "left").select(
        *measured.columns, "base_failed", (~F.col("base_failed") & ~misfit).alias("kept")
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of all ``documents``, and which of them to keep."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return judge_texts(materialise(measure_texts(docs, read_ranks(), read_characters())))
