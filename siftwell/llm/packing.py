"""Cost-balanced packing of documents into token sequences of a fixed length.

Each task tokenizes the documents of its own partition and packs them in blocks
of bounded size, so no token crosses the network and no task sees more than one
block at a time. Attention costs grow with the square of a document's length:
packing evens that cost out over the sequences of a block, so that batches
built from them take similar time.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How byte-level BPE splits a text into the pieces that it encodes one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

# Relative cost of a token in the layers whose work is linear in the length, and
# of a pair of tokens in attention.
LINEAR_COST = 1.0
QUADRATIC_COST = 1.0 / 2048

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer whose rank file (one base64 token and its id per line) is ``ranks``."""
    ids = {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in ranks.splitlines() if line)
    }
    return tiktoken.Encoding(
        "byte_bpe",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ids,
        special_tokens={END_OF_TEXT: max(ids.values()) + 1},
    )


class Piece:
    """A run of one document's ids, starting at its id number ``start``."""

    __slots__ = ("doc_id", "doc_tokens", "ids", "start")

    def __init__(self, doc_id, doc_tokens: int, start: int, ids: np.ndarray):
        self.doc_id, self.doc_tokens, self.start, self.ids = doc_id, doc_tokens, start, ids

    def cut(self, at: int) -> tuple[Piece, Piece]:
        head = Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:at])
        return head, Piece(self.doc_id, self.doc_tokens, self.start + at, self.ids[at:])


def assign_pieces(
    pieces: list[Piece], capacities: list[int]
) -> tuple[list[list[Piece]], list[Piece]]:
    """Place pieces, longest first, in the cheapest sequence with room for them.

    A piece that fits nowhere whole is cut at the end of the cheapest sequence
    that has any room left. Returns the pieces of each sequence, and the pieces
    left over once every sequence is full.
    """
    room = np.array(capacities, dtype=np.int64)
    cost = np.zeros(len(room))
    placed: list[list[Piece]] = [[] for _ in capacities]
    left: list[Piece] = []
    for piece in sorted(pieces, key=lambda p: len(p.ids), reverse=True):
        rest: Piece | None = piece
        while rest is not None:
            size = len(rest.ids)
            open_to = room >= size
            if not open_to.any():
                open_to = room > 0
                if not open_to.any():
                    left.append(rest)
                    break
            at = int(np.where(open_to, cost, np.inf).argmin())
            head, rest = (rest, None) if room[at] >= size else rest.cut(int(room[at]))
            placed[at].append(head)
            size = len(head.ids)
            room[at] -= size
            cost[at] += LINEAR_COST * size + QUADRATIC_COST * size * size
    return placed, left


def pack_block(
    pieces: list[Piece], length: int, last: bool
) -> tuple[list[list[Piece]], list[Piece]]:
    """Pack a block into full sequences of ``length`` ids.

    What does not fill a sequence is left for the next block. In the last block
    it goes to shorter sequences whose lengths are powers of two, which need no
    padding.
    """
    full, rest = [], []
    for piece in pieces:
        while len(piece.ids) > length:
            head, piece = piece.cut(length)
            full.append([head])
        rest.append(piece)
    whole, tail = divmod(sum(len(p.ids) for p in rest), length)
    capacities = [length] * whole
    if last:
        capacities += [1 << bit for bit in range(tail.bit_length()) if tail >> bit & 1]
    placed, left = assign_pieces(rest, capacities)
    return full + placed, left


def pack_documents(
    docs: DataFrame,
    ranks: bytes,
    length: int = 2048,
    end_id: int = 1,
    block_tokens: int = 1 << 21,
) -> DataFrame:
    """Pack the ids of ``docs`` (doc_id, text) into sequences of at most ``length``.

    Each document's ids end with ``end_id``. A row of the result is one piece of
    a document: ``ids`` holds its ids as little-endian unsigned 32-bit numbers,
    ``start`` the number of the document's ids before it, ``sequence_id`` the
    sequence that it lies in and ``offset`` its place there.

    A null or empty text is packed as its end id alone. A null doc_id stays null.
    Repeated rows are packed as often as they occur. An empty table gives no
    pieces. Other columns are ignored. Long texts are encoded whole.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks).encode_to_numpy
        next_id = TaskContext.get().partitionId() << 40
        waiting: list[Piece] = []
        tokens = 0

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, tokens, next_id
            sequences, waiting = pack_block(waiting, length, last)
            tokens = sum(len(p.ids) for p in waiting)
            for at in range(0, len(sequences), 512):
                rows = []
                for number, pieces in enumerate(sequences[at : at + 512], next_id + at):
                    offset = 0
                    for p in pieces:
                        rows.append(
                            (p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, number, offset)
                        )
                        offset += len(p.ids)
                columns = list(zip(*rows, strict=True))
                kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
                names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names
                )
            next_id += len(sequences)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                found = encode(text.as_py() or "", allowed_special="all")
                ids = np.append(found, end_id).astype("<u4")
                waiting.append(Piece(doc_id.as_py(), len(ids), 0, ids))
                tokens += len(ids)
                if tokens >= block_tokens:
                    yield from flush(last=False)
        if waiting:
            yield from flush(last=True)

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(pack, PIECE_SCHEMA)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file of the 50k byte-level BPE in ``folder`` (default: TOKENIZER_DIR)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of the packed ``documents``, with a checksum in place of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, read_ranks()).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
