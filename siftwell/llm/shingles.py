"""Hashes of words and word shingles, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Word characters: ASCII letters and digits, and every byte of other characters.
IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
# Capitals count as small letters; other characters count as they are.
VALUE = np.arange(256, dtype=np.uint64) + np.uint64(1)
VALUE[65:91] += np.uint64(32)

PRIME = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.cumprod(np.full(4096, 0x100000001B3, dtype=np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over all of it."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``most_bytes`` (or one longer text): first text, bytes, offsets.

    Nulls are empty texts.
    """
    texts = pa.chunked_array([texts]).combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of texts laid end to end: hash, first byte, end byte, number of the text."""
    inside = IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts_of_texts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[starts_of_texts] = inside[starts_of_texts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none, none
    places = np.flatnonzero(inside)
    firsts = np.searchsorted(places, starts)
    lengths = np.diff(np.append(firsts, len(places)))
    at = places - np.repeat(starts, lengths)
    hashes = np.add.reduceat(VALUE[data[places]] * POWERS[at % len(POWERS)], firsts)
    texts = np.searchsorted(offsets, starts, side="right") - 1
    return mix(hashes + lengths.astype(np.uint64) * PRIME), starts, starts + lengths, texts


def hash_shingles(words: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row, and where each begins; never across two texts."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    n = len(words) - size + 1
    total = np.zeros(n, dtype=np.uint64)
    for at in range(size):
        total = (total + words[at : at + n]) * PRIME
        total ^= total >> np.uint64(29)
    whole = np.flatnonzero(texts[:n] == texts[size - 1 :])
    return mix(total[whole]), whole


def weighted_shingles(
    data: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different shingles of each text: text, hash and number of occurrences, by text.

    The words of a text with fewer than ``size`` form one shingle.
    """
    words, _, _, texts = hash_words(data, offsets)
    hashes, at = hash_shingles(words, texts, size)
    owners = texts[at]
    counts = np.bincount(texts, minlength=len(offsets) - 1)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        ends = np.searchsorted(texts, short, side="right")
        sums = [np.bitwise_xor.reduce(mix(words[e - counts[t] : e] + np.arange(counts[t], dtype=np.uint64))) for t, e in zip(short, ends, strict=True)]
        hashes = np.concatenate([hashes, np.array(sums, dtype=np.uint64)])
        owners = np.concatenate([owners, short])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    firsts = np.flatnonzero(new)
    return owners[firsts], hashes[firsts], np.diff(np.append(firsts, len(hashes)))
