"""64-bit hashes of the words of many texts at once.

All texts are laid end to end as bytes. The hash of a word is the difference of two running
sums of ``value(byte) * BASE**position``, moved back to position zero, so no word is ever a
Python object.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

# Characters hashed at once; a worker needs about a hundred times as many bytes for it.
GROUP_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
U = np.uint64


def byte_values(separators: bytes) -> np.ndarray:
    """A random value for each byte, capital A-Z as the small letters; zero separates words."""
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) | U(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(separators)] = 0
    return values


# Words between white space, and words of letters only.
SPACED = byte_values(b" \t\n\v\f\r")
LETTERS = byte_values(bytes(b for b in range(128) if not chr(b).isalpha()))


@lru_cache(maxsize=4)
def powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, U)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    hashes = (hashes ^ (hashes >> U(32))) * U(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> U(32))


def hash_words(texts: Sequence[str], values: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and how many words each text has."""
    hashes, counts, _ = hash_words_and_ends(texts, values)
    return hashes, counts


def hash_words_and_ends(texts: Sequence[str], values: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`hash_words`, and the last byte of every word."""
    data = [t.encode() for t in texts]
    ends = np.cumsum([len(x) + 1 for x in data], dtype=np.int64)
    letters = np.frombuffer(b"\n".join([*data, b""]), np.uint8)
    each = values[letters]
    bits = max(16, int(len(each)).bit_length())
    inside = each != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    starts, stops = edges[::2], edges[1::2]
    sums = np.cumsum(each * powers(BASE, bits)[:len(each)], dtype=U)
    before = np.where(starts > 0, sums[np.maximum(starts, 1) - 1], U(0))
    hashes = (sums[stops - 1] - before) * powers(pow(BASE, -1, 1 << 64), bits)[starts]
    return mixed(hashes), np.diff(np.searchsorted(starts, ends), prepend=0), letters[stops - 1]


def in_groups(texts: Sequence[str], size: int = GROUP_BYTES) -> Iterator[slice]:
    """Slices of ``texts`` that hold about ``size`` characters each, one text at least."""
    start = total = 0
    for n, text in enumerate(texts, 1):
        total += len(text)
        if total >= size or n == len(texts):
            yield slice(start, n)
            start, total = n, 0


def shingles(words: np.ndarray, counts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` words in a row, text by text, and their number for each text.

    A text with fewer words has one shingle of them all, and one without words has none.
    """
    if not len(words):
        return words, np.zeros(len(counts), np.int64)
    padded = np.concatenate([words, np.zeros(size - 1, U)])
    owner = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))  # words from here to the text's end
    whole = np.repeat(counts, counts)
    out = np.zeros(len(words), U)
    for n in range(size):
        out = out * U(0xFF51AFD7ED558CCD) + np.where(left > n, padded[n:n + len(words)], U(0))
    keep = (left >= size) | ((whole < size) & (left == whole))
    return mixed(out[keep]), np.bincount(owner[keep], minlength=len(counts))


def shingle_sets(texts: Sequence[str], size: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingles of every text."""
    sets = []
    for part in in_groups(texts):
        found, counts = shingles(*hash_words(texts[part]), size)
        for own in np.split(found, np.cumsum(counts)[:-1]):
            own = np.sort(own)
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
    return sets
