"""Hashes of all words of a batch of texts, by whole-array arithmetic."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20)
#: A random number for each byte; capital letters share those of small ones.
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
#: Letters, digits and every byte of a longer UTF-8 character belong to words.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """``hashes[first[i]:first[i + 1]]`` are the words of text i; ``start`` and ``end`` their places in ``data``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    text_at: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def hash_words(data: np.ndarray, text_at: np.ndarray) -> Words:
    """Words of the UTF-8 bytes ``data``, whose text i spans ``text_at[i]`` to ``text_at[i + 1]``.

    A word's hash is a polynomial of its bytes: the difference of two running
    sums, shifted back by the power at which the word starts.
    """
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = _IN_WORD[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[text_at] = True
    start = np.flatnonzero(word[1:] & (~word[:-1] | cut))
    end = np.flatnonzero(word[:-1] & (~word[1:] | cut))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _powers(_INVERSE, len(data) + 1)[start])
    return Words(hashes, np.searchsorted(start, text_at), start, end, data, text_at)


def text_blocks(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int, Words]]:
    """The words of ``texts`` (NULL: no text) in blocks: first text, end and ``Words``.

    A block has whole texts of about ``most_bytes`` together, or one longer text.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + most_bytes, "right")) - 1)
        yield i, j, hash_words(data[at[i] : at[j]], at[i : j + 1] - at[i])
        i = j
