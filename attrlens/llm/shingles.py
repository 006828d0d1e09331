"""Hashed words and word shingles of Arrow text batches, computed on whole arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
# Text bytes that are hashed at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# All ASCII characters but letters and digits; bytes of other characters belong to words.
_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix64(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about SLICE_BYTES, with the index of their first text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
        yield start, texts.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array, punctuation: bool = True, ascii_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and where each text's words start (one more entry than texts).

    Words are runs without blanks, or runs of letters and digits if
    ``punctuation`` is false.  If ``ascii_case`` is true, only A-Z are
    lowered.  Null texts have no words.
    """
    texts = texts.cast(pa.large_string())
    lowered = pc.fill_null(texts if ascii_case else pc.utf8_lower(texts), "")
    offsets = np.frombuffer(lowered.buffers()[1], np.int64)[lowered.offset : lowered.offset + len(lowered) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    raw = np.frombuffer(lowered.buffers()[2] or b"", np.uint8)[first:last]
    if ascii_case:
        raw = _ASCII_LOWER[raw]
    offsets = offsets - first
    inside = ~(_BLANK if punctuation else _PUNCTUATION)[raw]
    # A text's end ends its last word.
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(raw)]
    begins[heads] = inside[heads]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    tails = offsets[1:][offsets[1:] > 0] - 1
    ends[tails] = inside[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # Each byte is scrambled with its place in the word; a word's hash is the sum, taken from a running total.
    index = np.arange(len(raw))
    place = index - np.maximum.accumulate(np.where(begins, index, 0))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_scramble(raw, place), out=total[1:])
    return mix64(total[end] - total[start] + _BASE * (end - start).astype(np.uint64)), np.searchsorted(start, offsets)


def _scramble(raw: np.ndarray, place: np.ndarray) -> np.ndarray:
    return mix64((place.astype(np.uint64) << np.uint64(8)) + raw + np.uint64(1))


def shingle_hashes(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Karp-Rabin hash of every run of five words inside a text, and where each text's runs start.

    A text of one to four words is one run.
    """
    n = np.diff(bounds)
    runs = np.where(n > 0, np.maximum(n - SHINGLE_WORDS + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(starts[-1]) - np.repeat(starts[:-1] - bounds[:-1], runs)
    stop = np.repeat(bounds[1:], runs)
    padded = np.append(words, np.zeros(SHINGLE_WORDS, np.uint64))
    hashed = np.zeros(len(at), np.uint64)
    for i in range(SHINGLE_WORDS):
        hashed = hashed * _BASE + np.where(at + i < stop, padded[at + i], np.uint64(0))
    return mix64(hashed), starts
