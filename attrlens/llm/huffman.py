"""Canonical length-limited Huffman codes over arrays of ids, in blocks that decode by themselves."""

from __future__ import annotations

import heapq

import numpy as np

MAX_BITS = 18
# Ids between two bit-offset checkpoints.
CHECKPOINT = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Code length of each symbol, 0 for those with count 0, by package-merge."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols don't fit codes of {max_bits} bits")
    leaves = sorted((int(counts[s]), i, None) for i, s in enumerate(used))
    merged: list = []
    for _ in range(max_bits):
        packages = [(a[0] + b[0], -1, (a, b)) for a, b in zip(merged[::2], merged[1::2])]
        merged = list(heapq.merge(leaves, packages, key=lambda x: x[0]))
    uses = np.zeros(len(used), np.uint8)
    open_ = merged[: 2 * len(used) - 2]
    while open_:
        _, leaf, parts = open_.pop()
        if parts is None:
            uses[leaf] += 1
        else:
            open_.extend(parts)
    lengths[used] = uses
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    sizes = lengths[order].astype(np.int64)
    spans = np.left_shift(1, MAX_BITS - sizes)
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(spans) - spans) >> (MAX_BITS - sizes)
    return codes


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol and code length for every value of the next MAX_BITS bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = np.left_shift(1, MAX_BITS - lengths[order].astype(np.int64))
    symbols, sizes = np.zeros(1 << MAX_BITS, np.uint32), np.ones(1 << MAX_BITS, np.uint8)
    symbols[: spans.sum()] = np.repeat(order, spans)
    sizes[: spans.sum()] = np.repeat(lengths[order], spans)
    return symbols, sizes


def encode(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Codes ids, each text from a whole byte on.

    ``starts`` has where each text begins in ``ids``, and the end.  Returns the
    bytes, where each text begins in them (and the end), and every id's bit offset.
    """
    sizes = lengths[ids].astype(np.int64)
    total = np.concatenate([[0], np.cumsum(sizes)])
    text_bytes = (total[starts[1:]] - total[starts[:-1]] + 7) // 8
    byte_starts = np.concatenate([[0], np.cumsum(text_bytes)])
    bits = total[:-1] + np.repeat(byte_starts[:-1] * 8 - total[starts[:-1]], np.diff(starts))
    words = np.zeros(byte_starts[-1] // 4 + 2, np.uint64)
    if len(ids):
        word, room = bits >> 5, 64 - (bits & 31) - sizes
        wide = codes[ids] << room.astype(np.uint64)
        first = np.flatnonzero(np.append(True, np.diff(word) != 0))
        words[word[first]] = np.add.reduceat(wide >> np.uint64(32), first)
        # At most one code crosses the end of a 32-bit word.
        crossing = np.flatnonzero(room < 32)
        words[word[crossing] + 1] |= wide[crossing] & np.uint64(0xFFFFFFFF)
    return words.astype(">u4").tobytes()[: byte_starts[-1]], byte_starts, bits


def decode(payload: bytes, offsets: np.ndarray, sizes: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Ids of all runs of a block: run i has ``sizes[i]`` ids from bit ``offsets[i]`` on.

    All runs advance together, one id a step.
    """
    symbols, lengths = table
    raw = np.frombuffer(payload + bytes(4), np.uint8).astype(np.uint32)
    windows = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    ends = np.cumsum(sizes)
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint32)
    order = np.argsort(-sizes, kind="stable")
    bits, at = offsets[order].astype(np.int64), (ends - sizes)[order]
    left = np.searchsorted(-sizes[order], -np.arange(sizes.max() if len(sizes) else 0), "left")
    for n in left:
        bits, at = bits[:n], at[:n]
        ahead = (windows[bits >> 3] << (bits & 7).astype(np.uint32)) >> np.uint32(32 - MAX_BITS)
        out[at] = symbols[ahead]
        bits = bits + lengths[ahead]
        at = at + 1
    return out
