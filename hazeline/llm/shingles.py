"""Word n-gram sets of texts as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from hazeline.llm.arrays import BYTE_CODES, MIX_A, MIX_B, flat_text, mix, row_blocks

WORDS = 5
BLOCK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
CODES = BYTE_CODES[LOWER]


def powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


FACTOR = int(MIX_A)
INVERSE = pow(FACTOR, -1, 1 << 64)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each lower-cased word in a block of texts, and the first word of each text."""
    solid = ~SPACE[data]
    begin, end = solid.copy(), solid.copy()
    inner = np.zeros(len(data) + 1, bool)
    inner[bounds] = True
    begin[1:] &= ~solid[:-1] | inner[1:-1]
    end[:-1] &= ~solid[1:] | inner[1:-1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(CODES[data] * powers(FACTOR, len(data)), dtype=np.uint64)))
    # Dividing by the power at the first byte makes the hash the same at every place.
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts]), np.searchsorted(starts, bounds)


def shingle_sets(column: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct word n-grams of each text; a shorter text counts as one n-gram, one without words as none."""
    data, offsets = flat_text(column)
    sets: list[np.ndarray] = []
    for row, end in row_blocks(offsets, BLOCK_BYTES):
        block = data[offsets[row] : offsets[end]]
        if not len(block):
            sets += [np.zeros(0, np.uint64)] * (end - row)
            continue
        hashes, first = word_hashes(block, offsets[row : end + 1] - offsets[row])
        grams = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            grams = grams * MIX_B + hashes[k : len(hashes) - words + 1 + k] if len(grams) else grams
        grams = mix(grams)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= words:
                sets.append(np.unique(grams[a : b - words + 1]))
            elif b > a:
                whole = np.uint64(b - a)
                for h in hashes[a:b]:
                    whole = np.uint64((int(whole) * int(MIX_B) + int(h)) % (1 << 64))
                sets.append(mix(np.array([whole])))
            else:
                sets.append(np.zeros(0, np.uint64))
    return sets
