"""Word-level figures of a text, computed on its UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import xxhash

SYMBOLS = b"#*$%&|<>"
_MIX = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a window of three words found more than once, the first one included."""
    if len(hashes) < 4:
        return 0
    windows = (hashes[:-2] * _MIX[0] + hashes[1:-1]) * _MIX[1] + hashes[2:]
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    covered = np.zeros(len(hashes), bool)
    at = np.flatnonzero(np.isin(windows, repeated))
    for step in range(3):
        covered[at + step] = True
    return int(covered.sum())


def code_points(text: bytes) -> int:
    """Characters of a UTF-8 text: all bytes but those that continue one."""
    return int((np.frombuffer(text, np.int8) >= -64).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with at least one word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
