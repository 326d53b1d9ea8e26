"""Hashes of all words of many texts at once, with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: ASCII letters and digits, and every byte of other characters.
_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        with np.errstate(over="ignore"):
            _powers[:] = [np.cumprod(np.r_[np.uint64(1), np.full(n, x, np.uint64)], dtype=np.uint64)
                          for x in (_BASE, _INVERSE)]
    return _powers


def blocks(texts: list[str | None], size: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a list of texts into runs of about ``size`` bytes, lower-cased, with each run's start."""
    start, held, total = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").lower().encode("utf-8", "replace")
        held.append(data)
        total += len(data)
        if total >= size:
            yield start, held
            start, held, total = i + 1, [], 0
    if held:
        yield start, held


def mix(h: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(29))


def word_hashes(texts: list[bytes], prefixes: tuple[int, ...] = ()) -> tuple:
    """Hash of every word; the text it is in; where it starts and ends in the joined bytes; the bytes.

    With ``prefixes``, the first item is a matrix with a column more for the first so many bytes of each word.
    """
    joined = b" ".join(texts) + b" "
    raw = np.frombuffer(joined, np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[raw].astype(np.int8), prepend=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _power_tables(len(raw))
    with np.errstate(over="ignore"):
        sums = np.r_[np.uint64(0), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[:len(raw)], dtype=np.uint64)]
        found = [mix((sums[np.minimum(ends, starts + k) if k else ends] - sums[starts]) * inverse[starts] + np.uint64(k))
                 for k in (0, *prefixes)]
    bounds = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(bounds, starts, side="right")
    return (np.stack(found, 1) if prefixes else found[0]), owner, starts, ends, joined
