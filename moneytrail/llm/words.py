"""Words of texts as 64-bit numbers, read straight from Arrow's text buffers.

A word is a run of bytes other than the six ASCII white-space characters; A-Z count as a-z. Two
different words get equal numbers with a chance of about one in 2^60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes of text whose numbers are computed at once.
WINDOW = 1 << 20

_letters = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_letters[65:91] = _letters[97:123]
_in_word = ~np.isin(np.arange(256), list(WHITE_SPACE))
_base = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_up = _powers(_base, WINDOW)
_down = _powers(np.uint64(pow(int(_base), -1, 1 << 64)), WINDOW)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        first = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, first + WINDOW - 1, "right")))
        total = np.zeros(1, np.uint64)
        if ends[j - 1] - first < WINDOW:
            part = _letters[data[first : ends[j - 1]]] * _up[: ends[j - 1] - first]
            sums = np.concatenate([total, np.cumsum(part, dtype=np.uint64)])
            out[i:j] = (sums[ends[i:j] - first] - sums[starts[i:j] - first]) * _down[starts[i:j] - first]
        else:  # one word longer than the window
            for at in range(first, int(ends[i]), WINDOW):
                part = _letters[data[at : min(at + WINDOW, int(ends[i]))]]
                total = total * _base + np.sum(part * _up[: len(part)], dtype=np.uint64)
            out[i] = total[0]
        i = j
    return mixed(out)


def word_numbers(texts: pa.Array, leading: int = 0) -> Iterator[np.ndarray]:
    """The numbers of each text's words, in order; a null text has none.

    With ``leading``, words are cut to so many bytes first.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + WINDOW, "right")) - 1)
        low, high = int(bounds[i]), int(bounds[j])
        inside = np.zeros(high - low + 2, bool)
        inside[1:-1] = _in_word[data[low:high]]
        edges = bounds[i : j + 1] - low
        before, after = inside[:-1].copy(), inside[1:].copy()
        before[edges] = after[edges] = False
        starts = np.flatnonzero(inside[1:] & ~before)
        ends = np.flatnonzero(inside[:-1] & ~after)
        if leading:
            ends = np.minimum(ends, starts + leading)
        numbers = _numbers(data[low:high], starts, ends)
        cuts = np.searchsorted(starts, edges)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            yield numbers[a:b]
        i = j


def shingle_numbers(words: np.ndarray, size: int) -> np.ndarray:
    """One number for each run of ``size`` words; a shorter text's words are one run, no words none."""
    size = min(size, len(words))
    if not size:
        return words
    out = np.zeros(len(words) - size + 1, np.uint64) + np.uint64(size)
    for i in range(size):
        out = out * _base + words[i : len(words) - size + 1 + i]
    return mixed(out)
