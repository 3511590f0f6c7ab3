"""Vectorised word hashing over Arrow text columns.

Texts are hashed straight from their UTF-8 bytes with numpy: no Python string
is made per word.  A word is a run of letters and digits (every non-ASCII byte
counts as a letter); a run of punctuation can be kept as a token of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at once: temporaries stay near 8 MB however long a text is.
SLICE = 1 << 18
_STEP = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)

_BYTES = np.arange(256)
_SPACE = (_BYTES <= 32) | (_BYTES == 127)
_ALNUM = (
    (_BYTES >= 128)
    | ((_BYTES >= 48) & (_BYTES <= 57))
    | ((_BYTES >= 65) & (_BYTES <= 90))
    | ((_BYTES >= 97) & (_BYTES <= 122))
)
WORDS = np.where(_ALNUM, 1, 0).astype(np.uint8)
WORDS_AND_MARKS = np.where(_ALNUM, 1, np.where(_SPACE, 0, 2)).astype(np.uint8)
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int) -> np.ndarray:
    steps = np.full(SLICE + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)  # modulo 2**64


_POWER = _powers(_STEP)
_INVERSE = _powers(pow(_STEP, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins; nulls are empty."""
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8), at.astype(np.int64)


def _hash_block(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    kind = kinds[data]
    edge = np.empty(n + 1, bool)
    edge[1:n] = kind[1:] != kind[:-1]
    edge[bounds] = True
    edge[0] = edge[n] = True
    cuts = np.flatnonzero(edge)
    keep = kind[cuts[:-1]] > 0
    starts, ends = cuts[:-1][keep], cuts[1:][keep]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * _POWER[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _INVERSE[starts]), np.searchsorted(starts, bounds)


def _hash_long(data: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """One text longer than a slice, cut between words (inside one only if it fills a slice)."""
    parts, at = [], 0
    while at < len(data):
        stop = min(at + SLICE, len(data))
        if stop < len(data):
            gaps = np.flatnonzero(kinds[data[at:stop]] == 0)
            stop = at + int(gaps[-1]) + 1 if len(gaps) else stop
        block = data[at:stop]
        parts.append(_hash_block(block, np.array([0, len(block)]), kinds)[0])
        at = stop
    return np.concatenate(parts)


def hashed_words(column: pa.Array, kinds: np.ndarray = WORDS, fold: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The word hashes of every whole text, in groups of consecutive texts.

    Yields ``(first, hashes, bounds)``: the words of text ``first + i`` are
    ``hashes[bounds[i]:bounds[i + 1]]``.  ``fold`` ignores letter case.
    """
    data, at = _bytes_of(pc.utf8_lower(column) if fold else column)
    first, n = 0, len(column)
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE, side="right")) - 1)
        block = data[at[first] : at[last]]
        if len(block) > SLICE:
            hashes = _hash_long(block, kinds)
            yield first, hashes, np.array([0, len(hashes)])
        else:
            yield first, *_hash_block(block, at[first : last + 1] - at[first], kinds)
        first = last


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; a shorter text is one run of all its words."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = (out + words[k : k + n]) * np.uint64(_STEP)
    return mix(out)
