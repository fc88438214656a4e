"""Word hashes over whole Arrow columns of text.

A task reads many documents at once as the bytes of one Arrow column, so a
word costs a few array operations instead of a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range, one to one."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def release_unused() -> None:
    """Return to the system what Arrow keeps of batches that this process is done with.

    A Python worker runs many tasks, and would hold the largest batches of them all.
    """
    pa.default_memory_pool().release_unused()


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; far faster than a hash table for millions of them."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _byte_values(gaps: bytes, fold_case: bool) -> np.ndarray:
    table = scramble((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
    if fold_case:
        table[65:91] = table[97:123]
    table[list(gaps)] = 0
    return table


GAPS = b" \t\n\v\f\r"
_IS_GAP = np.isin(np.arange(256), list(GAPS))
_EXACT, _FOLDED = _byte_values(GAPS, False), _byte_values(GAPS, True)
LINE_VALUES = _byte_values(b"\n", False)
# Folded letters, digits and bytes beyond ASCII; punctuation does not count.
LETTER_VALUES = _byte_values(bytes(c for c in range(128) if not chr(c).isalnum()), True)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_up_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's factor and of its inverse, kept between calls."""
    global _powers
    if len(_powers[0]) < size:
        both = []
        for factor in (_STEP, _STEP_BACK):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers = (both[0], both[1])
    return _powers


def blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows: first row, their bytes, and where each row starts (and the last ends).

    A null is an empty text. A run holds about BLOCK_BYTES, or one longer text.
    """
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    ends = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1]
    ends = ends.astype(np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, content[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def hash_runs(content: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One hash for the bytes from each start to the next; bytes of value 0 do not count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, back = _powers_up_to(len(content))
    sums = np.add.reduceat(values[content] * powers[: len(content)], starts)
    return sums * back[starts]


def word_starts(content: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where words start: runs of anything but ASCII white space, within one row."""
    solid = ~_IS_GAP[content]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = rows[:-1][rows[:-1] < len(content)]
    begins[edges] = solid[edges]
    return np.flatnonzero(begins)


def words(
    content: np.ndarray, rows: np.ndarray, fold_case: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and start of each word, and each row's first word (and the last row's end).

    ``fold_case`` reads A-Z as a-z and leaves other letters alone.
    """
    starts = word_starts(content, rows)
    hashes = scramble(hash_runs(content, starts, _FOLDED if fold_case else _EXACT))
    return hashes, starts, np.searchsorted(starts, rows)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words, in order, at the run's first word.

    Runs that reach beyond the end are left out; runs may cross rows.
    """
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    joined = hashes[:count].copy()
    for shift in range(1, width):
        joined *= _STEP
        joined += hashes[shift : shift + count]
    return scramble(joined)


def hash_spans(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash for the words from each ``first`` up to its ``last``, which is left out."""
    powers, back = _powers_up_to(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[: len(hashes)], out=total[1:])
    return scramble((total[last] - total[first]) * back[first])


def sums_by_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``bounds``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
