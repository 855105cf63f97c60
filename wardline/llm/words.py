"""Hashes of the words of Arrow text columns, computed over the UTF-8 bytes with numpy.

Tasks receive texts as Arrow batches.  Splitting them into Python strings costs
far more than the work done on the words, so the functions here mark word
boundaries and hash words directly on the column's byte buffer.  All delimiters
are ASCII characters, which never occur inside a multi-byte UTF-8 sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)
_RADIX = np.uint64(0xD1342543DE82EF95)
_JOIN = np.uint64(0xF1357AEA2E62A9C5)


class WordRule:
    """Which bytes belong to words, and whether A-Z count as a-z."""

    def __init__(self, delimiters: bytes, fold_case: bool):
        self.is_word = np.ones(256, dtype=bool)
        self.is_word[np.frombuffer(delimiters, dtype=np.uint8)] = False
        codes = np.arange(256, dtype=np.uint64)
        if fold_case:
            codes[65:91] += np.uint64(32)
            self.is_word[65:91] = self.is_word[97:123]
        self.value = np.where(self.is_word, mix((codes + np.uint64(1)) * _STEP), np.uint64(0))


class Words(NamedTuple):
    """Words of a run of texts: byte ranges in ``data``, hashes, and each text's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # one more entry than there are texts


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its row offsets into them; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if isinstance(column, pa.ChunkedArray):  # no rows at all
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, dtype=kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[rows[0]: rows[-1]], rows - rows[0]


def blocks(batch: pa.RecordBatch | pa.Table, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes, or one long text."""
    _, rows = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(rows, rows[at] + limit, side="right")) - 1)
        yield batch.slice(at, upto - at)
        at = upto


_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash radix and of its inverse modulo 2**64, ``size`` of each at least."""
    if not _powers or len(_powers["up"]) < size:
        size = max(size, BLOCK_BYTES + 1024)
        down = np.uint64(pow(int(_RADIX), -1, 1 << 64))
        for name, base in (("up", _RADIX), ("down", down)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def split_words(column: pa.Array | pa.ChunkedArray, rule: WordRule) -> Words:
    """Find and hash all words of a text column."""
    data, rows = text_bytes(column)
    inside = rule.is_word[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = rows[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):  # a run of words at a time keeps the power tables small
        upto = max(at + 1, int(np.searchsorted(end, start[at] + BLOCK_BYTES, side="right")))
        low, high = start[at], end[upto - 1]
        up, down = _power_tables(int(high - low) + 1)
        total = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(rule.value[data[low:high]] * up[: high - low], out=total[1:])
        hashes[at:upto] = (total[end[at:upto] - low] - total[start[at:upto] - low]) * down[start[at:upto] - low]
        at = upto
    return Words(data, start, end, mix(hashes), np.searchsorted(start, rows))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive word hashes, by the run's first position.

    Runs that would pass the end are left out; runs across two texts are included
    and are the caller's to exclude.
    """
    if len(hashes) < width:
        return np.zeros(0, dtype=np.uint64)
    done, have, power = hashes[:0], 0, 1
    unit, span, radix = hashes, 1, int(_JOIN)
    while width:  # binary decomposition of the width: log(width) passes
        if width & 1:
            if have:
                size = len(unit) - have
                done = done[:size] * np.uint64(radix) + unit[have: have + size]
            else:
                done = unit
            have += span
        width >>= 1
        if width:
            unit = unit[:-span] * np.uint64(radix) + unit[span:]
            span, radix = span * 2, radix * radix % (1 << 64)
    return mix(done)


def whole_windows(first: np.ndarray, total: int, width: int) -> np.ndarray:
    """Marks the window starts (of ``total - width + 1``) whose window lies in one text."""
    inside = np.zeros(max(0, total - width + 1) + 1, dtype=np.int32)
    size = len(inside) - 1
    long = np.diff(first) >= width
    np.add.at(inside, first[:-1][long], 1)
    np.add.at(inside, np.minimum(first[1:][long] - width + 1, size), -1)
    return np.cumsum(inside[:-1]) > 0


WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
EXACT = WordRule(WHITESPACE, fold_case=False)
FOLDED = WordRule(WHITESPACE, fold_case=True)
ALPHANUMERIC = WordRule(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]), fold_case=True)
