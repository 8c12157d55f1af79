"""Words of whole texts as arrays, scanned from Arrow buffers.

A word is a run of bytes other than blank, tab, newline, vertical tab, form
feed and carriage return.  The scanner works on blocks of whole documents, so
that a batch of texts never needs more than a few arrays of the block's size;
a document longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_U = np.uint64


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


# One random value per byte and position in a word; a word's hash is their sum.
_SLOTS = 64
_BYTE_VALUES = mix64(np.arange(1, _SLOTS * 256 + 1, dtype=np.uint64) * _U(0x9E3779B97F4A7C15))
# Odd factors that make the hash of a word sequence depend on the order.
_ORDER = mix64(np.arange(101, 133, dtype=np.uint64)) | _U(1)
# Keeps the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)


@dataclass
class Block:
    """Whole documents of a batch: ``first`` is the row of the first one,
    ``offsets`` are byte offsets into ``data``, one more than there are rows."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of a block: row, byte range and 64-bit hash of each."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    hash: np.ndarray


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES, max_rows: int | None = None) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, raw_offsets, raw = column.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column), row + (max_rows or len(column)))
        part = offsets[row:end + 1]
        yield Block(row, part - part[0], data[part[0]:part[-1]])
        row = end


def scan(block: Block, lower: bool = False) -> Words:
    """Find and hash all words of a block; ``lower`` folds A-Z to a-z first."""
    data, n = block.data, len(block.data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    if lower:
        data = _LOWER[data]
    solid = ~_SPACE[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[block.offsets] = True
    first = solid.copy()
    first[1:] &= ~solid[:-1] | edge[1:n]
    last = solid.copy()
    last[:-1] &= ~solid[1:] | edge[1:n]
    start = np.flatnonzero(first)
    stop = np.flatnonzero(last) + 1
    if len(start) == 0:
        return Words(start, start, stop, np.zeros(0, np.uint64))
    size = stop - start
    at = np.flatnonzero(solid)
    place = np.arange(len(at)) - np.repeat(np.cumsum(size) - size, size)
    value = _BYTE_VALUES[((place & (_SLOTS - 1)) << 8) | data[at]]
    if size.max() > _SLOTS:
        value *= (2 * (place // _SLOTS) + 1).astype(np.uint64)
    hashes = mix64(np.add.reduceat(value, np.cumsum(size) - size) + size.astype(np.uint64))
    row = np.searchsorted(block.offsets, start, side="right") - 1
    return Words(row, start, stop, hashes)


def folded_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Number of words in each text, and the 64-bit hash of every word with A-Z folded to a-z.

    Eight bytes are hashed at a time, so this is several times faster than :func:`scan`,
    for those who need neither the places nor the same hashes.
    """
    data, n = block.data, len(block.data)
    solid = (data != 0x20) & (data - np.uint8(9) > 4)
    edge = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    # Where one text ends with a word and the next begins with one, a word stops and one starts.
    joint = np.unique(block.offsets[(block.offsets > 0) & (block.offsets < n)])
    joint = np.repeat(joint[solid[joint - 1] & solid[joint]], 2)
    edge = np.insert(edge, np.searchsorted(edge, joint), joint)
    start = edge[::2].copy()
    size = edge[1::2] - start
    padded = np.zeros((n // 8 + 2) * 8, dtype=np.uint8)
    padded[:n] = data + ((data - np.uint8(65) < 26).view(np.uint8) << 5)
    eights = padded.view("<u8")

    def load(at, length):
        """Up to eight bytes from each place."""
        whole, shift = at >> 3, ((at & 7) << 3).astype(np.uint64)
        value = eights[whole] >> shift | eights[whole + 1] << _U(1) << (_U(63) - shift)
        return value & _FIRST_BYTES[np.minimum(length, 8)]

    total = load(start, size) + size.astype(np.uint64) * _ORDER[0]
    long = np.flatnonzero(size > 8)
    if len(long):
        more = (size[long] - 1) >> 3
        begin = np.cumsum(more) - more
        place = np.arange(1, more.sum() + 1) - np.repeat(begin, more)
        rest = load(np.repeat(start[long], more) + 8 * place, np.repeat(size[long], more) - 8 * place)
        total[long] += np.add.reduceat(mix64(rest + place.astype(np.uint64) * _ORDER[1]), begin)
    return np.diff(np.searchsorted(start, block.offsets)), mix64(total)


def sequences(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of ``length`` words of one text."""
    n = len(words.hash) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(words.row[:n] == words.row[length - 1:])
    total = np.full(len(at), length, dtype=np.uint64)
    for k in range(length):
        total += words.hash[at + k] * _ORDER[k]
    return at, mix64(total)
