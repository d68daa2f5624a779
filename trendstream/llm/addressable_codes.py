"""Directly addressable codes (DACs): variable-length integer encoding with random access.

See Brisaboa, Ladra and Navarro, "DACs: Bringing Direct Access to Variable-Length Codes", 2013.

Level 0 stores the low byte of every value. Each later level stores the next four bits of the
values that need them. A level's continuation bitmap flags those values, and a bit's rank (the
number of set bits before it) is the value's index in the next level. A rank directory makes this
lookup constant time.

Layout (little-endian): the entry count for each of the seven levels (uint32), then the chunks of
each non-empty level, followed for all but the last by its bitmap and rank directory (uint32).
"""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_LEVEL_BITS = (8, 4, 4, 4, 4, 4, 4)
_HEADER = struct.Struct(f"<{len(_LEVEL_BITS)}I")

# Number of bitmap bytes covered by each rank directory entry.
_BYTES_PER_COUNT = 64


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit integers as DACs. Requires fewer than 2^32 values."""
    level_sizes, sections = [], []
    remaining = values.astype(np.uint32)
    for bit_width in _LEVEL_BITS:
        level_sizes.append(len(remaining))
        sections.append(_pack(remaining.astype(np.uint8), bit_width))
        remaining >>= bit_width
        has_more_bits = remaining != 0
        remaining = remaining.take(np.flatnonzero(has_more_bits))
        if len(remaining):
            bitmap = np.packbits(has_more_bits, bitorder="little")
            popcounts = np.bitwise_count(bitmap)
            ranks = np.cumsum(popcounts, dtype="<u4") - popcounts
            sections += [bitmap, ranks[::_BYTES_PER_COUNT]]
    return _HEADER.pack(*level_sizes) + b"".join(
        section.tobytes() for section in sections
    )


def _pack(chunks: np.ndarray, bit_width: int) -> np.ndarray:
    if bit_width == 8:
        return chunks
    packed = chunks[0::2] & 15
    packed[: len(chunks) // 2] |= chunks[1::2] << 4
    return packed


class _Level(NamedTuple):
    bits: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


class CodeReader:
    """Random-access reader for DACs at `offset` in `file`. Reads only the required bytes."""

    def __init__(self, file: pa.NativeFile, offset: int = 0) -> None:
        self._file = file
        level_sizes = _HEADER.unpack(file.read_at(_HEADER.size, offset))
        self._size = level_sizes[0]
        self._levels = []
        offset += _HEADER.size
        for bit_width, size in zip(_LEVEL_BITS, filter(None, level_sizes)):
            bitmap_offset = offset + (size * bit_width + 7) // 8
            bitmap_bytes = (size + 7) // 8
            self._levels.append(
                _Level(bit_width, offset, bitmap_offset, bitmap_offset + bitmap_bytes)
            )
            offset = (
                bitmap_offset
                + bitmap_bytes
                + 4 * ((bitmap_bytes - 1) // _BYTES_PER_COUNT + 1)
            )

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, index: int) -> int:
        return int(self.read(index, 1)[0])

    def read(self, start: int, count: int) -> np.ndarray:
        """Decode `count` values starting at index `start`."""
        if not 0 <= start <= start + count <= self._size:
            raise IndexError(
                f"cannot read {count} from place {start} of {self._size} numbers"
            )
        return self._read(0, start, count) if count else np.empty(0, np.uint32)

    def _read(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        values = self._fields(level.chunks_at, level.bits, start, count).astype(
            np.uint32
        )
        if depth + 1 < len(self._levels):
            (continued_indices,) = (
                self._fields(level.bitmap_at, 1, start, count).view(bool).nonzero()
            )
            if len(continued_indices):
                high_bits = self._read(
                    depth + 1, self._rank(level, start), len(continued_indices)
                )
                values[continued_indices] |= high_bits << level.bits
        return values

    def _rank(self, level: _Level, index: int) -> int:
        """Count the set bits before `index` in the level's bitmap."""
        block_index, bit_offset = divmod(index, 8 * _BYTES_PER_COUNT)
        block_rank = self._integer(level.directory_at + 4 * block_index, 4)
        block_bits = self._integer(
            level.bitmap_at + _BYTES_PER_COUNT * block_index, bit_offset // 8 + 1
        )
        return block_rank + (block_bits & ((1 << bit_offset) - 1)).bit_count()

    def _integer(self, offset: int, num_bytes: int) -> int:
        return int.from_bytes(self._file.read_at(num_bytes, offset), "little")

    def _fields(
        self, offset: int, bit_width: int, start: int, count: int
    ) -> np.ndarray:
        """Unpack `count` fields of 1, 4 or 8 bits into one byte each, starting at index `start`."""
        first_byte, num_skipped = divmod(start, 8 // bit_width)
        num_bytes = ((num_skipped + count) * bit_width + 7) // 8
        fields = packed = np.frombuffer(
            self._file.read_at(num_bytes, offset + first_byte), np.uint8
        )
        if bit_width == 1:
            fields = np.unpackbits(packed, bitorder="little")
        elif bit_width == 4:
            fields = np.empty(2 * num_bytes, np.uint8)
            fields[0::2], fields[1::2] = packed & 15, packed >> 4
        return fields[num_skipped : num_skipped + count]
