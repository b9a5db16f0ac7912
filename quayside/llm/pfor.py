"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of 128, and the last block is padded with its final value. A block
stores each value as a delta from the block minimum. Most deltas fit the block's bit width; the rest
are *exceptions*, whose high bits are stored separately. All numbers are little-endian.

====================  ===========================================================================
4 bytes               block minimum
1 byte                bit width
1 byte                number of exceptions
1 byte                size in bytes of each exception's high bits
16 bytes x width      low bits of all deltas, as bit planes, least significant first
1 byte x exceptions   exception positions within the block
remaining bytes       exception high bits
====================  ===========================================================================

An index of block offsets is stored separately, which allows random access to any block.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quayside.llm.batches import lengths_to_offsets, concat_ranges

BLOCK_VALUES = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_PLANE_BYTES = BLOCK_VALUES // 8


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _unpack_headers(headers: np.ndarray) -> list[np.ndarray]:
    return [
        headers[name].astype(np.int64) for name in ("width", "exceptions", "high_bytes")
    ]


def _byte_window_view(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose row ``i`` is the ``length`` bytes starting at offset ``i``."""
    return sliding_window_view(data, length, writeable=data.flags.writeable)


def _bit_plane_view(data: np.ndarray, bit: int) -> np.ndarray:
    """Return a view whose row ``i`` is bit plane ``bit`` of the block starting at offset ``i``."""
    return _byte_window_view(
        data[_HEADER_DTYPE.itemsize + _PLANE_BYTES * bit :], _PLANE_BYTES
    )


def _exception_layout(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Locate the exceptions in the encoded buffer.

    Returns each exception's block index, the offset of its position byte, the offsets of all high
    bytes, and a mask of which of each exception's four bytes are stored.
    """
    widths, counts, high_bytes = _unpack_headers(headers)
    list_starts = starts + _HEADER_DTYPE.itemsize + _PLANE_BYTES * widths
    block_ids = np.repeat(np.arange(len(headers)), counts)
    byte_mask = np.arange(4) < high_bytes[block_ids, None]
    return (
        block_ids,
        concat_ranges(list_starts, counts),
        concat_ranges(list_starts + counts, counts * high_bytes),
        byte_mask,
    )


def encode(values: np.ndarray, percentile: float = 90) -> tuple[bytes, np.ndarray]:
    """Return the encoded blocks and their start offsets.

    Each block's bit width is chosen to fit ``percentile`` percent of its values.
    """
    if not len(values):
        return b"", np.empty(0, np.int64)
    padded = np.pad(values.astype(np.uint32), (0, -len(values) % BLOCK_VALUES), "edge")
    deltas = padded.reshape(-1, BLOCK_VALUES)
    headers = np.zeros(len(deltas), _HEADER_DTYPE)
    headers["minimum"] = deltas.min(axis=1)
    deltas -= headers["minimum"][:, None]
    rank = max(math.ceil(BLOCK_VALUES * percentile / 100) - 1, 0)
    headers["width"] = _bit_length(np.sort(deltas, axis=1)[:, rank])
    high_bits = deltas >> headers["width"][:, None]
    headers["exceptions"] = np.count_nonzero(high_bits, axis=1)
    headers["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    widths, counts, high_bytes = _unpack_headers(headers)
    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize + _PLANE_BYTES * widths + counts * (1 + high_bytes)
    )
    data = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    _byte_window_view(data, _HEADER_DTYPE.itemsize)[starts] = headers.view(
        np.uint8
    ).reshape(len(headers), -1)
    for bit in range(widths.max()):
        if bit % 8 == 0:
            byte = (deltas >> bit).astype(np.uint8)
        planes = np.packbits(byte & (1 << bit % 8), bitorder="little").reshape(
            -1, _PLANE_BYTES
        )
        active_blocks = np.flatnonzero(widths > bit)
        _bit_plane_view(data, bit)[starts[active_blocks]] = planes[active_blocks]

    _, position_offsets, high_offsets, byte_mask = _exception_layout(headers, starts)
    exceptions = np.flatnonzero(high_bits != 0)
    data[position_offsets] = exceptions % BLOCK_VALUES
    data[high_offsets] = (
        high_bits.ravel()[exceptions].astype("<u4").view(np.uint8)[byte_mask.ravel()]
    )
    return data.tobytes(), starts


def decode(blocks: bytes, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at ``starts`` (any subset of the index), including padding values."""
    if not len(starts):
        return np.empty(0, np.uint32)
    data = np.frombuffer(blocks, np.uint8)
    headers = np.frombuffer(
        _byte_window_view(data, _HEADER_DTYPE.itemsize)[starts].tobytes(), _HEADER_DTYPE
    )
    widths = headers["width"]
    value_bytes = np.zeros((4, len(starts), BLOCK_VALUES), np.uint8)
    for bit in range(widths.max()):
        planes = np.zeros((len(starts), _PLANE_BYTES), np.uint8)
        active_blocks = np.flatnonzero(widths > bit)
        planes[active_blocks] = _bit_plane_view(data, bit)[starts[active_blocks]]
        bits = np.unpackbits(planes, bitorder="little").reshape(-1, BLOCK_VALUES)
        value_bytes[bit // 8] |= bits * np.uint8(1 << bit % 8)
    deltas = sum(
        byte.astype(np.uint32) << 8 * index for index, byte in enumerate(value_bytes)
    )

    block_ids, position_offsets, high_offsets, byte_mask = _exception_layout(
        headers, starts
    )
    high_bits = np.zeros(byte_mask.size, np.uint8)
    high_bits[byte_mask.ravel()] = data[high_offsets]
    deltas[block_ids, data[position_offsets]] |= (
        high_bits.view("<u4") << widths[block_ids]
    )
    return (deltas + headers["minimum"][:, None]).ravel()
