"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Values are encoded in blocks of 128, with the last block padded. The block layout is little-endian::

    header       minimum value (4 bytes), then bit width, exception count and exception size (1 byte each)
    frame        the low `width` bits of each value's delta from the minimum
    exceptions   for each delta that needs more bits, its position (1 byte) and its remaining high bits
"""

from __future__ import annotations

import math

import numpy as np

from rollbook.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128
PERCENTILE = 90

_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
_FRAME_BYTES_PER_BIT = BLOCK_SIZE // 8


def pack(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[bytes, np.ndarray]:
    """Return encoded blocks and their offsets. Each uses the smallest width that fits `percentile` % of its values."""
    blocks = (
        np.concatenate([values, values[-1:].repeat(-len(values) % BLOCK_SIZE)])
        .astype("<u4")
        .reshape(-1, BLOCK_SIZE)
    )
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    deltas = blocks - minimum[:, None]
    widths = _bit_length(
        sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1] - minimum
    )
    high_bits = deltas >> widths[:, None]
    block_idx, position = np.nonzero(high_bits)
    exception_counts = np.bincount(block_idx, minlength=len(blocks))
    exception_bytes = (
        1 + (_bit_length(sorted_blocks[:, -1] - minimum) - widths + 7) // 8
    )

    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize
        + _FRAME_BYTES_PER_BIT * widths
        + exception_counts * exception_bytes
    )
    block_offsets = offsets[:-1]
    frame_offsets = offsets[:-1] + _HEADER_DTYPE.itemsize
    encoded = np.empty(offsets[-1], np.uint8)
    headers = np.rec.fromarrays(
        [minimum, widths, exception_counts, exception_bytes], _HEADER_DTYPE
    )
    encoded[_rows(block_offsets, _HEADER_DTYPE.itemsize).ravel()] = np.frombuffer(
        headers.tobytes(), np.uint8
    )
    for width in np.unique(widths[widths > 0]):
        has_width = widths == width
        bits = np.unpackbits(
            deltas[has_width].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)[:, :width]
        encoded[
            _rows(frame_offsets[has_width], _FRAME_BYTES_PER_BIT * width).ravel()
        ] = np.packbits(bits, bitorder="little")
    exception_entries = (
        (high_bits[block_idx, position] << 8 | position)
        .astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)
    )
    exception_byte_idx = concat_ranges(
        frame_offsets + _FRAME_BYTES_PER_BIT * widths,
        exception_counts * exception_bytes,
    )
    encoded[exception_byte_idx] = exception_entries[
        np.arange(8) < exception_bytes[block_idx, None]
    ]
    return encoded.tobytes(), block_offsets


def unpack(data: bytes, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given offsets, including padding, without reading any other block."""
    encoded = np.frombuffer(data, np.uint8)
    headers = encoded[_rows(block_offsets, _HEADER_DTYPE.itemsize).ravel()].view(
        _HEADER_DTYPE
    )
    widths, exception_counts, exception_bytes = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    frame_offsets = block_offsets + _HEADER_DTYPE.itemsize
    deltas = np.zeros((len(block_offsets), BLOCK_SIZE), "<u4")
    for width in np.unique(widths[widths > 0]):
        has_width = widths == width
        frames = encoded[_rows(frame_offsets[has_width], _FRAME_BYTES_PER_BIT * width)]
        bits = np.zeros((len(frames) * BLOCK_SIZE, 32), np.uint8)
        bits[:, :width] = np.unpackbits(frames, bitorder="little").reshape(-1, width)
        deltas[has_width] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_SIZE)
        )

    block_idx = np.repeat(np.arange(len(block_offsets)), exception_counts)
    exception_entries = np.zeros((len(block_idx), 8), np.uint8)
    exception_byte_idx = concat_ranges(
        frame_offsets + _FRAME_BYTES_PER_BIT * widths,
        exception_counts * exception_bytes,
    )
    exception_entries[np.arange(8) < exception_bytes[block_idx, None]] = encoded[
        exception_byte_idx
    ]
    high_bits, position = np.divmod(exception_entries.ravel().view("<i8"), 256)
    deltas[block_idx, position] |= (high_bits << widths[block_idx]).astype("<u4")
    deltas += headers["minimum"][:, None]
    return deltas.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _rows(offsets: np.ndarray, length: int) -> np.ndarray:
    return offsets[:, None] + np.arange(length)
