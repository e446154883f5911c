"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

All numbers are little-endian. A block is laid out as

    minimum (4 bytes) | width (1) | number of exceptions (1) | bytes per exception (1)
    the low `width` bits of each value minus the minimum, least significant bit first (16 * width bytes)
    exception positions (1 byte each)
    the remaining high bits of each exception

The encoded bytes come with an index of block start offsets, so any block can be decoded independently.
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskframe.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK = 128
_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("n_exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array and return the bytes and block start offsets.

    Each block uses the smallest bit width that fits `percentile` percent of its values; the rest are stored as
    exceptions. The last block is padded with the last value.
    """
    blocks = np.pad(values.astype("<u4"), (0, -len(values) % BLOCK), "edge").reshape(
        -1, BLOCK
    )
    sorted_blocks = np.sort(blocks, axis=1)
    deltas = blocks - sorted_blocks[:, :1]
    widths = _bit_lengths(
        sorted_blocks[:, math.ceil(BLOCK * percentile / 100) - 1] - sorted_blocks[:, 0]
    )
    high_bits = deltas >> widths[:, None].astype(np.uint32)
    block_indices, positions = np.nonzero(high_bits)

    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["minimum"], headers["width"] = sorted_blocks[:, 0], widths
    headers["n_exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    headers["exception_bytes"] = (
        _bit_lengths(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - widths + 7
    ) // 8
    position_offsets, high_offsets, sizes = _get_block_offsets(headers)
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    starts = offsets[:-1]

    _sliding_windows(data, _HEADER_DTYPE.itemsize)[starts] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    for width in np.unique(widths[widths > 0]).tolist():
        mask = widths == width
        _sliding_windows(data, BLOCK * width // 8)[
            starts[mask] + _HEADER_DTYPE.itemsize
        ] = _pack(deltas[mask], width)
    data[concat_ranges(starts + position_offsets, high_offsets - position_offsets)] = (
        positions
    )
    high_bytes = (
        high_bits[block_indices, positions].astype("<u4").view(np.uint8).reshape(-1, 4)
    )
    data[concat_ranges(starts + high_offsets, sizes - high_offsets)] = high_bytes[
        _get_exception_byte_mask(headers, block_indices)
    ]
    return data, starts


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the offsets in `starts`, which may be any subset of the blocks in `data`."""
    headers = (
        sliding_window_view(data, _HEADER_DTYPE.itemsize)[starts]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    widths = headers["width"]
    deltas = np.zeros((len(starts), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        mask = widths == width
        packed = sliding_window_view(data, BLOCK * width // 8)[
            starts[mask] + _HEADER_DTYPE.itemsize
        ]
        deltas[mask] = _unpack(packed, width)

    position_offsets, high_offsets, sizes = _get_block_offsets(headers)
    block_indices = np.repeat(np.arange(len(starts)), headers["n_exceptions"])
    high_bytes = np.zeros((len(block_indices), 4), np.uint8)
    high_bytes[_get_exception_byte_mask(headers, block_indices)] = data[
        concat_ranges(starts + high_offsets, sizes - high_offsets)
    ]
    positions = data[
        concat_ranges(starts + position_offsets, high_offsets - position_offsets)
    ]
    deltas[block_indices, positions] |= (
        high_bytes.view("<u4").ravel() << widths[block_indices]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


def _get_block_offsets(
    headers: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets of each block's exception positions, exception high bits and end, relative to its start."""
    n_exceptions = headers["n_exceptions"].astype(np.int64)
    position_offsets = _HEADER_DTYPE.itemsize + headers["width"].astype(np.int64) * (
        BLOCK // 8
    )
    high_offsets = position_offsets + n_exceptions
    return (
        position_offsets,
        high_offsets,
        high_offsets + n_exceptions * headers["exception_bytes"],
    )


def _get_exception_byte_mask(
    headers: np.ndarray, block_indices: np.ndarray
) -> np.ndarray:
    """Return a mask of which of the four high-bit bytes are stored for each exception."""
    return np.arange(4) < headers["exception_bytes"][block_indices, None]


def _sliding_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a writeable view in which row i is `data[i:i + length]`."""
    return sliding_window_view(data, length, writeable=True)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    bits = np.unpackbits(
        blocks.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bits[:, :width].ravel(), bitorder="little").reshape(
        len(blocks), -1
    )


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    bits = np.zeros((len(packed) * BLOCK, 32), np.uint8)
    bits[:, :width] = np.unpackbits(packed.ravel(), bitorder="little").reshape(
        -1, width
    )
    return np.packbits(bits.ravel(), bitorder="little").view("<u4").reshape(-1, BLOCK)
