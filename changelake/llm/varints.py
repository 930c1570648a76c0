"""Varint (LEB128) encoding for unsigned integer arrays. Each byte holds seven bits, so small values take one byte."""

from __future__ import annotations

import numpy as np

from changelake.llm.texts import sizes_to_offsets


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as varints and return the concatenated bytes and their offsets (see ``sizes_to_offsets``)."""
    remaining = values.astype(np.uint64)
    sizes = np.ones(len(remaining), np.uint8)
    for shift in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= 1 << shift
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(remaining):
        has_more = remaining > 0x7F
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return data, offsets


def decode(data: np.ndarray) -> np.ndarray:
    """Decode the varint bytes produced by ``encode``."""
    end_positions = np.flatnonzero(data <= 0x7F)
    sizes = np.diff(end_positions, prepend=-1)
    values = data[end_positions].astype(np.uint64)
    for step in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > step)
        values[pending] = (
            values[pending] << 7 | data[end_positions[pending] - step] & 0x7F
        )
    return values
