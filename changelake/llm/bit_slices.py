"""Bit-sliced Hamming search: each word operation compares a fingerprint with 64 others at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from changelake.llm.texts import sizes_to_offsets

BITS = LANES = 64
_ALL_LANES = np.uint64(2**LANES - 1)
# Probe-to-block comparisons per vectorized batch; each comparison yields at most 64 pairs.
_COMPARISON_BATCH_SIZE = 16_384
_PLANES_BETWEEN_CHECKS = 8


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: lane ``i`` of ``planes[bit, block]`` is that bit of value ``64 * block + i``."""
    bits = _unpack_bits(np.pad(values, (0, -len(values) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_hamming_pairs(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, all index pairs ``i < starts[i] <= j < ends[i]`` within Hamming distance ``radius``."""
    planes = to_bit_planes(values)
    offsets = sizes_to_offsets(
        np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    )
    for batch_start in range(0, offsets[-1], _COMPARISON_BATCH_SIZE):
        comparisons = np.arange(
            batch_start, min(batch_start + _COMPARISON_BATCH_SIZE, offsets[-1])
        )
        probes = np.searchsorted(offsets, comparisons, "right") - 1
        blocks = starts[probes] // LANES + comparisons - offsets[probes]
        range_masks = _lane_mask_from(
            starts[probes] - LANES * blocks
        ) & ~_lane_mask_from(ends[probes] - LANES * blocks)
        bits = _varying_bits(values[probes[0] : ends[probes].max()])
        indices, lanes = _find_lanes_within_radius(
            planes, bits, values[probes], blocks, range_masks, radius
        )
        match_counts = np.bitwise_count(lanes)
        lane = np.flatnonzero(_unpack_bits(lanes).view(np.bool_)) & LANES - 1
        yield np.repeat(probes[indices], match_counts), np.repeat(
            LANES * blocks[indices], match_counts
        ) + lane


def _varying_bits(values: np.ndarray) -> list[int]:
    """Return the bit positions at which any two values differ, padded to an even count."""
    varying_mask = int(np.bitwise_or.reduce(values ^ values[0]))
    bits = sorted(range(BITS), key=lambda bit: not varying_mask >> bit & 1)
    return bits[: varying_mask.bit_count() + varying_mask.bit_count() % 2]


def _find_lanes_within_radius(
    planes: np.ndarray,
    bits: list[int],
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of unpruned comparisons and the masks of their ``lanes`` within the radius.

    ``counters[digit]`` holds one binary digit of all 64 distances. Counters are biased so that a distance above
    the radius overflows and clears its lane. Comparisons with no active lanes are pruned periodically.
    """
    counter_width = max(radius.bit_length(), 1)
    bias = 2**counter_width - 1 - radius
    counters = [
        np.full_like(lanes, _ALL_LANES if bias >> digit & 1 else 0)
        for digit in range(counter_width)
    ]
    indices = np.arange(len(lanes))
    for bits_read in range(2, len(bits) + 1, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ -(probes >> bit & 1)
            for bit in bits[bits_read - 2 : bits_read]
        )
        # A carry-save adder sums two planes and the lowest digit; half adders propagate the carry.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for digit in range(1, counter_width):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lanes = lanes & ~carry
        if bits_read % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lanes)
            indices, probes, blocks, lanes = (
                indices[active],
                probes[active],
                blocks[active],
                lanes[active],
            )
            counters = [counter[active] for counter in counters]
    return indices, lanes


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return np.where(
        lane < LANES, _ALL_LANES << np.clip(lane, 0, LANES - 1).astype(np.uint64), 0
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
