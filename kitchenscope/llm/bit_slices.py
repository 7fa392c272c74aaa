"""Bit-sliced Hamming distance search, comparing 64 fingerprints at a time.

A block holds 64 fingerprints, one per lane. Bit plane `p` of a block is the 64-bit word containing
bit `p` of each fingerprint. A single XOR compares one bit of a probe fingerprint against the whole
block, and the 64 distances accumulate in bit-sliced counters.
"""

from collections.abc import Iterator

import numpy as np

LANES = 64

# Number of fingerprint-to-block comparisons per vectorized batch.
_COMPARISONS_PER_BATCH = 1 << 15
_PLANES_PER_CHECK = 4
_ALL_LANES_MASK = np.uint64(2**64 - 1)


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into `planes[p, block]`."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    bits_by_plane = np.ascontiguousarray(unpack_bits(padded).T)
    return np.packbits(bits_by_plane, axis=1, bitorder="little").view("<u8")


def find_pairs_within_radius(
    fingerprints: np.ndarray, bucket_starts: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs within the Hamming radius where `bucket_starts[i] <= j < i`."""
    planes = to_bit_planes(fingerprints)
    pending = np.flatnonzero(bucket_starts < np.arange(len(fingerprints)))
    blocks = bucket_starts[pending] // LANES
    while len(pending):
        for offset in range(0, len(pending), _COMPARISONS_PER_BATCH):
            probe_idx = pending[offset : offset + _COMPARISONS_PER_BATCH]
            block_idx = blocks[offset : offset + _COMPARISONS_PER_BATCH]
            skip_low = np.maximum(
                bucket_starts[probe_idx] - block_idx * LANES, 0
            ).astype(np.uint64)
            skip_high = np.maximum((block_idx + 1) * LANES - probe_idx, 0).astype(
                np.uint64
            )
            lane_masks = (_ALL_LANES_MASK << skip_low) & (_ALL_LANES_MASK >> skip_high)
            match_idx, lane_masks = _filter_lanes_by_radius(
                planes, fingerprints[probe_idx], block_idx, lane_masks, radius
            )
            row_idx, lane_idx = np.nonzero(unpack_bits(lane_masks))
            if len(row_idx):
                yield probe_idx[match_idx[row_idx]], block_idx[
                    match_idx[row_idx]
                ] * LANES + lane_idx
        has_more_blocks = (blocks + 1) * LANES < pending
        pending = pending[has_more_blocks]
        blocks = blocks[has_more_blocks] + 1


def _filter_lanes_by_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and filtered lane masks of comparisons with a lane within the radius."""
    # Bias the counters so that a lane overflows exactly when its distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(lane_masks), _ALL_LANES_MASK * np.uint64(bias >> bit & 1))
        for bit in range(counter_bits)
    ]
    active_idx = np.arange(len(lane_masks))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[p, blocks] ^ (probes >> p & 1) * _ALL_LANES_MASK
            for p in (plane, plane + 1)
        )
        # A carry-save adder sums two planes at once; only the carry propagates to higher bits.
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            candidate_idx = np.flatnonzero(lane_masks)
            active_idx, probes, blocks, lane_masks, *counters = (
                values[candidate_idx]
                for values in (active_idx, probes, blocks, lane_masks, *counters)
            )
            if not len(active_idx):
                break
    return active_idx, lane_masks
