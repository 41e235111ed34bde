"""Word shingle bags (multisets), BagMinHash signatures and exact weighted Jaccard similarity.

See Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets" (2018). Each unit of a shingle's
count has a Poisson process, seeded by the shingle, whose points are assigned to random signature
slots; each slot keeps its earliest point. The probability that two bags match in a slot equals
their weighted Jaccard similarity: the sum of the minimum counts over the sum of the maximum counts.
"""

from collections.abc import Sequence
from hashlib import blake2b
from itertools import pairwise

import numpy as np

from bidlens.llm.arrays import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# Use integer ticks so that sums of interarrival times do not depend on summation order.
_TIME_SCALE = float(1 << 40)
_INFINITE_TIME = np.iinfo(np.int64).max
_MAX_MATRIX_CELLS = 1 << 22


class ShingleBags:
    """Shingle hashes for a batch of texts, sorted within each text with duplicates retained.

    A text shorter than the shingle size produces one shingle. A text with no words also produces
    one, hashed from its raw bytes.
    """

    def __init__(self, texts: Sequence[bytes], shingle_words: int):
        tokens = TokenizedTexts(texts)
        self.sizes = np.maximum(tokens.counts - shingle_words + 1, 1)
        self.offsets = lengths_to_offsets(self.sizes)
        starts = lengths_to_offsets(tokens.counts + shingle_words)
        padded_hashes = np.zeros(starts[-1] + shingle_words, np.uint64)
        padded_hashes[concat_ranges(starts[:-1], tokens.counts)] = tokens.hashes
        for text_index in np.flatnonzero(tokens.counts == 0):
            padded_hashes[starts[text_index]] = int.from_bytes(
                blake2b(texts[text_index], digest_size=8).digest()
            )
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(shingle_words):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]
        self.shingles = mix64(rolling_hashes[concat_ranges(starts[:-1], self.sizes)])
        for bag in self:
            bag.sort()

    def __iter__(self):
        return (
            self.shingles[start:end] for start, end in pairwise(self.offsets.tolist())
        )


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Compute a signature matrix with one row of `num_slots` values per bag.

    Each shingle's Poisson processes form a hierarchy. The unit ranges 1, 2, 3-4, 5-8 and so on each
    use one process with their combined rate. A point descends a binary tree to its unit and is
    accepted only if the bag contains that unit, so a count of n needs O(log n) processes. A process
    stops once it passes the maximum value in its signature.
    """
    run_starts, counts = _find_runs(bags.shingles, bags.offsets)
    node_counts = np.frexp(counts - 1)[1] + 1
    node_ids = concat_ranges(0, node_counts)
    shingle_ids = parent_indices(node_counts)
    bag_ids = parent_indices(bags.sizes)[run_starts][shingle_ids]
    seed = mix64(bags.shingles[run_starts][shingle_ids] + node_ids.view(np.uint64))
    depth = np.maximum(node_ids - 1, 0)
    units_present = counts[shingle_ids] - (1 << node_ids >> 1)
    current_time = np.zeros(len(bag_ids), np.int64)

    signatures = np.full((len(bags.sizes), num_slots), _INFINITE_TIME)
    # Time for a bag to average one point per slot; filling all slots takes about log(num_slots) times that.
    mean_interval = _TIME_SCALE * num_slots / bags.sizes
    horizon = mean_interval * np.log(num_slots)
    while len(bag_ids):
        draw_counts = np.maximum(
            np.ldexp(horizon[bag_ids] - current_time, depth) // _TIME_SCALE, 1
        ).astype(np.int64)
        process_ids = parent_indices(draw_counts)
        offsets = lengths_to_offsets(draw_counts)
        random_bits = mix64(
            seed[process_ids]
            + concat_ranges(1, draw_counts).view(np.uint64) * GOLDEN_GAMMA
        )
        uniform = ((random_bits >> np.uint64(16)).view(np.int64) + 0.5) / (1 << 48)
        elapsed = lengths_to_offsets(
            (np.log(uniform) * -_TIME_SCALE).astype(np.int64) >> depth[process_ids]
        )
        arrival_times = (
            elapsed[1:] + (current_time - elapsed[offsets[:-1]])[process_ids]
        )
        current_time, seed = (
            arrival_times[offsets[1:] - 1],
            seed + draw_counts.view(np.uint64) * GOLDEN_GAMMA,
        )

        points_to_check = np.flatnonzero((units_present < 1 << depth)[process_ids])
        unit_ids = (
            mix64(random_bits[points_to_check]).view(np.int64)
            & (1 << depth[process_ids[points_to_check]]) - 1
        )
        arrival_times[
            points_to_check[unit_ids >= units_present[process_ids[points_to_check]]]
        ] = _INFINITE_TIME
        slot_ids = (random_bits.view(np.int64) & 0xFFFF) * num_slots >> 16
        np.minimum.at(
            signatures.ravel(),
            (bag_ids * num_slots)[process_ids] + slot_ids,
            arrival_times,
        )

        active = np.flatnonzero(current_time < signatures.max(axis=1)[bag_ids])
        bag_ids, seed, depth, units_present, current_time = (
            values[active]
            for values in (bag_ids, seed, depth, units_present, current_time)
        )
        horizon += mean_interval / 2
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature band to an LSH key; equal keys indicate equal values in the same band."""
    banded = signatures.view(np.uint64).reshape(
        -1, num_bands, signatures.shape[1] // num_bands
    )
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(banded.shape[2]):
        keys = mix64(keys + banded[:, :, row])
    return keys.view(np.int64)


def pairwise_jaccard(bags: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity for every pair of sorted bags.

    Numbering each occurrence of a shingle converts bags to sets, whose intersection sizes are the
    incidence matrix times its transpose. Only elements shared by multiple bags get a column.
    """
    sizes = np.array([len(bag) for bag in bags])
    shingles = np.concatenate(bags)
    elements = (
        shingles
        + concat_ranges(0, _find_runs(shingles, lengths_to_offsets(sizes))[1]).view(
            np.uint64
        )
        * GOLDEN_GAMMA
    )
    order = np.argsort(elements)
    run_starts, bag_counts = _find_runs(elements[order], np.array([0, len(order)]))
    run_starts = run_starts[bag_counts > 1]
    bag_counts = bag_counts[bag_counts > 1]
    bag_ids = parent_indices(sizes)[order]
    intersections = np.zeros((len(bags), len(bags)))
    chunk_size = max(1, _MAX_MATRIX_CELLS // len(bags))
    for start in range(0, len(run_starts), chunk_size):
        chunk_counts = bag_counts[start : start + chunk_size]
        incidence = np.zeros((len(bags), len(chunk_counts)), np.float32)
        incidence[
            bag_ids[
                concat_ranges(run_starts[start : start + chunk_size], chunk_counts)
            ],
            parent_indices(chunk_counts),
        ] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)


def _find_runs(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of equal values, splitting runs at each offset."""
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    starts = np.flatnonzero(is_run_start)
    return starts[:-1], np.diff(starts)
