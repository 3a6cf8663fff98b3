"""Query planning for Hamming distance search on 64-bit values, using the general pigeonhole principle.

Split the bits into m partitions and assign thresholds of at least -1 that sum to d - m + 1. Two
values within distance d are then within the threshold in at least one partition. Any such allocation
is exact, so each value uses the one with the lowest estimated cost: -1 where its bit pattern is
common, and higher where it is rare. Grouping correlated bits increases that skew. Based on
Qin, Wang, Xiao, Wang, Lin and Ishikawa, "GPH: Similarity Search in Hamming Space" (ICDE 2018).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import combinations

import numpy as np

BITS = 64
# Candidate counts are estimated from exact histograms over groups of at most this many bits.
_HISTOGRAM_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 50
_PROBE_BATCH_SIZE = 1 << 19

Partitions = Sequence[np.ndarray]


def bit_agreement(values: np.ndarray) -> np.ndarray:
    """For each pair of bits, count the values where they agree minus those where they differ."""
    signs = (values[:, None] >> np.arange(BITS) & 1) * 2.0 - 1.0
    return (signs.T @ signs).astype(np.int64)


def partition_bits(agreement: np.ndarray, num_partitions: int) -> Partitions:
    """Split the bits evenly into partitions, greedily adding the most correlated bit to each."""
    correlations = np.abs(agreement).astype(float)
    unassigned, partitions = list(range(BITS)), []
    for size in map(len, np.array_split(unassigned, num_partitions)):
        members = []
        while len(members) < size:
            scores = correlations[np.ix_(unassigned, members or unassigned)].sum(axis=1)
            members.append(unassigned.pop(int(scores.argmax())))
        partitions.append(np.array(members))
    return partitions


def choose_partition_count(num_values: int, max_distance: int) -> int:
    """Choose three partitions, or two if random bucket collisions outweigh the extra probes."""

    def estimate_cost(count: int) -> float:
        return count_balanced_probes(count, max_distance) * (
            _PROBE_COST + num_values / 2 ** (BITS / count)
        )

    return min((3, 2), key=estimate_cost)


def count_balanced_probes(num_partitions: int, max_distance: int) -> int:
    """Count the probes per value when thresholds are spread as evenly as possible over partitions."""
    allocations = map(len, np.array_split(range(max_distance + 1), num_partitions))
    return sum(
        _hamming_ball_size(BITS // num_partitions, allocation - 1)
        for allocation in allocations
    )


def histograms(values: np.ndarray, partitions: Partitions) -> np.ndarray:
    """Count the occurrences of each bit pattern, for every bit group in every partition."""
    groups = [group for bits in partitions for group in _split_histogram_groups(bits)]
    return np.array(
        [
            np.bincount(_extract_bits(values, g), minlength=1 << _HISTOGRAM_BITS)
            for g in groups
        ]
    )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the lowest-cost thresholds for an exact search by dynamic programming over partitions.

    `costs[partition, threshold + 1, value]` covers thresholds from -1 to the search distance.
    Returns `thresholds[partition, value]`.
    """
    _, num_choices, num_values = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = np.full((num_choices, num_choices, num_values), np.inf)
        for allocation in range(num_choices):
            options[allocation:, allocation] = (
                min_costs[: num_choices - allocation] + cost[allocation]
            )
        min_costs = options.min(axis=1)
        backpointers.append(options.argmin(axis=1))

    remaining = np.full(num_values, num_choices - 1)
    allocations = []
    for choice in reversed(backpointers):
        allocations.append(choice[remaining, np.arange(num_values)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


class ProbePlan:
    """Determines the buckets a value is indexed in and those it probes to find all its neighbours.

    A bucket key combines a partition index and a bit pattern. `counts` holds the `histograms` of
    all values. It only affects cost: the search is exact regardless of the counts.
    """

    def __init__(self, partitions: Partitions, counts: np.ndarray, max_distance: int):
        self._partitions = partitions
        self._max_distance = max_distance
        self._total = int(counts[0].sum())
        freqs = iter(counts / max(self._total, 1))
        self._shares_at = [
            [
                (group, self._by_distance(next(freqs), len(group)))
                for group in _split_histogram_groups(bits)
            ]
            for bits in partitions
        ]

    def entries(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each partition's index entries as parallel arrays of bucket keys and values."""
        for index, bits in enumerate(self._partitions):
            yield index << 32 | _extract_bits(values, bits), values

    def probes(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of probes as parallel arrays of bucket keys and query values."""
        for bits, thresholds, (buckets, _) in zip(
            self._partitions, self.thresholds(values), self.entries(values)
        ):
            for threshold in np.unique(thresholds[thresholds >= 0]).tolist():
                masks = _bit_flip_masks(len(bits), threshold)
                indices = np.flatnonzero(thresholds == threshold)
                batch_size = max(_PROBE_BATCH_SIZE // len(masks), 1)
                for batch in np.split(
                    indices, range(batch_size, len(indices), batch_size)
                ):
                    yield (buckets[batch, None] ^ masks).ravel(), values[batch].repeat(
                        len(masks)
                    )

    def thresholds(self, values: np.ndarray) -> np.ndarray:
        """Return the threshold for each value in each partition."""
        costs = np.zeros((len(self._partitions), self._max_distance + 2, len(values)))
        for index, bits in enumerate(self._partitions):
            num_probes = [
                [_hamming_ball_size(len(bits), radius)]
                for radius in range(self._max_distance + 1)
            ]
            costs[index, 1:] = self.candidates(values, index) + _PROBE_COST * np.array(
                num_probes
            )
        return allocate_thresholds(costs)

    def candidates(self, values: np.ndarray, partition: int) -> np.ndarray:
        """Estimate candidate counts for each threshold from 0, assuming independent bit groups."""
        probs = np.zeros((self._max_distance + 1, len(values)))
        probs[0] = 1
        for group, table in self._shares_at[partition]:
            group_probs = table[:, _extract_bits(values, group)]
            probs = np.array(
                [
                    (probs[: d + 1] * group_probs[d::-1]).sum(0)
                    for d in range(len(probs))
                ]
            )
        return self._total * probs.cumsum(axis=0)

    def _by_distance(self, freqs: np.ndarray, width: int) -> np.ndarray:
        """Build `table[d, pattern]`, the fraction of values at exactly distance d from the pattern."""
        patterns = np.arange(1 << width)
        table = np.zeros((self._max_distance + 1, len(patterns)), np.float32)
        table[0] = freqs[patterns]
        for bit in range(width):
            table[1:] += table[:-1, patterns ^ 1 << bit]
        return table


def _split_histogram_groups(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))


def _extract_bits(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return sum(
        (values >> bit & 1) << position for position, bit in enumerate(bits.tolist())
    )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


@cache
def _bit_flip_masks(width: int, radius: int) -> np.ndarray:
    bit_masks = [1 << bit for bit in range(width)]
    return np.array(
        [sum(bits) for n in range(radius + 1) for bits in combinations(bit_masks, n)]
    )
