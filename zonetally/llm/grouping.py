"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A solution maps each item to a bin. Genes are whole bins, so that offspring inherit well-filled
bins intact.
"""

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1
_INJECTED_BINS = 24
_DISSOLVED_BINS = 160


class Island:
    """Evolve a population of packings. ``sizes`` must be descending and in ``[1, capacity]``."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: list[int]):
        self._sizes = sizes.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)
        self.fewest_possible = _lower_bound(self._sizes, capacity)

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Seed a population with best-fit decreasing and its mutations, so no result is worse."""
        baseline = self._best_fit(np.full(len(self._sizes), _UNASSIGNED))
        return [baseline, *[self.mutate(baseline) for _ in range(population_size - 1)]]

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Return the fittest solutions, best first, stopping early if one is provably optimal."""
        ranked = sorted(
            ((self.cost(solution), solution) for solution in population),
            key=lambda pair: pair[0],
        )
        for _ in range(num_offspring):
            if ranked[0][0][0] <= self.fewest_possible:
                break
            receiver_idx, donor_idx = sorted(self._random.integers(len(ranked), size=2))
            child = self.mutate(
                self.cross(ranked[receiver_idx][1], ranked[donor_idx][1])
            )
            insort(ranked, (self.cost(child), child), key=lambda pair: pair[0])
            del ranked[population_size:]
        return [solution for _, solution in ranked[:population_size]]

    def cost(self, solution: np.ndarray) -> tuple[int, float]:
        """Rank by bin count. Ties favour uneven loads, which are closer to emptying a bin."""
        loads = self._fills(solution)
        return len(loads), -float(np.square(loads, dtype=float).sum())

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject donor bins that pack their items better than the receiver does.

        Receiver bins that overlap them are removed, and their other items reinserted by best fit.
        """
        loads = self._fills(donor)
        gains = np.bincount(
            donor, self._sizes * (loads[donor] - self._fills(receiver)[receiver])
        )
        candidate_bins = self._random.permutation(np.flatnonzero(gains > 0))
        fullest_bins = candidate_bins[
            np.argsort(-loads[candidate_bins], kind="stable")[:_INJECTED_BINS]
        ]
        is_injected = np.isin(donor, fullest_bins)
        child = np.where(
            np.isin(receiver, receiver[is_injected]), _UNASSIGNED, receiver
        )
        child[is_injected] = receiver.max() + 1 + donor[is_injected]
        return self._best_fit(child)

    def mutate(self, solution: np.ndarray) -> np.ndarray:
        """Remove random bins, weighted towards emptier ones, and repack their items."""
        free_space = self._capacity - self._fills(solution)
        order = np.argsort(self._random.exponential(1 / (free_space + 0.25)))
        child = np.where(
            np.isin(solution, order[:_DISSOLVED_BINS]), _UNASSIGNED, solution
        )
        return self._best_fit(self._filled_exactly(child, len(free_space)))

    def _fills(self, solution: np.ndarray) -> np.ndarray:
        return np.bincount(solution + 1, self._sizes)[1:].astype(np.int64)

    def _filled_exactly(self, solution: np.ndarray, next_bin: int) -> np.ndarray:
        """Open a bin for each unassigned item, largest first, if 1 or 2 others fill it exactly."""
        unassigned = np.flatnonzero(solution == _UNASSIGNED)
        items = list(zip(unassigned.tolist(), self._sizes[unassigned].tolist()))
        items_by_size: dict[int, list[int]] = {}
        for item, size in reversed(items):
            items_by_size.setdefault(size, []).append(item)
        size_counts = np.bincount(self._sizes[unassigned], minlength=self._capacity + 1)
        for (item, size), random_value in zip(items, self._random.random(len(items))):
            if solution[item] != _UNASSIGNED:
                continue
            size_counts[size] -= 1
            items_by_size[size].pop()
            free_space = self._capacity - size
            filler_sizes = (
                [free_space]
                if size_counts[free_space]
                else _find_filling_pair(size_counts, free_space, random_value)
            )
            for filler_size in filler_sizes:
                size_counts[filler_size] -= 1
                solution[item] = solution[items_by_size[filler_size].pop()] = next_bin
            next_bin += 1
        return solution

    def _best_fit(self, solution: np.ndarray) -> np.ndarray:
        """Put each unassigned item in the fullest bin it fits, then renumber bins consecutively."""
        loads = self._fills(solution)
        open_bins = np.flatnonzero((loads > 0) & (loads < self._capacity))
        # Encode each bin as (free space << 32 | bin id) so that the list sorts by free space.
        bin_keys = np.sort(
            (self._capacity - loads[open_bins]) << 32 | open_bins
        ).tolist()
        unassigned = np.flatnonzero(solution == _UNASSIGNED)
        assignments = []
        next_bin = len(loads)
        for size_key in (self._sizes[unassigned] << 32).tolist():
            idx = bisect_left(bin_keys, size_key)
            if idx < len(bin_keys):
                bin_key = bin_keys.pop(idx)
            else:
                bin_key = self._capacity << 32 | next_bin
                next_bin = next_bin + 1
            assignments.append(bin_key & 0xFFFFFFFF)
            if bin_key - size_key >= 1 << 32:
                insort(bin_keys, bin_key - size_key)
        solution[unassigned] = assignments
        return (np.cumsum(np.bincount(solution) > 0) - 1)[solution]


def _find_filling_pair(
    size_counts: np.ndarray, free_space: int, random_value: float
) -> list[int]:
    """Find two available sizes summing to ``free_space``. Favour similar ones to save small items."""
    half = free_space // 2
    pair_counts = np.minimum(
        size_counts[: half + 1], size_counts[free_space - half : free_space + 1][::-1]
    )
    pair_counts[half] //= 2 - free_space % 2
    candidates = pair_counts.nonzero()[0]
    if not len(candidates):
        return []
    smaller_size = int(candidates[-1 - int(random_value**3 * len(candidates))])
    return [smaller_size, free_space - smaller_size]


def _lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Compute the Martello-Toth bound: for any k, items of size >= k cannot use free space < k."""
    counts = np.bincount(sizes, minlength=capacity + 2)
    suffix_counts, suffix_volumes = [
        np.cumsum(x[::-1])[::-1] for x in (counts, counts * np.arange(capacity + 2))
    ]
    k = np.arange(1, (capacity + 1) // 2 + 1)
    min_large_size = capacity - k + 1
    bounds = (
        suffix_counts[min_large_size]
        - (suffix_volumes[min_large_size] - suffix_volumes[k]) // capacity
    )
    return int(max(suffix_counts[capacity // 2 + 1], bounds.max()))
