"""A grouping genetic algorithm for bin packing on a single island (based on Falkenauer, 1996).

Each gene is a whole bin. A packing is an array mapping each item to its bin. Bins are numbered
consecutively from 0, and items are indexed in descending order of length.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
# A crossover injects up to this fraction of the bins, so its effect scales with the packing size.
_REACH, _LEAST_REACH = 1 / 64, 8


@dataclass
class Island:
    """Evolves packings of items with the given `lengths`, sorted in descending order."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def fills(self, packing: np.ndarray) -> np.ndarray:
        is_placed = packing != _UNPLACED
        return np.bincount(packing[is_placed], self.lengths[is_placed]).astype(np.int64)

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus a fraction that rewards concentrating free space in few bins."""
        fill_ratios = self.fills(packing) / self.capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def fewest_possible_bins(self) -> int:
        """Return the Martello-Toth lower bound: one bin per long item, plus enough for the rest."""
        is_long = 2 * self.lengths > self.capacity
        slack = self.capacity - self.lengths[is_long]
        short_lengths = self.lengths[~is_long]
        # For each size, sum the short items at least that long and subtract the slack in the
        # long items' bins that could hold an item of that size.
        n_sizes = self.capacity + 1
        excess = np.bincount(short_lengths, short_lengths, n_sizes) - np.bincount(
            slack, slack, n_sizes
        )
        return int(
            is_long.sum() + np.ceil(np.cumsum(excess[::-1]).max() / self.capacity)
        )

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: one best-fit decreasing packing plus random tight packings.

        Including best-fit decreasing ensures that the result is never worse than that baseline.
        """
        empty_packing = np.full(len(self.lengths), _UNPLACED)
        random_packings = (
            self.repair(empty_packing, self.lengths, self.capacity)
            for _ in range(count - 1)
        )
        return [self.best_fit(empty_packing), *random_packings]

    def evolve(
        self, population: list[np.ndarray], size: int, children: int
    ) -> list[np.ndarray]:
        """Generate up to `children` offspring and return the `size` best packings, best first."""
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population),
            key=lambda pair: pair[0],
        )
        lower_bound = self.fewest_possible_bins()
        for _ in range(children):
            if ranked[0][0] < lower_bound:
                break
            tournament_winners = self.random.integers(len(ranked), size=(2, 2)).min(
                axis=1
            )
            child = self.crossover(
                *(ranked[winner][1] for winner in tournament_winners)
            )
            cost = self.cost(child)
            if all(cost != other_cost for other_cost, _ in ranked):
                insort(ranked, (cost, child), key=lambda pair: pair[0])
                del ranked[size:]
        return [packing for _, packing in ranked[:size]]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove receiver bins that share their items, and repair.

        As a mutation, some of the receiver's emptiest bins are also removed, along with random bins
        whose items may complement theirs. The slack allowed in a new bin is that of a random
        receiver bin, so the threshold gets stricter as the packing improves.
        """
        donor_fills = self.fills(donor)
        slack = self.capacity - self.fills(receiver)
        max_bins = max(_LEAST_REACH, int(_REACH * len(slack)))
        n_injected, n_underfilled, n_random = self.random.integers(1, max_bins + 1, 3)
        well_filled_bins = np.flatnonzero(donor_fills >= np.median(donor_fills))
        is_injected = np.isin(donor, self.random.choice(well_filled_bins, n_injected))
        underfilled_bins = np.argsort(slack * self.random.random(len(slack)))[
            -n_underfilled:
        ]
        random_bins = self.random.integers(len(slack), size=n_random)
        is_removed = np.isin(
            receiver,
            np.concatenate([receiver[is_injected], underfilled_bins, random_bins]),
        )
        partial_packing = np.where(is_removed, _UNPLACED, receiver)
        child = np.where(is_injected, donor + len(slack), partial_packing)
        return self.repair(
            child, urgency=slack[receiver], most_room=self.random.choice(slack)
        )

    def repair(
        self, packing: np.ndarray, urgency: np.ndarray, most_room: int
    ) -> np.ndarray:
        """Pack unplaced items into new bins with at most `most_room` slack, then best-fit the rest.

        Items are processed in descending order of `urgency`. After a crossover, this prioritizes
        items from the emptiest bins, so hard-to-place items are matched with short items first.
        """
        packing, next_bin = packing.copy(), packing.max() + 1
        unplaced = self.random.permutation(np.flatnonzero(packing == _UNPLACED))
        unplaced = unplaced[np.argsort(urgency[unplaced], kind="stable")]
        length_counts = np.bincount(self.lengths[unplaced], minlength=self.capacity + 1)
        queue = list(zip(unplaced.tolist(), self.lengths[unplaced].tolist()))
        items_by_length = defaultdict(list)
        unmatched_lengths = set()
        for item, length in queue:
            items_by_length[length].append(item)
        for item, length in reversed(queue):
            if packing[item] != _UNPLACED or length in unmatched_lengths:
                continue
            item_lengths = self._take_a_bin(length_counts, length)
            if self.capacity - sum(item_lengths) <= most_room:
                packing[
                    [items_by_length[item_length].pop() for item_length in item_lengths]
                ] = next_bin
                next_bin += 1
            else:
                np.add.at(length_counts, item_lengths, 1)
                unmatched_lengths.add(length)
        return self.best_fit(packing)

    def best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Put each unplaced item, longest first, into the fullest bin that has room for it."""
        packing, fills = packing.copy(), self.fills(packing)
        partial_bins = np.flatnonzero((fills > 0) & (fills < self.capacity))
        open_bins = sorted(
            zip((self.capacity - fills[partial_bins]).tolist(), partial_bins.tolist())
        )
        unplaced = np.flatnonzero(packing == _UNPLACED)
        next_bin = len(fills)
        for item, length in zip(unplaced.tolist(), self.lengths[unplaced].tolist()):
            best_index = bisect_left(open_bins, (length,))
            if best_index == len(open_bins):
                open_bins.append((self.capacity, next_bin))
                next_bin += 1
            slack, packing[item] = best_bin = open_bins.pop(best_index)
            if slack > length:
                insort(open_bins, (slack - length, best_bin[1]))
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _take_a_bin(self, length_counts: np.ndarray, length: int) -> list[int]:
        """Greedily fill one bin, starting with `length`, and return the lengths of its items.

        Decrements `length_counts` in place. The bin may end up only partially filled.
        """
        item_lengths, slack = [], self.capacity
        while length:
            item_lengths.append(length)
            length_counts[length] -= 1
            slack -= length
            length = self._next_length(length_counts, slack)
        return item_lengths

    def _next_length(self, length_counts: np.ndarray, slack: int) -> int:
        """Return the next item length to add to a bin, or 0 if nothing fits.

        Prefers an exact fit, then one item of a pair that fits exactly, then the longest that fits.
        """
        if not slack or length_counts[slack]:
            return slack
        pair_counts = (
            length_counts[: slack // 2 + 1]
            * length_counts[slack : (slack - 1) // 2 : -1]
        )
        if slack % 2 == 0:
            pair_counts[-1] = (pair_counts[-1] - length_counts[slack // 2]) // 2
        cum_weights = pair_counts.cumsum()
        if cum_weights[-1]:
            return int(
                cum_weights.searchsorted(
                    self.random.random() * cum_weights[-1], "right"
                )
            )
        return int(np.flatnonzero(length_counts[:slack]).max(initial=0))
