"""A single island of an island-model grouping genetic algorithm for bin packing.

A packing maps each item to a bin index, and its genes are whole bins. Crossover copies some
well-filled bins from one parent, keeps the other parent's bins that share no items with them, and
reinserts the remaining items using best-fit decreasing.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_INJECTED_BINS = 16
_MUTATED_BINS = 4
_ORDER_NOISE = 0.05


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget and sharding parameters for the genetic algorithm.

    Each shard of about `shard_items` items has a ring of `islands`. In each of the `epochs`, an
    island generates `children` offspring for its `population`, then migrates its best packing to
    the next island.
    """

    shard_items: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 6
    children: int = 30
    seed: int = 0


class Island:
    """Evolves a population of packings. Item `lengths` must be sorted in descending order."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng

    def evolve(
        self, packings: list[np.ndarray], evolution: EvolutionConfig
    ) -> list[np.ndarray]:
        """Run one epoch and return the population, best first. The best packing always survives."""
        packings = packings or self._founders(evolution.population)
        ranked = [(self._cost(packing), packing) for packing in packings]
        ranked = sorted(ranked, key=lambda entry: entry[0])[: evolution.population]
        lower_bound = -(-self._lengths.sum() // self._capacity)
        for _ in range(evolution.children):
            (best_num_bins, _), _ = ranked[0]
            if best_num_bins == lower_bound:
                break
            receiver, donor = sorted(self._random.integers(len(ranked), size=2))
            child = self._cross(ranked[receiver][1], ranked[donor][1])
            cost = self._cost(child)
            if all(cost != existing_cost for existing_cost, _ in ranked):
                insort(ranked, (cost, child), key=lambda entry: entry[0])
                ranked.pop()
        return [packing for _, packing in ranked]

    def _founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and slightly perturbed orders."""
        size = len(self._lengths)
        noises = [
            0.0,
            *(self._random.normal(0, _ORDER_NOISE, size) for _ in range(count - 1)),
        ]
        orders = (
            np.argsort(-self._lengths * (1 + noise), kind="stable") for noise in noises
        )
        return [self._best_fit(np.full(size, _UNPLACED), order) for order in orders]

    def _cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Score by bin count. Ties favour uneven loads, which are closer to eliminating a bin."""
        loads = np.bincount(packing, self._lengths)
        return len(loads), -float(loads @ loads)

    def _cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        donor_loads = np.bincount(donor, self._lengths)
        receiver_loads = np.bincount(receiver, self._lengths)
        candidates = np.flatnonzero(donor_loads >= donor_loads.mean())
        is_chosen = np.zeros(len(donor_loads), bool)
        is_chosen[
            self._random.choice(candidates, self._random.integers(1, _INJECTED_BINS))
        ] = True
        is_injected = is_chosen[donor]

        # Remove bins that would duplicate an item. Mutate by also removing the least-loaded bins
        # and a few random ones.
        is_removed = np.zeros(len(receiver_loads), bool)
        is_removed[receiver[is_injected]] = True
        is_removed[np.argsort(receiver_loads, kind="stable")[:_MUTATED_BINS]] = True
        is_removed[self._random.integers(len(receiver_loads), size=_MUTATED_BINS)] = (
            True
        )

        child = np.where(is_removed[receiver], _UNPLACED, receiver)
        child[is_injected] = len(receiver_loads) + donor[is_injected]
        return self._best_fit(child, np.flatnonzero(child == _UNPLACED))

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Renumber bins consecutively, then assign each item to the fullest bin that fits it."""
        is_placed = packing != _UNPLACED
        loads = np.bincount(packing[is_placed], self._lengths[is_placed]).astype(int)
        packing[is_placed] = (np.cumsum(loads > 0) - 1)[packing[is_placed]]
        slacks = (self._capacity - loads[loads > 0]).tolist()
        open_bins = sorted((slack, i) for i, slack in enumerate(slacks) if slack)
        num_bins = len(slacks)
        for item, length in zip(
            items.tolist(), self._lengths[items].tolist(), strict=True
        ):
            best_index = bisect_left(open_bins, (length, 0))
            if best_index < len(open_bins):
                slack, bin_id = open_bins.pop(best_index)
            else:
                slack, bin_id, num_bins = self._capacity, num_bins, num_bins + 1
            packing[item] = bin_id
            if slack > length:
                insort(open_bins, (slack - length, bin_id))
        return packing
