"""A grouping genetic algorithm for filling bins of fixed capacity.

What is worth inheriting in a packing is a well-filled bin as a whole.
Crossover therefore puts whole bins of one parent into the other, takes out the
bins that hold any of the same items, and best-fits the items that lost their
place. A packing is an array with the bin number of every item.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

POPULATION = 5
#: Bins at least this full may be passed on.
WELL_FILLED = 0.98


def best_fit(sizes: np.ndarray, capacity: int, items: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Place ``items`` one by one in the fullest bin with room, or a new one.

    ``bins`` has the bin of each item, -1 for those without. The result
    numbers its bins from 0.
    """
    bins = bins.copy()
    placed = bins >= 0
    _, bins[placed] = np.unique(bins[placed], return_inverse=True)
    filled = np.bincount(bins[placed], sizes[placed]).astype(np.int64)
    rooms = sorted((capacity - int(fill), number) for number, fill in enumerate(filled) if fill < capacity)
    count = len(filled)
    for item, size in zip(items.tolist(), sizes[items].tolist()):
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, count
            count += 1
        bins[item] = number
        if room > size:
            insort(rooms, (room - size, number))
    return bins


def fitness(sizes: np.ndarray, capacity: int, bins: np.ndarray) -> tuple[int, float]:
    """Fewer bins are better; of equally many, unevenly filled ones leave more to gain."""
    filled = np.bincount(bins, sizes) / capacity
    return -len(filled), float((filled ** 2).sum())


def crossover(sizes: np.ndarray, capacity: int, host: np.ndarray, donor: np.ndarray,
              draw: np.random.Generator) -> np.ndarray:
    """``host`` with about half of the well-filled bins of ``donor``."""
    filled = np.bincount(donor, sizes)
    passed_on = (filled >= WELL_FILLED * capacity) & (draw.random(len(filled)) < 0.5)
    injected = passed_on[donor]
    broken = np.zeros(host.max() + 1, bool)
    broken[host[injected]] = True
    return _refill(sizes, capacity, host, broken, injected, donor)


def mutate(sizes: np.ndarray, capacity: int, bins: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Empty the worst-filled bins and some others, and best-fit their items."""
    filled = np.bincount(bins, sizes)
    broken = (filled <= np.partition(filled, min(2, len(filled) - 1))[min(2, len(filled) - 1)]) \
        | (draw.random(len(filled)) < 0.03)
    return _refill(sizes, capacity, bins, broken, np.zeros(len(bins), bool), bins)


def _refill(sizes, capacity, host, broken, injected, donor) -> np.ndarray:
    bins = np.where(injected, donor + len(broken), np.where(broken[host], -1, host))
    lost = np.flatnonzero(bins < 0)
    return best_fit(sizes, capacity, lost[np.argsort(-sizes[lost], kind="stable")], bins)


def evolve(sizes: np.ndarray, capacity: int, migrants: list[np.ndarray], patience: int,
           seed: int) -> np.ndarray:
    """The best packing an island finds, starting from ``migrants`` and fresh packings.

    It ends when no packing can have fewer bins, or when so many generations
    in a row have not saved one.
    """
    if not len(sizes):
        return np.empty(0, np.int64)
    draw = np.random.default_rng(seed)
    least = -(-int(sizes.sum()) // capacity)
    nowhere = np.full(len(sizes), -1)
    people = list(migrants) or [best_fit(sizes, capacity, np.argsort(-sizes, kind="stable"), nowhere)]
    while len(people) < POPULATION:  # best fit, largest first but for some disorder
        people.append(best_fit(sizes, capacity, np.argsort(-sizes * draw.uniform(0.7, 1.0, len(sizes))), nowhere))
    ranked = sorted(((fitness(sizes, capacity, bins), i, bins) for i, bins in enumerate(people)), reverse=True)
    generation = stale = 0
    while -ranked[0][0][0] > least and stale < patience:
        generation, stale, fewest = generation + 1, stale + 1, ranked[0][0][0]
        host, donor = draw.choice(len(ranked), 2, replace=False)
        child = crossover(sizes, capacity, ranked[host][2], ranked[donor][2], draw)
        child = mutate(sizes, capacity, child, draw)
        ranked[-1] = max(ranked[-1], (fitness(sizes, capacity, child), len(people) + generation, child))
        ranked.sort(key=lambda one: one[:2], reverse=True)
        if ranked[0][0][0] > fewest:
            stale = 0
    return ranked[0][2]
