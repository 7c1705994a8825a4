"""Near-optimal bin packing, planned using only a histogram of piece lengths.

Implements the linear grouping scheme of Fernandez de la Vega and Lueker (1981). Sequences with the same layout are
stored as one entry with a count, so time and memory depend on the capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import attrgetter

import numpy as np

_TOLERANCE = 1e-9

# A run of equal-length pieces, as (length, count).
Run = tuple[int, int]


@dataclass(frozen=True)
class Layout:
    """A group of `count` sequences with the same ordered `runs` of pieces and `free` tokens of unused capacity each."""

    runs: tuple[Run, ...]
    free: int
    count: int

    def extended(self, length: int, n_pieces: int, count: int) -> "Layout":
        """Return a layout for `count` of these sequences, each with `n_pieces` pieces of `length` appended."""
        runs = (*self.runs, (length, n_pieces)) if n_pieces else self.runs
        return Layout(runs, self.free - length * n_pieces, count)


def _dequeue_pieces(queue: deque[Run], limit: int) -> Iterator[Run]:
    """Remove up to `limit` pieces from the front of the queue and yield them as runs."""
    while limit and queue:
        length, count = queue.popleft()
        if count > limit:
            queue.appendleft((length, count - limit))
        yield length, min(count, limit)
        limit -= min(count, limit)


def build_linear_groups(
    large_pieces: list[Run], n_groups: int
) -> dict[int, deque[Run]]:
    """Partition the pieces, longest first, into groups of equal cardinality, keyed by their rounded-up length."""
    queue = deque(sorted(large_pieces, reverse=True))
    cardinality = -(-sum(count for _, count in queue) // n_groups)
    groups: dict[int, deque[Run]] = {}
    while queue:
        groups.setdefault(queue[0][0], deque()).extend(
            _dequeue_pieces(queue, cardinality)
        )
    return groups


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack problem to find, for each size, the highest-value configuration containing it."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for sub_capacity in range(sizes.min(), capacity + 1):
        candidate_values = np.where(
            sizes <= sub_capacity,
            prices + best_value[np.maximum(sub_capacity - sizes, 0)],
            0,
        )
        best_item = candidate_values.argmax()
        if candidate_values[best_item] > _TOLERANCE:
            best_value[sub_capacity], last_item[sub_capacity] = (
                candidate_values[best_item],
                best_item,
            )
    configurations = np.eye(len(sizes))
    remaining_capacity = capacity - sizes
    while (active_rows := np.flatnonzero(last_item[remaining_capacity] >= 0)).size:
        added_items = last_item[remaining_capacity[active_rows]]
        configurations[active_rows, added_items] += 1
        remaining_capacity[active_rows] -= sizes[added_items]
    return configurations


def solve_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations (pieces of each size per sequence) and usage counts that minimise the sequence count.

    The linear programme is solved by the simplex method with column generation (Gilmore and Gomory, 1961).
    The iteration limit guards against cycling. Every iteration stays feasible, so hitting it cannot drop any pieces.
    """
    basis = np.diag(capacity // sizes).astype(float)
    basis_inverse = np.diag(1 / basis.diagonal())
    # Perturb the demands slightly to avoid stalling on degenerate pivots.
    usage = basis_inverse @ (
        demand * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    )
    column_pool = basis.copy()
    for _ in range(100 * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        column_values = column_pool @ dual_prices
        if column_values.max() <= 1 + _TOLERANCE:
            column_pool = _solve_knapsack(sizes, dual_prices, capacity)
            column_values = column_pool @ dual_prices
            if column_values.max() <= 1 + _TOLERANCE:
                break
        entering = column_pool[column_values.argmax()]
        direction = basis_inverse @ entering
        ratios = np.where(direction > 1e-7, usage / np.maximum(direction, 1e-7), np.inf)
        leaving = ratios.argmin()
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        usage = np.maximum(usage - ratios[leaving] * direction, 0)
        basis_inverse[leaving], usage[leaving], basis[leaving] = (
            pivot_row,
            ratios[leaving],
            entering,
        )
    return basis.astype(np.int64), usage


def _fill_configuration(
    slots: list[deque[Run]], count: int, capacity: int
) -> list[Layout]:
    """Fill `count` sequences of one configuration with actual pieces, taken from each slot's group."""
    layouts = [Layout((), capacity, count)]
    for group in slots:
        next_layouts = []
        for layout in layouts:
            filled = [
                layout.extended(length, 1, n_pieces)
                for length, n_pieces in _dequeue_pieces(group, layout.count)
            ]
            next_layouts += [
                *filled,
                layout.extended(
                    0, 0, layout.count - sum(part.count for part in filled)
                ),
            ]
        layouts = [layout for layout in next_layouts if layout.count]
    return [layout for layout in layouts if layout.runs]


def pack_best_fit_decreasing(
    layouts: list[Layout], pieces: list[Run], capacity: int
) -> list[Layout]:
    """Assign each piece, longest first, to the fullest sequence it fits in, or to a new one if it fits in none."""
    by_free_space = attrgetter("free")
    layouts = sorted(layouts, key=by_free_space)
    for length, remaining in sorted(pieces, reverse=True):
        while remaining:
            index = bisect_left(layouts, length, key=by_free_space)
            is_new = index == len(layouts)
            target = Layout((), capacity, remaining) if is_new else layouts.pop(index)
            n_pieces = min(target.free // length, remaining)
            n_sequences = min(target.count, remaining // n_pieces)
            insort(
                layouts,
                target.extended(length, n_pieces, n_sequences),
                key=by_free_space,
            )
            if n_sequences < target.count and not is_new:
                insort(
                    layouts,
                    target.extended(0, 0, target.count - n_sequences),
                    key=by_free_space,
                )
            remaining -= n_pieces * n_sequences
    return layouts


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small_share: float
) -> list[Layout]:
    """Plan layouts that hold exactly the pieces in the length histogram.

    Pieces longer than `small_share` of the capacity are considered large. Rounding down the LP solution leaves a few
    per group unassigned, and these are packed with the small pieces. Full-length pieces need no planning.
    """
    large_pieces = {
        length: count
        for length, count in histogram.items()
        if small_share * capacity < length < capacity
    }
    groups = build_linear_groups(list(large_pieces.items()), n_groups)
    layouts = []
    if groups:
        sizes = np.array(list(groups))
        demand = np.array(
            [sum(count for _, count in group) for group in groups.values()]
        )
        for configuration, usage in zip(*solve_configurations(sizes, demand, capacity)):
            slots = [groups[size] for size in np.repeat(sizes, configuration)]
            layouts += _fill_configuration(slots, int(usage + 1e-3), capacity)
    ungrouped = [run for run in histogram.items() if run[0] not in large_pieces]
    return pack_best_fit_decreasing(
        layouts,
        ungrouped + [run for group in groups.values() for run in group],
        capacity,
    )
