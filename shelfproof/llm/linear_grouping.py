"""Plan bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981).

The plan is built from a histogram of item lengths, and identical sequences are stored as one run
with a count. Its size and cost therefore depend on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

# Stop solving the configuration LP at this relative optimality gap or after this many passes.
_TOLERANCE = 1e-4
_PRICING_PASSES = 100


class Run(NamedTuple):
    """``count`` sequences with the same ``(length, n_items)`` contents and ``free`` space."""

    free: int
    contents: tuple[tuple[int, int], ...]
    count: int

    def adding(self, length: int, n_items: int, count: int) -> "Run":
        """Return ``count`` of these sequences, each with ``n_items`` more items of ``length``."""
        return Run(
            self.free - length * n_items, (*self.contents, (length, n_items)), count
        )

    def trading(self, old_length: int, new_length: int, count: int) -> "Run":
        """Return ``count`` of these sequences, each with one item swapped for another length."""
        contents = list(self.contents)
        contents[contents.index((old_length, 1))] = new_length, 1
        return Run(self.free + old_length - new_length, tuple(contents), count)


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, epsilon: float
) -> list[Run]:
    """Plan sequences that contain exactly the items counted in ``histogram``.

    Items longer than ``epsilon * capacity`` are large and are split into ``1 / epsilon**2`` groups.
    """
    large_items = {
        length: n for length, n in histogram.items() if length > epsilon * capacity
    }
    groups = split_into_equal_groups(large_items, round(epsilon**-2))
    sizes = np.array(list(groups), np.int64)
    demand = np.array([sum(n for _, n in group) for group in groups.values()], np.int64)
    runs = []
    for configuration, n_sequences in _round_down_lp_solution(sizes, demand, capacity):
        slots = [groups[size] for size in np.repeat(sizes, configuration).tolist()]
        runs += _fill_rounded_slots(Run(capacity, (), n_sequences), slots)
    remaining_items = Counter(
        {length: n for length, n in histogram.items() if length not in large_items}
    )
    for length, n in (entry for group in groups.values() for entry in group):
        remaining_items[length] += n
    return pack_best_fit(
        consolidate_free_space(runs, epsilon * capacity), remaining_items, capacity
    )


def split_into_equal_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, deque]:
    """Partition the items, longest first, into groups of equal cardinality.

    Each group is a queue of ``(length, n_items)`` keyed by its maximum length, to which all its
    items are rounded up. Groups that round to the same size are merged.
    """
    cardinality = -(-sum(histogram.values()) // n_groups)
    groups, free_slots = {}, 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if not free_slots:
                group = groups.setdefault(length, deque())
                free_slots = cardinality
            n_assigned = min(remaining, free_slots)
            group.append((length, n_assigned))
            remaining = remaining - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def consolidate_free_space(runs: list[Run], usable: float) -> list[Run]:
    """Swap items between sequences so that free space is zero or above ``usable`` where possible.

    Rounding up leaves most sequences with a gap too small for any item. Swapping an item for one
    longer by exactly that gap fills the sequence and accumulates the free space in its partner.
    """
    finalized = []
    pending = []
    free_space_heap = []
    indices_by_length = defaultdict(list)

    def enqueue_run(run: Run) -> None:
        heappush(free_space_heap, (run.free, len(pending)))
        for length, _ in run.contents:
            indices_by_length[length].append(len(pending))
        pending.append(run)

    def take_sequences(index: int, max_count: int) -> Run:
        run = pending[index]
        pending[index] = run._replace(count=max(run.count - max_count, 0))
        return run._replace(count=min(run.count, max_count))

    for run in runs:
        enqueue_run(run)
    while free_space_heap and free_space_heap[0][0] <= usable:
        _, index = heappop(free_space_heap)
        run = take_sequences(index, remaining := pending[index].count)
        for length, _ in run.contents if run.free else ():
            partner_indices = indices_by_length[target_length := length + run.free]
            while remaining and partner_indices:
                partner = take_sequences(partner_indices[-1], remaining)
                if not partner.count:
                    partner_indices.pop()
                    continue
                finalized.append(run.trading(length, target_length, partner.count))
                enqueue_run(partner.trading(target_length, length, partner.count))
                remaining -= partner.count
        finalized.append(run._replace(count=remaining))
    return [run for run in finalized + pending if run.count]


def pack_best_fit(
    runs: list[Run], histogram: Mapping[int, int], capacity: int
) -> list[Run]:
    """Pack the items into ``runs`` using best-fit decreasing, opening new sequences as needed."""
    sorted_runs = sorted(runs)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(sorted_runs, (length,))
            run = (
                sorted_runs.pop(index)
                if index < len(sorted_runs)
                else Run(capacity, (), remaining)
            )
            items_per_sequence = min(run.free // length, remaining)
            n_sequences = min(run.count, remaining // items_per_sequence)
            insort(sorted_runs, run.adding(length, items_per_sequence, n_sequences))
            if run.contents and n_sequences < run.count:
                insort(sorted_runs, run._replace(count=run.count - n_sequences))
            remaining -= items_per_sequence * n_sequences
    return sorted_runs


def _fill_rounded_slots(empty_run: Run, slots: list[deque]) -> list[Run]:
    """Fill each rounded slot of the sequences with an actual length taken from its group."""
    filled_runs = [empty_run]
    for group in slots:
        pending_runs, filled_runs = filled_runs, []
        for run in pending_runs:
            remaining = run.count
            while remaining:
                length, n_available = group.popleft()
                n_assigned = min(remaining, n_available)
                if n_assigned < n_available:
                    group.appendleft((length, n_available - n_assigned))
                filled_runs.append(run.adding(length, 1, n_assigned))
                remaining -= n_assigned
    return filled_runs


def _round_down_lp_solution(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple]:
    """Yield the LP's configurations with their counts rounded down. Best fit packs the remainder."""
    if not len(sizes):
        return
    remaining_demand = demand.copy()
    for configuration, fractional_count in zip(
        *_solve_configuration_lp(sizes, demand, capacity)
    ):
        is_used = configuration > 0
        n_sequences = min(
            int(fractional_count + 1e-6),
            int((remaining_demand[is_used] // configuration[is_used]).min()),
        )
        if n_sequences > 0:
            remaining_demand -= n_sequences * configuration
            yield configuration, n_sequences


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple:
    """Meet ``demand`` with the fewest sequences, using the simplex method with column generation.

    Returns the configurations, each a row of item counts per size, and their fractional sequence
    counts. The solution remains feasible at every step.
    """
    basis = _SimplexBasis(demand)
    for exhausted_index, configuration in _generate_greedy_configurations(
        sizes, demand, capacity
    ):
        basis.exchange(configuration, exhausted_index)
    lower_bound = sizes @ demand / capacity
    for _ in range(_PRICING_PASSES):
        candidates = _solve_pricing_knapsack(sizes, basis.prices, capacity)
        objective = basis.uses.sum()
        lower_bound = max(lower_bound, objective / basis.worth(candidates).max())
        if objective <= lower_bound * (1 + _TOLERANCE):
            break
        for _ in range(1 + len(sizes) // 8):
            if (dual_values := basis.worth(candidates)).max() < 1 + _TOLERANCE:
                break
            basis.exchange(candidates[dual_values.argmax()])
    return basis.configurations, basis.uses


class _SimplexBasis:
    """A simplex basis with one configuration per size, initially holding a single item each.

    Matrix products avoid multithreaded BLAS, which stalls under CPU contention.
    """

    def __init__(self, demand: np.ndarray):
        self.configurations = np.eye(len(demand), dtype=np.int64)
        self.uses = demand.astype(np.float64)
        self.prices = np.ones(len(demand))
        self._inverse = np.eye(len(demand))

    def worth(self, configurations: np.ndarray) -> np.ndarray:
        """Return the total dual price of each configuration's items, in units of sequences."""
        return np.einsum("...j,j", configurations, self.prices)

    def exchange(self, entering: np.ndarray, leaving: int | None = None) -> None:
        """Pivot ``entering`` into the basis at ``leaving``, by default chosen by the ratio test."""
        size_indices = np.flatnonzero(entering)
        direction = (self._inverse[:, size_indices] * entering[size_indices]).sum(
            axis=1
        )
        if leaving is None:
            candidate_rows = np.flatnonzero(direction > 1e-7)
            leaving = candidate_rows[
                (self.uses[candidate_rows] / direction[candidate_rows]).argmin()
            ]
        pivot_row, step_size = (
            array[leaving] / direction[leaving] for array in (self._inverse, self.uses)
        )
        affected_rows = np.flatnonzero(abs(direction) > 1e-12)
        self._inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        self.uses = np.maximum(self.uses - step_size * direction, 0)
        self.prices = self.prices - (self.worth(entering) - 1) * pivot_row
        self.configurations[leaving], self._inverse[leaving] = entering, pivot_row
        self.uses[leaving] = step_size


def _generate_greedy_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple]:
    """Yield warm-start configurations, built greedily from the largest sizes that fit.

    Each is paired with the index of the size whose demand it exhausts.
    """
    remaining_demand = demand.astype(np.float64)
    has_demand = np.ones(len(sizes), bool)
    while has_demand.any():
        configuration = np.zeros(len(sizes), np.int64)
        free_space = capacity
        while (fits := has_demand & (sizes <= free_space)).any():
            configuration[fits.argmax()], free_space = divmod(
                free_space, sizes[fits.argmax()]
            )
        size_indices = np.flatnonzero(configuration)
        ratios = remaining_demand[size_indices] / configuration[size_indices]
        remaining_demand -= ratios.min() * configuration
        has_demand[size_indices[ratios.argmin()]] = False
        yield size_indices[ratios.argmin()], configuration


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-priced configuration containing each size, using one knapsack DP table."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    step = sizes.min()
    for start in range(step, capacity + 1, step):
        capacities = np.arange(start, min(start + step, capacity + 1))
        residuals = capacities[:, None] - sizes
        values = np.where(
            residuals >= 0, best_values[np.maximum(residuals, 0)] + prices, 0
        )
        best_values[capacities] = np.maximum(values.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_values[capacities] > 0, values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[capacities] >= 0)):
        size_indices = last_item[capacities[active_rows]]
        configurations[active_rows, size_indices] += 1
        capacities[active_rows] -= sizes[size_indices]
    return configurations
