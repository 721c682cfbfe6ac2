"""Bin packing over a histogram of piece lengths, using linear grouping.

Implements the scheme of Fernandez de la Vega and Lueker (1981), solving its linear program with
Gilmore-Gomory column generation. Sequences with identical piece lengths are stored as a single
run, so time and memory depend on the capacity rather than the number of pieces.
"""

import logging
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

logger = logging.getLogger(__name__)

# Pieces over half the capacity never share a sequence, so rounding them up is lossless at 1/2.
SMALL_PIECE_FRACTIONS = (1 / 4, 1 / 8, 1 / 2)
# Column generation stops once the solution is provably within this relative gap of the optimum.
MAX_OPTIMALITY_GAP = 1e-3

_TOLERANCE = 1e-7


class Run(NamedTuple):
    """A group of ``count`` sequences that each contain pieces of the given ``lengths``."""

    count: int
    lengths: tuple[int, ...]


class Slot(NamedTuple):
    """Placement of the pieces of one ``length`` with ranks in ``[first_rank, stop_rank)``.

    The pieces fill consecutive sequences starting at ``first_sequence``. Each sequence holds
    ``per_sequence`` contiguous pieces starting at ``first_offset``.
    """

    length: int
    first_rank: int
    stop_rank: int
    first_sequence: int
    first_offset: int
    per_sequence: int


def plan_runs(
    histogram: Mapping[int, int], capacity: int, groups: int = 256
) -> list[Run]:
    """Plan the packing of ``histogram[length]`` pieces for each length from 1 to ``capacity``.

    Large lengths are rounded up within ``groups`` equal-count groups; more groups waste less space
    but take longer to optimise. The best small/large cutoff depends on the histogram, so each of
    ``SMALL_PIECE_FRACTIONS`` is tried and the plan with the fewest sequences is returned.
    """
    plans = (
        _build_plan(histogram, capacity, groups, fraction * capacity)
        for fraction in SMALL_PIECE_FRACTIONS
    )
    best_plan = min(plans, key=_count_sequences)
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    logger.info(
        "planned %d sequences; the tokens alone need %d",
        _count_sequences(best_plan),
        lower_bound,
    )
    return best_plan


def _count_sequences(runs: list[Run]) -> int:
    return sum(run.count for run in runs)


def _build_plan(
    histogram: Mapping[int, int], capacity: int, groups: int, small_cutoff: float
) -> list[Run]:
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small_cutoff < length < capacity
    }
    queues_by_size = _build_linear_groups(large_counts, groups)
    sizes = np.array(list(queues_by_size), np.int64)
    demand = np.array(
        [sum(count for _, count in queue) for queue in queues_by_size.values()]
    )
    runs = []
    for configuration, count in _solve_configuration_lp(sizes, demand, capacity):
        runs += _assign_actual_lengths(
            count, [queues_by_size[size] for size in np.repeat(sizes, configuration)]
        )
    remaining_counts = Counter(histogram)
    for run in runs:
        for length in run.lengths:
            remaining_counts[length] -= run.count
    return _pack_best_fit(runs, +remaining_counts, capacity)


def runs_to_slots(runs: list[Run]) -> list[Slot]:
    """Convert runs to slots that cover every (length, rank) pair, numbering sequences from 0."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for run in runs:
        offset = 0
        for length, per_sequence in Counter(run.lengths).items():
            stop_rank = next_rank[length] + per_sequence * run.count
            slots.append(
                Slot(
                    length,
                    next_rank[length],
                    stop_rank,
                    sequence_id,
                    offset,
                    per_sequence,
                )
            )
            next_rank[length] = stop_rank
            offset += per_sequence * length
        sequence_id += run.count
    return slots


def _build_linear_groups(histogram: Mapping[int, int], groups: int) -> dict[int, deque]:
    """Map each rounded-up size to a queue of its actual ``(length, count)`` pairs, longest first."""
    group_size = -(-sum(histogram.values()) // groups)
    queues_by_size = {}
    remaining_in_group = 0
    rounded_size = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not remaining_in_group:
                remaining_in_group = group_size
                rounded_size = length
            num_assigned = min(count, remaining_in_group)
            queues_by_size.setdefault(rounded_size, deque()).append(
                (length, num_assigned)
            )
            count = count - num_assigned
            remaining_in_group = remaining_in_group - num_assigned
    return queues_by_size


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Solve the LP relaxation and yield ``(configuration, count)`` pairs with counts rounded down.

    A configuration is a multiset of sizes that fits in one sequence. If no configuration has a
    value above ``v`` at the current dual prices, the optimum is at least ``1 / v`` times the
    current objective (Farley, 1990).
    """
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / np.diag(basis))
    # Perturb the demands: equal values would cause a tie at nearly every pivot (degeneracy).
    solution = (
        basis_inverse @ (demand + np.linspace(1e-4, 1e-3, len(sizes))) / demand.sum()
    )
    while True:
        dual_prices = basis_inverse.sum(axis=0)
        column = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ column <= 1 + MAX_OPTIMALITY_GAP:
            break
        direction = basis_inverse @ column
        eligible_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible_rows[
            np.argmin(solution[eligible_rows] / direction[eligible_rows])
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        step_size = solution[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        solution -= direction * step_size
        basis_inverse[leaving], solution[leaving], basis[:, leaving] = (
            pivot_row,
            step_size,
            column,
        )
    unmet_demand = demand.copy()
    for column, fraction in zip(basis.T, solution):
        count = min(
            int(fraction * demand.sum()),
            int((unmet_demand[column > 0] // column[column > 0]).min()),
        )
        if count > 0:
            unmet_demand -= count * column
            yield column, count


def _solve_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack problem, vectorised over capacity blocks of the smallest size."""
    min_size = int(sizes.min())
    best_value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    last_item = np.zeros(capacity + 1, np.int64)
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        candidate_values = best_value[capacities[:, None] - sizes] + dual_prices
        last_item[capacities] = candidate_values.argmax(axis=1)
        best_value[capacities] = np.maximum(
            candidate_values[capacities - start, last_item[capacities]], 0
        )
    column = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while best_value[free_space] > 0:
        column[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return column


def _assign_actual_lengths(count: int, queues: list[deque]) -> list[Run]:
    """Replace the rounded sizes in ``count`` copies of a configuration with lengths from ``queues``."""
    runs = [Run(count, ())]
    for queue in queues:
        extended_runs = []
        for num_needed, lengths in runs:
            while num_needed:
                length, num_available = queue.popleft()
                num_assigned = min(num_needed, num_available)
                if num_available > num_assigned:
                    queue.appendleft((length, num_available - num_assigned))
                extended_runs.append(Run(num_assigned, (*lengths, length)))
                num_needed -= num_assigned
        runs = extended_runs
    return runs


def _pack_best_fit(
    runs: list[Run], histogram: Mapping[int, int], capacity: int
) -> list[Run]:
    """Add pieces to ``runs`` using best-fit decreasing, opening new sequences as needed."""
    runs_by_space: list[list[Run]] = [[] for _ in range(capacity + 1)]
    for run in runs:
        runs_by_space[capacity - sum(run.lengths)].append(run)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            free_space = next(
                (space for space in range(length, capacity) if runs_by_space[space]),
                capacity,
            )
            run = (
                runs_by_space[free_space].pop()
                if free_space < capacity
                else Run(count, ())
            )
            per_sequence = min(free_space // length, count)
            num_used = min(run.count, count // per_sequence)
            runs_by_space[free_space - per_sequence * length].append(
                Run(num_used, run.lengths + (length,) * per_sequence)
            )
            if run.lengths and run.count > num_used:
                runs_by_space[free_space].append(Run(run.count - num_used, run.lengths))
            count -= num_used * per_sequence
    return [run for bucket in runs_by_space for run in bucket]
