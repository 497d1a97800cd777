"""Plan sequences from a length histogram with the configuration linear program (Gilmore and Gomory, 1961).

A *pattern* lists the piece lengths in one sequence. The LP minimizes the number of sequences, allowing fractional
pattern counts, subject to every piece having a slot. Its size depends only on the capacity, not on the corpus.
"""

import logging
import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import chain, islice
from typing import NamedTuple

import numpy as np

logger = logging.getLogger(__name__)

# Piece lengths in descending order.
Pattern = tuple[int, ...]

# The solver stops once a rounded plan is within this relative optimality gap, or after MAX_STEPS iterations.
TOLERANCE = 1e-4
MAX_STEPS = 60

# Each step scales a pattern's amount by exp(learning rate * profit at the current dual prices).
_LEARNING_RATE = 60.0
_BALANCING_PASSES = 25
# A new pattern's initial amount and its pruning threshold, as fractions of its maximum feasible amount.
_FIRST_SHARE, _LEAST_SHARE = 1e-3, 1e-4


class Relaxation(NamedTuple):
    """Fractional pattern amounts for the LP relaxation, and a lower bound on the number of sequences."""

    amounts: dict[Pattern, float]
    lower_bound: float


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern, with exactly one slot for every piece."""
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(
            f"every length must be between 1 and the capacity of {capacity}"
        )
    if not histogram:
        return Counter()
    best_plan = None
    for amounts, lower_bound in islice(
        iter_relaxations(histogram, capacity), MAX_STEPS
    ):
        plan = _round_solution(amounts, histogram, capacity)
        best_plan = min(plan, best_plan or plan, key=Counter.total)
        if best_plan.total() <= math.ceil(lower_bound - 1e-6) * (1 + TOLERANCE):
            break
    logger.info(
        "planned %d sequences; no packing needs fewer than %.1f",
        best_plan.total(),
        lower_bound,
    )
    return best_plan


def iter_relaxations(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Relaxation]:
    """Yield successive LP solutions using multiplicative weights, starting from a greedy packing.

    A length's weight is exp(rate * price). It increases while the length has too few slots and decreases while it
    has too many. Each pattern's amount is multiplied by the weights of its lengths and divided by the weight of a
    sequence. Before each update, column generation solves a knapsack problem to find the highest-value pattern
    containing each length.
    """
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    lengths = np.flatnonzero(demand)
    prices = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0.0)
    volumes = demand * prices
    initial_plan = pack_best_fit_decreasing(histogram, capacity, {})
    amounts = dict(initial_plan)
    lower_bound = volumes.sum()
    rng = np.random.default_rng(0)
    while True:
        # Break ties randomly and include low-volume lengths only occasionally. Otherwise the knapsack solver
        # would fill every pattern with the same few pieces.
        is_sampled = rng.random(capacity + 1) * np.median(volumes[lengths]) < volumes
        _, solutions = _solve_knapsack(
            prices * is_sampled * (1 + TOLERANCE * rng.random(capacity + 1))
        )
        candidates = {
            tuple(sorted((length, *solutions[capacity - length]), reverse=True))
            for length in lengths.tolist()
        }
        amounts, prices = _update_weights(
            amounts,
            sorted(candidates - amounts.keys()),
            prices,
            demand,
            len(initial_plan),
        )
        if max_value := _solve_knapsack(prices)[0]:
            lower_bound = max(lower_bound, demand @ prices / max_value)
        yield Relaxation(amounts, lower_bound)


def pack_best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int, partial_plan: Mapping[Pattern, int]
) -> Counter[Pattern]:
    """Add pieces to ``partial_plan`` using best-fit decreasing, processing identical sequences as a group."""
    groups = sorted(
        (capacity - sum(pattern), pattern, n_sequences)
        for pattern, n_sequences in partial_plan.items()
    )
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            index = bisect_left(groups, (length,))
            free_space, pattern, n_sequences = (
                groups.pop(index)
                if index < len(groups)
                else (capacity, (), n_remaining)
            )
            n_per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // n_per_sequence)
            insort(
                groups,
                (
                    free_space - n_per_sequence * length,
                    pattern + (length,) * n_per_sequence,
                    n_filled,
                ),
            )
            if pattern and n_sequences > n_filled:
                insort(groups, (free_space, pattern, n_sequences - n_filled))
            n_remaining -= n_filled * n_per_sequence
    plan = Counter()
    for _, pattern, n_sequences in groups:
        plan[tuple(sorted(pattern, reverse=True))] += n_sequences
    return plan


def _solve_knapsack(prices: np.ndarray) -> tuple[float, list[tuple[int, ...]]]:
    """Solve the unbounded knapsack. Return the optimal value at full capacity and a solution for every capacity."""
    values, solutions = np.zeros(len(prices)), [()]
    for capacity in range(1, len(prices)):
        candidate_values = prices[1 : capacity + 1] + values[capacity - 1 :: -1]
        length = int(candidate_values.argmax()) + 1
        values[capacity] = candidate_values[length - 1]
        solutions.append(
            solutions[capacity - length] + ((length,) if prices[length] else ())
        )
    return values[-1], solutions


def _update_weights(
    amounts: Mapping[Pattern, float],
    new_patterns: list[Pattern],
    prices: np.ndarray,
    demand: np.ndarray,
    n_initial: int,
) -> tuple[dict[Pattern, float], np.ndarray]:
    """Add new patterns, run one multiplicative weights step, and return the updated amounts and prices.

    The first ``n_initial`` patterns are never pruned, so every length stays covered.
    """
    patterns = [*amounts, *new_patterns]
    pattern_ids = np.arange(len(patterns))
    pattern_sizes = np.array([len(pattern) for pattern in patterns])
    flat_lengths = np.fromiter(chain.from_iterable(patterns), np.int64)
    entries, counts = np.unique(
        np.repeat(pattern_ids, pattern_sizes) * len(demand) + flat_lengths,
        return_counts=True,
    )
    entry_pattern_ids, entry_lengths = np.divmod(entries, len(demand))
    pattern_offsets = np.searchsorted(entry_pattern_ids, pattern_ids)
    max_amounts = np.minimum.reduceat(demand[entry_lengths] / counts, pattern_offsets)
    log_amounts = np.log(
        np.append(
            list(amounts.values()), _FIRST_SHARE * max_amounts[len(amounts) :]
        ).clip(1e-6)
    )

    def compute_amounts() -> np.ndarray:
        profit = np.add.reduceat(counts * prices[entry_lengths], pattern_offsets) - 1
        return np.exp((log_amounts + _LEARNING_RATE * profit).clip(-60, 60))

    for _ in range(_BALANCING_PASSES):
        entry_supply = compute_amounts()[entry_pattern_ids] * counts
        supply = np.bincount(entry_lengths, entry_supply, len(demand)).clip(1e-30)
        # Damp the correction by the mean pattern size, since the weights of all its pieces scale a pattern at once.
        mean_pattern_size = (
            np.bincount(
                entry_lengths,
                entry_supply * pattern_sizes[entry_pattern_ids],
                len(demand),
            )
            / supply
        ).clip(1)
        prices = np.maximum(
            0,
            prices
            + np.log(demand.clip(1e-30) / supply)
            / (mean_pattern_size * _LEARNING_RATE),
        )
    updated_amounts = np.minimum(
        compute_amounts(),
        np.maximum.reduceat(demand[entry_lengths] / counts, pattern_offsets),
    )
    keep_mask = (updated_amounts >= _LEAST_SHARE * max_amounts) | (
        pattern_ids < n_initial
    )
    return {
        pattern: amount
        for pattern, amount, keep in zip(patterns, updated_amounts.tolist(), keep_mask)
        if keep
    }, prices


def _round_solution(
    amounts: Mapping[Pattern, float], histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Round pattern amounts to integers, capped by the available pieces, and pack the rest with best-fit decreasing."""
    plan, remaining = {}, Counter(histogram)
    rounded_amounts = [
        (rounded, pattern)
        for pattern, amount in amounts.items()
        if (rounded := math.floor(amount + 0.1))
    ]
    for rounded, pattern in sorted(rounded_amounts, reverse=True):
        if n_sequences := min(
            rounded,
            *(remaining[length] // count for length, count in Counter(pattern).items()),
        ):
            plan[pattern] = n_sequences
            for length in pattern:
                remaining[length] -= n_sequences
    return pack_best_fit_decreasing(remaining, capacity, plan)
