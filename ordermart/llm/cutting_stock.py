"""Solve the cutting-stock problem on a length histogram using column generation.

A pattern specifies how many items of each length are packed into one sequence. The LP that
minimizes the sequence count is solved over the known patterns with the revised simplex method.
The pricing subproblem, an unbounded knapsack over the dual prices, generates improving patterns
(Gilmore and Gomory, 1961). Runtime depends on the number of distinct lengths, not the item count.
"""

from collections.abc import Iterator

import numpy as np

EPSILON = 1e-7

# A pattern's repeat count and its item count per length.
PatternUsage = tuple[int, np.ndarray]


def select_length_classes(
    lengths: np.ndarray, counts: np.ndarray, max_classes: int
) -> np.ndarray:
    """Select up to `max_classes` of the ascending `lengths` to round up to with little padding."""
    lengths = lengths.copy()
    counts = counts.astype(float)
    while len(lengths) > max_classes:
        merge_idx = np.argmin(counts[:-1] * np.diff(lengths))
        counts[merge_idx + 1] += counts[merge_idx]
        lengths = np.delete(lengths, merge_idx)
        counts = np.delete(counts, merge_idx)
    return lengths


def build_cutting_plan(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[PatternUsage]:
    """Build a cutting plan that exactly meets `demand` for each of the ascending `lengths`.

    The LP solution is rounded down, then up wherever the remaining demand allows a full pattern.
    Leftover items are packed with first-fit decreasing. If the rounding loss outweighs the LP's
    gain, as it can on small inputs, the initial first-fit decreasing plan is returned instead.
    """
    if not demand.any():
        return []
    baseline_plan = list(_first_fit_decreasing(lengths, demand, capacity))
    patterns, usage = solve_relaxation(lengths, demand, capacity)
    remaining, plan = demand.copy(), []
    rounded_down = np.floor(usage + EPSILON).astype(np.int64)
    for target_repeats in (rounded_down, np.ones_like(rounded_down)):
        for idx in np.argsort(rounded_down - usage, kind="stable"):
            if repeats := min(
                int(target_repeats[idx]), _max_pattern_repeats(patterns[idx], remaining)
            ):
                remaining -= repeats * patterns[idx]
                plan.append((repeats, patterns[idx]))
    plan += _first_fit_decreasing(lengths, remaining, capacity)
    return min(
        plan,
        baseline_plan,
        key=lambda candidate: sum(repeats for repeats, _ in candidate),
    )


def solve_relaxation(
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    gap: float = 5e-4,
    max_rounds: int = 400,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning patterns (one per row) and their fractional usage.

    Stops once the sequence count is provably within `gap` of the optimum, or after `max_rounds`
    pricing rounds. In either case the solution is feasible and meets the demand exactly.
    """
    patterns = np.diag(capacity // lengths)
    basis_inv = np.diag(1 / patterns.diagonal())
    usage = basis_inv @ demand
    pool = np.array(
        [pattern for _, pattern in _first_fit_decreasing(lengths, demand, capacity)],
        float,
    )
    lower_bound = lengths @ demand / capacity
    for _ in range(max_rounds):
        for _ in range(2 * len(lengths)):
            pattern_values = pool @ basis_inv.sum(axis=0)
            if pattern_values.max() <= 1 + EPSILON:
                break
            _simplex_pivot(patterns, basis_inv, usage, pool[pattern_values.argmax()])
        dual_prices = basis_inv.sum(axis=0).clip(0)
        pool = _find_best_patterns(lengths, dual_prices, capacity)
        lower_bound = max(
            lower_bound, dual_prices @ demand / (pool @ dual_prices).max()
        )
        if usage.sum() <= lower_bound * (1 + gap):
            break
    return patterns, usage


def _simplex_pivot(
    patterns: np.ndarray, basis_inv: np.ndarray, usage: np.ndarray, entering: np.ndarray
) -> None:
    """Pivot in place, replacing the first pattern whose usage drops to 0 with `entering`."""
    nonzero = np.flatnonzero(entering)
    direction = basis_inv[:, nonzero] @ entering[nonzero]
    candidates = np.flatnonzero(direction > EPSILON)
    leaving = candidates[np.argmin((usage[candidates] + 1e-9) / direction[candidates])]
    step = usage[leaving] / direction[leaving]
    pivot_row = basis_inv[leaving] / direction[leaving]
    usage[:] = (usage - step * direction).clip(0)
    basis_inv -= np.outer(direction, pivot_row)
    patterns[leaving], basis_inv[leaving], usage[leaving] = entering, pivot_row, step


def _find_best_patterns(
    lengths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each length, using one knapsack DP table."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(dual_prices > EPSILON)[::-1]:
        size, price = lengths[item], dual_prices[item]
        while size <= capacity:
            candidate_values = best_values[:-size] + price
            improved = candidate_values > best_values[size:] + 1e-12
            np.copyto(best_values[size:], candidate_values, where=improved)
            np.copyto(last_item[size:], item, where=improved)
            size, price = 2 * size, 2 * price
    patterns = np.diag((dual_prices > EPSILON).astype(float))
    free_space = capacity - lengths
    while len(rows := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[rows]]
        patterns[rows, items] += 1
        free_space[rows] -= lengths[items]
    return patterns


def _first_fit_decreasing(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[PatternUsage]:
    """Pack a histogram with first-fit decreasing, repeating each pattern while demand allows."""
    remaining = demand.copy()
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_space = capacity
        while len(
            candidates := np.flatnonzero(
                (remaining > pattern) & (lengths <= free_space)
            )
        ):
            item = candidates[-1]
            pattern[item] = min(remaining[item], free_space // lengths[item])
            free_space -= pattern[item] * lengths[item]
        repeats = _max_pattern_repeats(pattern, remaining)
        remaining -= repeats * pattern
        yield repeats, pattern


def _max_pattern_repeats(pattern: np.ndarray, remaining: np.ndarray) -> int:
    return int((remaining[pattern > 0] // pattern[pattern > 0]).min())
