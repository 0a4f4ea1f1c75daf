"""Cutting stock: fit pieces of many lengths into sequences with little padding.

Column generation solves the linear program over packing patterns; a knapsack
dynamic program prices new patterns. Input and output are a histogram of lengths
and a list of patterns, so the work does not grow with the number of pieces."""

from __future__ import annotations

import numpy as np

#: A way to fill one sequence (its piece lengths, longest first) and how many such sequences.
Pattern = tuple[tuple[int, ...], int]


def solve(counts: np.ndarray, size: int, tolerance: float = 1e-3,
          max_columns: int = 200) -> list[Pattern]:
    """Patterns that hold exactly ``counts[n]`` pieces of every length ``n < size``.

    A sequence costs ``size`` tokens, or its own length where that is a power of
    two, as such sequences are not padded. Patterns are added until the cost is
    within ``tolerance`` of the number of tokens, which no packing can beat, or
    no pattern (or one more than ``max_columns``) improves it. Whole numbers of
    each pattern are used; the pieces left by rounding, a number that depends on
    the number of lengths alone, are fitted one sequence at a time."""
    left = counts.astype(np.int64).copy()
    patterns: list[Pattern] = []
    for items, times in _linear_program(left, size, tolerance, max_columns):
        times = min([int(times + 1e-6), *(left[n] // items.count(n) for n in set(items))])
        if times:
            patterns.append((items, int(times)))
            for n in items:
                left[n] -= times
    while left.any():
        items = _fill(left, size)
        times = int(min(left[n] // items.count(n) for n in set(items)))
        patterns.append((items, times))
        for n in items:
            left[n] -= times
    return patterns


def cost(total: int, size: int) -> int:
    """Tokens that a sequence of ``total`` tokens takes with its padding."""
    return total if total & (total - 1) == 0 else size


def _fill(left: np.ndarray, size: int) -> tuple[int, ...]:
    """The longest piece left and others that fill its sequence as far as possible.

    Subset sums are kept as the bits of an integer, one for each piece tried."""
    lengths = np.flatnonzero(left)[::-1].tolist()
    room, mask = size - lengths[0], (1 << (size - lengths[0] + 1)) - 1
    sums, tried = 1, []
    for n in lengths:
        for _ in range(min(int(left[n]) - (n == lengths[0]), room // n)):
            if sums >> room & 1:
                break
            tried.append((n, sums))
            sums |= sums << n & mask
    rest, items = sums.bit_length() - 1, [lengths[0]]
    for n, before in reversed(tried):
        if not before >> rest & 1:
            items.append(n)
            rest -= n
    return tuple(sorted(items, reverse=True))


def _linear_program(counts: np.ndarray, size: int, tolerance: float,
                    max_columns: int) -> list[tuple[tuple[int, ...], float]]:
    """Basic solution of the linear program: patterns with fractional amounts.

    The first basis is built greedily: each pattern uses up one length that no
    later pattern holds, so the basis is triangular and its amounts are not
    negative. The simplex method then exchanges columns."""
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    row = {int(n): i for i, n in enumerate(lengths)}
    left = counts.astype(np.float64)
    basis: list[tuple[int, ...]] = []
    closed: set[int] = set()
    while len(basis) < len(lengths):
        whole = np.where(left >= 1e-9, np.ceil(left), 0).astype(np.int64)
        whole[list(closed)] = 0
        if not whole.any():
            basis += [(int(n),) for n in lengths if int(n) not in closed]
            break
        items = _fill(whole, size)
        share = {n: left[n] / items.count(n) for n in set(items)}
        last = min(share, key=share.get)
        for n in items:
            left[n] -= share[last]
        left[last] = 0
        closed.add(last)
        basis.append(items)

    def column(items: tuple[int, ...]) -> np.ndarray:
        return np.bincount([row[n] for n in items], minlength=len(lengths)).astype(float)

    demand = counts[lengths].astype(float)
    price = np.array([cost(sum(items), size) for items in basis], float)
    inverse = np.linalg.inv(np.stack([column(items) for items in basis], axis=1))
    amount = np.maximum(inverse @ demand, 0)
    tokens = float(lengths @ demand)
    for added in range(1, max_columns + 1):
        if price @ amount <= tokens * (1 + tolerance):
            break
        duals = price @ inverse
        items, gain = _price_pattern(lengths, duals, size)
        if gain <= 1e-7 * size:
            break
        change = inverse @ column(items)
        usable = change > 1e-6
        ratio = np.where(usable, amount / np.where(usable, change, 1), np.inf)
        ties = np.flatnonzero(ratio <= ratio.min() + 1e-9)
        out = int(ties[change[ties].argmax()])
        basis[out], price[out] = items, cost(sum(items), size)
        step = ratio[out]
        amount = np.maximum(amount - step * change, 0)
        amount[out] = step
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
        if added % 20 == 0:
            try:
                inverse = np.linalg.inv(np.stack([column(items) for items in basis], axis=1))
            except np.linalg.LinAlgError:
                break  # rounding has spoilt the basis; the amounts reached so far still serve
            amount = np.maximum(inverse @ demand, 0)
    return list(zip(basis, amount.tolist(), strict=True))


def _price_pattern(lengths: np.ndarray, duals: np.ndarray, size: int) -> tuple[tuple[int, ...], float]:
    """The pattern whose duals exceed its cost most, by a knapsack dynamic program."""
    best = np.full(size + 1, -np.inf)
    best[0] = 0
    choice = np.zeros(size + 1, np.int64)
    for total in range(1, size + 1):
        fits = int(np.searchsorted(lengths, total, "right"))
        if fits:
            value = best[total - lengths[:fits]] + duals[:fits]
            choice[total] = value.argmax()
            best[total] = value[choice[total]]
    gain = best - np.array([cost(total, size) for total in range(size + 1)])
    gain[0] = -np.inf
    total = int(gain.argmax())
    top, items = float(gain[total]), []
    while total > 0:
        items.append(int(lengths[choice[total]]))
        total -= items[-1]
    return tuple(sorted(items, reverse=True)), top
