"""Eigenpairs of a symmetric matrix by contour integration over chosen intervals.

A contour around an interval separates the eigenvalues inside from all others. The
integral of the shifted inverse along it is the projection onto their eigenvectors;
quadrature approximates it by solving with a few complex shifts (the FEAST method,
Polizzi 2009). Rayleigh-Ritz extracts the eigenpairs from the projected vectors.

By Sylvester's law of inertia, the signs of the pivots of a shifted matrix tell how many
eigenvalues lie above the shift. These counts place the intervals and verify that none
is missed.
"""

from __future__ import annotations

import numpy as np

NODES = 8
ROUNDS = 100
PIVOT_CHOICE = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of ``matrix`` are greater than ``shift``.

    Eliminates symmetrically with pivots of one or two rows, whichever keeps the rest
    small (Bunch and Parlett). A pivot of two rows has one eigenvalue of each sign.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal, beside = np.abs(np.diag(rest)), np.abs(np.triu(rest, 1))
        place, pair = int(diagonal.argmax()), np.unravel_index(beside.argmax(), beside.shape)
        single = diagonal[place] >= PIVOT_CHOICE * beside[pair]
        pivot = [place] if single else list(pair)
        block = rest[np.ix_(pivot, pivot)]
        above += int(block[0, 0] > 0) if single else 1
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)]
        if np.any(side):
            rest = rest - side @ np.linalg.solve(block, side.T)
            rest = (rest + rest.T) / 2
    return above


def interval_pairs(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between low and high, falling, and their eigenvectors as columns."""
    size, norm = len(matrix), np.linalg.norm(matrix, 2)
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(1j * np.pi / 2 * (1 - nodes))
    middle, radius = (low + high) / 2, (high - low) / 2
    resolvents = [np.linalg.inv((middle + radius * turn) * np.eye(size) - matrix) for turn in turns]
    projector = sum(w * radius * np.real(turn * r) for w, turn, r in zip(weights, turns, resolvents, strict=True)) / 2
    vectors = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + 4)))
    error = np.inf
    for _ in range(ROUNDS):
        basis = np.linalg.qr(projector @ vectors)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turned
        inside = np.flatnonzero((values > low) & (values <= high))[::-1]
        found = vectors[:, inside]
        last, error = error, np.abs(matrix @ found - found * values[inside]).max(initial=0)
        # as exact as rounding allows
        if len(inside) == count and error <= 1e-12 * norm and error >= last / 2:
            return values[inside], found
    raise ArithmeticError(f"found {len(inside)} of {count} eigenvalues between {low} and {high}, error {error}")


def largest_pairs(matrix: np.ndarray, count: int, least: float = 1e-12) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    For a matrix without negative eigenvalues. Those of less than ``least`` times the
    trace count as zero and are left out, so there may be fewer.
    """
    trace = float(np.trace(matrix))
    if not trace > 0:
        return np.empty(0), np.empty((len(matrix), 0))
    count_all = count_above(matrix, least * trace)
    count = min(count, count_all)
    high, pairs, found = trace * (1 + 1e-9), [], 0
    while found < count:
        # halve until the interval holds the next eigenvalue alone, or one that repeats
        low, top, inside = least * trace, high, count_all - found
        while inside > 1 and top - low > 1e-10 * trace:
            half = (low + top) / 2
            above = count_above(matrix, half) - found
            low, top, inside = (half, top, above) if above else (low, half, inside)
        pairs.append(interval_pairs(matrix, low, top, inside))
        high, found = low, found + inside
    vectors = np.linalg.qr(np.column_stack([v for _, v in pairs]))[0]
    values, turned = np.linalg.eigh(vectors.T @ matrix @ vectors)
    return values[::-1][:count], (vectors @ turned)[:, ::-1][:, :count]
