"""The eigendecomposition of a scatter matrix, kept up to date while vectors arrive.

A `Spectrum` holds the number of vectors, their exact sums, and the eigenvalues (ascending) and eigenvectors (columns)
of the sum of outer products around their mean. Each outer product that arrives is a rank-one change: the new eigenvalues
are the roots of a secular equation, one between each two old ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(np.float64).eps
HALVINGS = 52


@dataclass
class Spectrum:
    count: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray


def _merge_equal(values: np.ndarray, axes: np.ndarray, z: np.ndarray, places: np.ndarray, least: float) -> None:
    """Where two neighbouring eigenvalues are equal but for rounding, turn their axes so that one has no share in ``z``."""
    before = places[0]
    for place in places[1:]:
        a, b = z[before], z[place]
        length = np.hypot(a, b)
        cos, sin = b / length, a / length
        if (values[place] - values[before]) * abs(cos * sin) <= least:
            low, high = values[before], values[place]
            values[before], values[place] = low * cos**2 + high * sin**2, low * sin**2 + high * cos**2
            axes[:, [before, place]] = axes[:, [before, place]] @ np.array([[cos, sin], [-sin, cos]])
            z[before], z[place] = 0, length
        before = place


def _secular_roots(poles: np.ndarray, shares: np.ndarray, weight: float) -> np.ndarray:
    """``poles[j] - root[i]`` for the roots of 1 + weight * sum(shares / (poles - x)), by halving all intervals at once.

    Each root is searched as its distance from the nearer pole, so that small distances keep their digits.
    """
    half = np.append(np.diff(poles), weight * shares.sum()) / 2
    halfway = 1 + weight * (shares / (poles - (poles + half)[:, None])).sum(axis=1)
    right = halfway < 0
    right[-1] = False
    apart = poles - poles[np.arange(len(poles)) + right][:, None]
    low, high = np.where(right, -half, 0), np.where(right, 0, half)
    high[-1] *= 2
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        below = 1 + weight * (shares / (apart - middle[:, None])).sum(axis=1) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return apart - np.where(right, low, high)[:, None]


def add_outer(values: np.ndarray, axes: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and axes after the outer product of ``vector`` is added.

    Axes on which the vector has no share to speak of, and all but one of those with equal eigenvalues, stay as they are.
    """
    z = axes.T @ vector
    weight = float(z @ z)
    if not weight:
        return values, axes
    values, axes, z = values.copy(), axes.copy(), z / np.sqrt(weight)
    least = 8 * EPS * max(values[-1], weight)
    places = np.flatnonzero(weight * np.abs(z) > least)
    if not len(places):
        return values, axes
    _merge_equal(values, axes, z, places, least)
    places = places[np.argsort(values[places], kind="stable")]
    places = places[weight * np.abs(z[places]) > least]
    poles, size = values[places], len(places)
    gaps = _secular_roots(poles, z[places]**2, weight)
    between = poles[:, None] - poles
    between[np.diag_indices(size)] = -weight
    shares = np.sqrt(np.abs(np.prod(gaps / between, axis=0))) * np.sign(z[places])
    turn = shares / gaps
    turn /= np.linalg.norm(turn, axis=1, keepdims=True)
    values[places] = poles - np.diag(gaps)
    axes[:, places] = axes[:, places] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], axes[:, order]


def no_vectors(dims: int) -> Spectrum:
    return Spectrum(0, np.zeros(dims, np.int64), np.zeros(dims), np.eye(dims))


def _joined(known: Spectrum, count: int, sums: np.ndarray, outers: np.ndarray) -> Spectrum:
    """Take in vectors given by their number, their sums and rows whose outer products add up to their scatter."""
    values, axes = known.values, known.axes
    if known.count:
        apart = sums / count - known.sums / known.count
        outers = np.vstack([outers, apart * np.sqrt(known.count * count / (known.count + count))])
    for row in outers:
        values, axes = add_outer(values, axes, row)
    return Spectrum(known.count + count, known.sums + sums, values, axes)


def with_block(known: Spectrum, block: np.ndarray) -> Spectrum:
    """Take in a block of integer vectors (rows).

    The triangular factor of the centred block has the same scatter in as many rows as there are dimensions at most,
    so a long block costs no more rank-one changes than that.
    """
    count, sums = len(block), block.sum(axis=0)
    centred = (count * block - sums) / count
    return _joined(known, count, sums, np.linalg.qr(centred, mode="r") if count > block.shape[1] else centred)


def combined(one: Spectrum, other: Spectrum) -> Spectrum:
    """The spectrum of both sets of vectors: the axes of the other enter one by one, then the distance of the means."""
    if not other.count:
        return one
    return _joined(one, other.count, other.sums, (other.axes * np.sqrt(np.maximum(other.values, 0))).T)
