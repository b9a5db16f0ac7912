"""The cube method of Deville and Tillé, "Efficient balanced sampling" (2004), for two totals.

Each unit has a size and an inclusion probability. The *flight phase* is a random walk that moves
the probabilities to 0 or 1 while preserving the expected unit count, the expected total size and
the expectation of each probability. The *landing phase* rounds the few that remain.
"""

from __future__ import annotations

import numpy as np

# The flight phase stops at this many undecided units. The landing phase tries all their roundings.
MAX_LANDING_UNITS = 12
# Landing cost of missing the count by one, as a fraction of the mean unit size.
_COUNT_WEIGHT = 0.05
_TOLERANCE = 1e-12
# Maximum number of undecided units that are updated jointly in one step.
_JOINT_UNITS = 128


def is_undecided(probabilities: np.ndarray) -> np.ndarray:
    return (probabilities > 0) & (probabilities < 1)


def run_flight_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return probabilities with the same two totals and at most ``MAX_LANDING_UNITS`` undecided.

    Any three units have a direction in the null space of the two constraints, and a step along it
    decides at least one of them. While many units remain, they are updated in parallel, in triples
    of adjacent size. The rest are updated jointly so that the largest are decided first, because
    the landing phase cannot compensate for rounding a very large unit.
    """
    probabilities = probabilities.astype(float)
    undecided = np.argsort(-sizes, kind="stable")
    while (
        len(undecided := undecided[is_undecided(probabilities[undecided])])
        > MAX_LANDING_UNITS
    ):
        if (
            len(undecided) <= _JOINT_UNITS
            and sizes[undecided[1]] > sizes[undecided[-1]]
        ):
            groups = undecided[None]
            directions = _joint_direction(probabilities[undecided], sizes[undecided])[
                None
            ]
        else:
            num_triples = min(len(undecided) // 3, len(undecided) - MAX_LANDING_UNITS)
            groups = undecided[: 3 * num_triples].reshape(num_triples, 3)
            directions = _triple_directions(sizes[groups])
        probabilities[groups] = _random_step(probabilities[groups], directions, rng)
    return probabilities


def _triple_directions(sizes: np.ndarray) -> np.ndarray:
    # The cross product of the sizes with (1, 1, 1) is orthogonal to both. If the sizes are equal
    # it is zero, but any direction that sums to zero works instead.
    directions = (np.roll(sizes, -1, axis=1) - np.roll(sizes, 1, axis=1)).astype(float)
    directions[~directions.any(axis=1)] = (1, -1, 0)
    return directions


def _joint_direction(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a direction that moves the first unit and offsets it with the rest, weighted by variance."""
    variances = probabilities[1:] * (1 - probabilities[1:])
    first_dev, other_devs = np.split(
        sizes - np.average(sizes[1:], weights=variances), [1]
    )
    return np.append(
        -1,
        variances
        * (1 / variances.sum() + first_dev * other_devs / (variances @ other_devs**2)),
    )


def _random_step(
    start: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row forward or backward to a face of the cube, with zero expected displacement."""
    with np.errstate(divide="ignore"):
        forward = (np.where(directions > 0, 1 - start, start) / abs(directions)).min(
            axis=1
        )
        backward = (np.where(directions > 0, start, 1 - start) / abs(directions)).min(
            axis=1
        )
    step = np.where(
        rng.random(len(start)) * (forward + backward) < backward, forward, -backward
    )
    updated = start + step[:, None] * directions
    return np.where(
        abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
    )


def run_landing_phase(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the units left undecided by :func:`run_flight_phase`, minimizing error in the totals."""
    undecided = np.flatnonzero(is_undecided(probabilities))
    if not len(undecided):
        return probabilities
    roundings = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    errors = roundings - probabilities[undecided]
    size_errors = abs(errors @ sizes[undecided]) / max(sizes[undecided].mean(), 1)
    best = np.argmin(size_errors + _COUNT_WEIGHT * abs(errors.sum(axis=1)))
    rounded = probabilities.copy()
    rounded[undecided] = roundings[best]
    return rounded
