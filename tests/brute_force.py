"""Brute-force reference implementations of the iterative operators."""

from collections import defaultdict
from fractions import Fraction
from math import sqrt


def connected_components(memberships):
    """Given (node, key) pairs, map each node to the smallest node in its connected component."""
    labels = {node: node for node, _ in memberships}
    while True:
        min_label_by_key = {}
        for node, key in memberships:
            min_label_by_key[key] = min(
                min_label_by_key.get(key, labels[node]), labels[node]
            )
        stale = [
            (node, key)
            for node, key in memberships
            if labels[node] > min_label_by_key[key]
        ]
        if not stale:
            return labels
        for node, key in stale:
            labels[node] = min(labels[node], min_label_by_key[key])


def fitted_margins(cells):
    """Run iterative proportional fitting on (row label, column label, initial, observed) cells."""
    fitted = [float(cell[2]) for cell in cells]
    for _ in range(1_000):
        previous = list(fitted)
        for axis in (0, 1):
            fitted_totals, target_totals = defaultdict(float), defaultdict(float)
            for cell, value in zip(cells, fitted):
                fitted_totals[cell[axis]] += value
                target_totals[cell[axis]] += cell[3]
            fitted = [
                value and value * target_totals[cell[axis]] / fitted_totals[cell[axis]]
                for cell, value in zip(cells, fitted)
            ]
        if all(abs(new - old) <= 1e-9 * old for new, old in zip(fitted, previous)):
            break
    return fitted


def sigma_clip(values):
    """Return (retained count, passes, mean, stddev) after 3-sigma clipping in exact arithmetic."""
    retained, passes = list(map(Fraction, values)), 0
    while True:
        mean = sum(retained) / len(retained)
        variance = sum((value - mean) ** 2 for value in retained) / len(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            return len(retained), passes, float(mean), sqrt(variance)
        retained, passes = inliers, passes + 1
