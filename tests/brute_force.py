"""Brute-force reference implementations of the distributed operators."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable
from statistics import fmean


def edit_distance(first: str, second: str) -> int:
    previous = list(range(len(second) + 1))
    for row, left in enumerate(first, start=1):
        current = [row]
        for column, right in enumerate(second):
            current.append(
                min(
                    previous[column] + (left != right),
                    previous[column + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    groups: list[set] = []
    for edge in edges:
        connected_groups = [group for group in groups if group & set(edge)]
        groups = [group for group in groups if not group & set(edge)] + [
            set(edge).union(*connected_groups)
        ]
    return groups


def backfit(
    rows: list[tuple[int, int, int]], sweeps: int, shrinkage: float
) -> dict[tuple[int, int], tuple]:
    """Backfit a two-factor additive model to rows of (first level, second level, value).

    Return the count, mean and adjusted mean for each (factor, level).
    """
    global_mean = fmean(value for *_, value in rows)
    effects, results = defaultdict(float), {}
    for factor in [0, 1] * sweeps:
        for level in {row[factor] for row in rows}:
            level_rows = [row for row in rows if row[factor] == level]
            residual = sum(
                row[2] - global_mean - effects[1 - factor, row[1 - factor]]
                for row in level_rows
            )
            effects[factor, level] = residual / (len(level_rows) + shrinkage)
            results[factor, level] = (
                len(level_rows),
                fmean(row[2] for row in level_rows),
                global_mean + effects[factor, level],
            )
    return results


def area_under_roc(labels: Iterable[bool], scores: Iterable[float]) -> float:
    labelled_scores = list(zip(labels, scores))
    positives = [score for label, score in labelled_scores if label]
    negatives = [score for label, score in labelled_scores if not label]
    return fmean(
        (positive > negative) + (positive == negative) / 2
        for positive in positives
        for negative in negatives
    )
