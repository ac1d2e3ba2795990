"""Connecting rows inside one task without listing all their links."""

from __future__ import annotations

import numpy as np


class Linked:
    """Groups of linked rows; remembers one link for each time two groups met."""

    def __init__(self, count: int) -> None:
        self.group = np.arange(count)
        self.links: list[tuple[int, int]] = []

    def add(self, row: int, others: np.ndarray) -> None:
        """Link a row with others."""
        groups, first = np.unique(self.group[others], return_index=True)
        new = groups != self.group[row]
        if new.any():
            self.links += [(row, int(k)) for k in others[first[new]]]
            self.group[np.isin(self.group, groups[new])] = self.group[row]


def stars(links: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Links that group the same members: one from each to the smallest of its group."""
    above: dict[int, int] = {}

    def smallest(member: int) -> int:
        up = above.setdefault(member, member)
        while up != member:
            above[member] = above[up]
            member, up = up, above[up]
        return member

    for a, b in links:
        a, b = smallest(a), smallest(b)
        above[max(a, b)] = min(a, b)
    return [(member, smallest(member)) for member in above if above[member] != member]
