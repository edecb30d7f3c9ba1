"""Which tokens can stand next to each other in a byte-pair encoding.

Byte-pair encoding merges neighbouring parts in order of rank, the leftmost of
equal ones first. A sequence of tokens is a text's encoding exactly if each two
neighbours stay apart when the two alone are encoded. That makes it possible to
encode from left to right and to decide on a token when its end is reached.
"""

from __future__ import annotations

from math import inf


class Neighbours:
    """Answers for a vocabulary given as ranks of its merged tokens (str or
    bytes); tokens without a rank are never merged from others."""

    def __init__(self, ranks: dict) -> None:
        self.ranks = ranks
        self._halves: dict = {}
        self._edges: dict[tuple, list[tuple]] = {}
        self.known: dict[tuple, bool] = {}

    def forget(self, most: int) -> None:
        """Drops the answers given so far if there are more than ``most``."""
        if len(self.known) > most:
            self.known.clear()

    def encoded(self, text, parts_left: int = 1) -> list:
        """``text`` merged part by part until no merge is left, or that many parts."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > parts_left:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], inf), i) for i in range(len(parts) - 1))
            if rank == inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def halves(self, token) -> tuple | None:
        """The two parts whose merging makes ``token`` last; None if it has one
        part only, or if merging its parts ends in more than one."""
        if token not in self._halves:
            parts = self.encoded(token, 2)
            self._halves[token] = tuple(parts) if len(parts) == 2 and token in self.ranks else None
        return self._halves[token]

    def reachable(self, token) -> bool:
        """Whether the token is its own encoding."""
        return len(token) == 1 or self.halves(token) is not None

    def _edge(self, token, side: int) -> list[tuple]:
        """The parts that in turn are outermost on that side of the token (0
        left, 1 right), each with the ranks at which it appears and goes."""
        if (token, side) not in self._edges:
            found, part, gone = [], token, inf
            while True:
                halves = self.halves(part)
                born = self.ranks[part] if halves else -1
                found.append((part, born, gone))
                if not halves:
                    break
                part, gone = halves[side], born
            self._edges[token, side] = found
        return self._edges[token, side]

    def apart(self, left, right) -> bool:
        """Whether no merge crosses the border between the two tokens."""
        known = self.known.get((left, right))
        if known is None:
            known = self.known[left, right] = self._apart(left, right)
        return known

    def _apart(self, left, right) -> bool:
        return not any(
            max(x_born, y_born) <= self.ranks.get(x + y, -2) < x_gone and self.ranks[x + y] <= y_gone
            for x, x_born, x_gone in self._edge(left, 1)
            for y, y_born, y_gone in self._edge(right, 0)
        )
