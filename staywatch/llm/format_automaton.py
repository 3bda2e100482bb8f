"""Probabilistic automata of string formats, inferred by merging prefix-tree states (ALERGIA)."""

from __future__ import annotations

from collections.abc import Iterable
from math import log, log2, sqrt

_CLASSES = {chr(c): "9" for c in range(48, 58)} | {c: "a" for c in "abcdef"} | {c: "z" for c in "ghijklmnopqrstuvwxyz"}
_CLASSES |= {c.upper(): k.upper() for c, k in _CLASSES.items() if c.isalpha()}
_SIZES = {k: log2(sum(c == k for c in _CLASSES.values())) for k in set(_CLASSES.values())}
_CHARACTERS = 58
"""Letters and the marks ``+/_.=-``."""
UNSEEN = log2(1e-4)
"""Log probability of a step that no learned string took."""


def shape(value: str) -> str:
    """Characters by class: digits, letters up to f and beyond in either case; others as they are."""
    return "".join(_CLASSES.get(c, c) for c in value)


class Spelling:
    """How ordinary text spells: log2 probabilities of a character after another, from counts of pairs."""

    def __init__(self, pairs: dict[str, int]):
        first: dict[str, int] = {}
        for pair, n in pairs.items():
            first[pair[0]] = first.get(pair[0], 0) + n
        self.pairs, self.first = pairs, first

    def score(self, value: str) -> float:
        """Log2 probability of ``value``, each pair counted half a time more than it was seen."""
        steps = zip(value, value[1:])
        return -log2(_CHARACTERS) + sum(log2((self.pairs.get(a + b, 0) + 0.5) / (self.first.get(a, 0) + 0.5 * _CHARACTERS)) for a, b in steps)


class FormatAutomaton:
    """Automaton of the shapes of ``values``.

    States are merged in the order of their first visit when their ends and steps, and
    those of all states below them, differ no more than Hoeffding's bound allows at ``alpha``.
    With a ``spelling``, strings without a digit that are likelier as ordinary text are no members.
    """

    def __init__(self, values: Iterable[str], alpha: float = 0.01, spelling: Spelling | None = None):
        self.spelling = spelling
        self.bound = sqrt(0.5 * log(2 / alpha))
        self.next: list[dict[str, int]] = [{}]
        self.took: list[dict[str, int]] = [{}]
        self.ends, self.seen = [0], [0]
        shapes = sorted(map(shape, values))
        for text in shapes:
            self._add(text)
        self._merge_states()
        scores = sorted(map(self._score, shapes))
        self.least = scores[len(scores) // 100] if scores else 0.0

    def _add(self, text: str) -> None:
        state = 0
        self.seen[0] += 1
        for c in text:
            self.took[state][c] = self.took[state].get(c, 0) + 1
            if c not in self.next[state]:
                self.next[state][c] = len(self.next)
                self.next.append({})
                self.took.append({})
                self.ends.append(0)
                self.seen.append(0)
            state = self.next[state][c]
            self.seen[state] += 1
        self.ends[state] += 1

    def _alike(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.seen[a], self.seen[b]
            most = self.bound * (1 / sqrt(n) + 1 / sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > most:
                return False
            for c in self.took[a].keys() | self.took[b].keys():
                if abs(self.took[a].get(c, 0) / n - self.took[b].get(c, 0) / m) > most:
                    return False
                if c in self.next[a] and c in self.next[b]:
                    todo.append((self.next[a][c], self.next[b][c]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to ``a``."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            self.seen[a] += self.seen[b]
            self.ends[a] += self.ends[b]
            for c, n in self.took[b].items():
                self.took[a][c] = self.took[a].get(c, 0) + n
                if c in self.next[a]:
                    todo.append((self.next[a][c], self.next[b][c]))
                else:
                    self.next[a][c] = self.next[b][c]

    def _merge_states(self) -> None:
        final = [0]
        while True:
            edge = min(((self.next[s][c], s, c) for s in final for c in self.next[s] if self.next[s][c] not in final), default=None)
            if edge is None:
                return
            state, before, c = edge
            for other in final:
                if self._alike(other, state):
                    self.next[before][c] = other
                    self._fold(other, state)
                    break
            else:
                final.append(state)

    def _score(self, text: str) -> float:
        state, total = 0, 0.0
        for c in text:
            if c in self.next[state]:
                total += log2(self.took[state][c] / self.seen[state])
                state = self.next[state][c]
            else:
                total, state = total + UNSEEN, 0
        total += log2(self.ends[state] / self.seen[state]) if self.ends[state] else UNSEEN
        return total / (len(text) + 1)

    def accepts(self, value: str) -> bool:
        """True if ``value`` is as likely, per character, as all but the least likely hundredth of the learned strings.

        A format of mixed letters also fits ordinary words, so a string without a digit must be
        likelier in this format than in ordinary text.
        """
        classes = shape(value)
        score = self._score(classes)
        if not self.seen[0] or score < self.least:
            return False
        if self.spelling is None or "9" in classes:
            return True
        return score * (len(value) + 1) - sum(_SIZES.get(c, 0.0) for c in classes) > self.spelling.score(value)
