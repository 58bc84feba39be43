"""A generalised suffix automaton over the words of multiple items (Blumer et al., 1987)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

_ROOT = 0
_NO_STATE = -1


@dataclass
class SuffixAutomaton:
    """Recognises every word-level substring of the indexed items, in linear space.

    A state represents the substrings that share the same end positions. The longest has ``lengths[state]`` words,
    and ``links[state]`` is the suffix link. ``limits[state]`` maps a substring length to the items that have it
    as their minimum match length, and ``reporting[state]`` is the output link: the nearest state along the
    suffix links, itself included, that has an entry in ``limits``.
    """

    edges: list[dict[int, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [_NO_STATE])
    lengths: list[int] = field(default_factory=lambda: [0])
    limits: dict[int, dict[int, set[str]]] = field(default_factory=dict)
    reporting: list[int] = field(default_factory=list)

    @classmethod
    def of(cls, items: Sequence[tuple[str, Sequence[int], int]]) -> SuffixAutomaton:
        """Build an automaton from (name, word ids, minimum match length) tuples."""
        automaton = cls()
        for _, words, _ in items:
            state = _ROOT
            for word in words:
                state = automaton._extended(state, word)
        for item in items:
            automaton._mark(*item)
        output_links = automaton.reporting = [_ROOT] * len(automaton.links)
        for state in sorted(
            range(1, len(output_links)), key=automaton.lengths.__getitem__
        ):
            output_links[state] = (
                state
                if state in automaton.limits
                else output_links[automaton.links[state]]
            )
        return automaton

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Scan ``words``, tracking the longest matching suffix, and yield (start, end, item names) for each match."""
        edges = self.edges
        links = self.links
        output_links = self.reporting
        state, longest = _ROOT, 0
        for end, word in enumerate(words, 1):
            while state != _ROOT and word not in edges[state]:
                state = links[state]
                longest = self.lengths[state]
            if word in edges[state]:
                state, longest = edges[state][word], longest + 1
            suffix = output_links[state]
            while suffix != _ROOT:
                yield from (
                    (end - size, end, names)
                    for size, names in self.limits[suffix].items()
                    if size <= longest
                )
                suffix = output_links[links[suffix]]

    def _new_state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1

    def _followed(self, state: int, word: int) -> int:
        """Follow the ``word`` transition from ``state``, cloning the target if its length is not exactly one more."""
        target = self.edges[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._new_state(
            self.lengths[state] + 1, self.links[target], dict(self.edges[target])
        )
        self.links[target] = clone
        while state != _NO_STATE and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.links[state]
        return clone

    def _extended(self, state: int, word: int) -> int:
        if word in self.edges[state]:
            return self._followed(state, word)
        new_state = self._new_state(self.lengths[state] + 1, _ROOT, {})
        while state != _NO_STATE and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.links[state]
        if state != _NO_STATE:
            self.links[new_state] = self._followed(state, word)
        return new_state

    def _mark(self, name: str, words: Sequence[int], min_length: int) -> None:
        state = _ROOT
        for prefix_length, word in enumerate(words, 1):
            state = self.edges[state][word]
            while self.lengths[self.links[state]] >= min_length:
                state = self.links[state]
            if prefix_length >= min_length:
                self.limits.setdefault(state, {}).setdefault(min_length, set()).add(
                    name
                )
