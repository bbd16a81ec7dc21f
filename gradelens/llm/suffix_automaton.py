"""A word-level generalised suffix automaton that recognises every substring of a set of templates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A suffix automaton in which each state represents the substrings that share a set of end positions.

    `ends[state]` lists those positions as (template index, word index). `longest[state]` is the length of the state's
    longest substring, `link[state]` is its suffix link, and `moves[state]` holds its transitions. Size and
    construction time are linear in the total template length (Blumer et al., 1985).
    """

    def __init__(self, templates: Sequence[Sequence[bytes]]) -> None:
        self.moves: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for words in templates:
            state = 0
            for word in words:
                state = self._extend(state, word)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for template_index, words in enumerate(templates):
            for position, state, _ in self.matching_statistics(words):
                while state:
                    self.ends[state].append((template_index, position))
                    state = self.link[state]

    def matching_statistics(
        self, words: Iterable[bytes]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (position, state, length) for the longest template substring ending at each position, if any."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        vocab = self.moves[0]
        state = length = 0
        for position, word in enumerate(words):
            if word not in vocab:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][word]
            length = length + 1
            yield position, state, length

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.moves[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state({}, 0, self.longest[state] + 1)
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning the target if needed."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
