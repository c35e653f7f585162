"""A word-level generalised suffix automaton (Blumer et al. 1987) that matches any substring of the indexed items."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

ROOT = 0


@dataclass
class SuffixAutomaton:
    """A suffix automaton stored as parallel lists indexed by state.

    A state represents the substrings that share the same end positions. ``moves`` holds its
    transitions, ``links`` its suffix link, and ``lengths`` the length of its longest substring.
    """

    moves: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])
    # Window size and item ids for each state that contains a window, and the nearest such state via suffix links.
    windows: dict[int, tuple[int, set]] = field(default_factory=dict)
    nearest_window: list[int] = field(default_factory=list)
    shortest_window: int = 1

    @classmethod
    def of(
        cls, items: Sequence[tuple[object, Sequence[bytes]]], window_size: int
    ) -> "SuffixAutomaton":
        """Index (id, words) pairs by sliding windows of ``window_size`` words. A shorter item is a single window."""
        automaton = cls()
        for _, words in items:
            state = ROOT
            for word in words:
                state = automaton._extend(state, word)
        for item_id, words in items:
            automaton._mark_windows(item_id, words, min(window_size, len(words)))

        nearest = automaton.nearest_window = [ROOT] * len(automaton.links)
        for state in sorted(range(1, len(nearest)), key=automaton.lengths.__getitem__):
            nearest[state] = (
                state if state in automaton.windows else nearest[automaton.links[state]]
            )
        automaton.shortest_window = min(
            (size for size, _ in automaton.windows.values()), default=window_size
        )
        return automaton

    def occurrences(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (end position, state, length of the longest match ending there) for each window occurrence."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        nearest = self.nearest_window
        # An out-of-vocabulary word resets the automaton to the root, so only scan long runs of known words.
        in_vocab_mask = bytes(map(transitions[ROOT].__contains__, words))
        for run in re.finditer(b"\x01{%d,}" % self.shortest_window, in_vocab_mask):
            state = match_length = 0
            for end, word in enumerate(words[run.start() : run.end()], run.start() + 1):
                while word not in transitions[state]:
                    state = links[state]
                    match_length = lengths[state]
                state = transitions[state][word]
                match_length = match_length + 1
                window_state = nearest[state]
                while window_state != ROOT:
                    if self.windows[window_state][0] <= match_length:
                        yield end, window_state, match_length
                    window_state = nearest[links[window_state]]

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.moves[last]:
            return self._solid_target(last, word)
        state = self._new_state({}, ROOT, self.lengths[last] + 1)
        while last >= ROOT and word not in self.moves[last]:
            self.moves[last][word] = state
            last = self.links[last]
        if last >= ROOT:
            self.links[state] = self._solid_target(last, word)
        return state

    def _solid_target(self, source: int, word: bytes) -> int:
        """Return the state whose longest substring is that of ``source`` plus ``word``, cloning one if needed."""
        target = self.moves[source][word]
        if self.lengths[target] == self.lengths[source] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.links[target], self.lengths[source] + 1
        )
        self.links[target] = clone
        while source >= ROOT and self.moves[source].get(word) == target:
            self.moves[source][word] = clone
            source = self.links[source]
        return clone

    def _new_state(
        self, transitions: dict[bytes, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.links) - 1

    def _mark_windows(
        self, item_id: object, words: Iterable[bytes], window_size: int
    ) -> None:
        state = ROOT
        for word_count, word in enumerate(words, 1):
            state = self.moves[state][word]
            while self.lengths[self.links[state]] >= window_size:
                state = self.links[state]
            if word_count >= window_size:
                self.windows.setdefault(state, (window_size, set()))[1].add(item_id)
