"""A generalised suffix automaton: the minimal automaton that accepts every substring of a set of token sequences."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Finds where a token stream matches `window_sizes[i]` consecutive tokens of sequence i (Blumer et al., 1985).

    Each state represents substrings with the same set of end positions. The longest has `_lengths[state]` tokens, and
    the suffix link `_links[state]` points to the state of its longest suffix with a larger set of end positions.
    """

    def __init__(
        self, sequences: Sequence[Sequence[int]], window_sizes: Sequence[int]
    ) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        for sequence in sequences:
            state = _ROOT
            for token in sequence:
                state = self._extend(state, token)

        # A window is a substring of its sequence's window size, uniquely identified by (state, length).
        self.sequences_with: dict[tuple[int, int], set[int]] = defaultdict(set)
        for sequence_id, (sequence, window_size) in enumerate(
            zip(sequences, window_sizes, strict=True)
        ):
            state = _ROOT
            for end, token in enumerate(sequence, 1):
                state = self._moves[state][token]
                while self._lengths[self._links[state]] >= window_size:
                    state = self._links[state]
                if end >= window_size:
                    self.sequences_with[state, window_size].add(sequence_id)

        self._windows: list[tuple[tuple[int, int], ...]] = [()] * len(self._links)
        for window in self.sequences_with:
            self._windows[window[0]] += (window,)
        for state in sorted(range(1, len(self._links)), key=self._lengths.__getitem__):
            self._windows[state] += self._windows[self._links[state]]

    def quotations(
        self, tokens: Iterable[int]
    ) -> Iterator[tuple[int, tuple[int, int]]]:
        """Yield the exclusive end position and `sequences_with` key of every window match in `tokens`."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        windows = self._windows
        state, match_length = _ROOT, 0
        for end, token in enumerate(tokens, 1):
            while state and token not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            if state := transitions[state].get(token, _ROOT):
                match_length += 1
                for window in windows[state]:
                    if window[1] <= match_length:
                        yield end, window

    def _extend(self, last: int, token: int) -> int:
        """Extend the longest substring of state `last` with `token` and return the resulting state."""
        if token in self._moves[last]:
            return self._follow(last, token)
        new_state = self._add_state({}, _ROOT, self._lengths[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._follow(last, token)
        return new_state

    def _follow(self, state: int, token: int) -> int:
        """Return the target state of a transition, cloning it first if it also represents longer substrings."""
        target = self._moves[state][token]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._lengths[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self._moves.append(transitions)
        self._links.append(link)
        self._lengths.append(length)
        return len(self._links) - 1
