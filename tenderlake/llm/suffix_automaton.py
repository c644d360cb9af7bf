"""A suffix automaton over passages that tracks the first document containing each substring."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

_PASSAGE_SEPARATOR = None


class SuffixAutomaton(NamedTuple):
    """Parallel lists of each state's transitions, suffix link, maximum length and owner.

    A state's owner is the first document that contains its substrings. All substrings of a state
    have the same end positions, so they share the same owner.
    """

    edges: list[dict[Hashable, int]]
    links: list[int]
    lengths: list[int]
    owners: list[int]

    @classmethod
    def of(
        cls, passages: Iterable[tuple[int, Sequence[Hashable]]]
    ) -> "SuffixAutomaton":
        """Build the automaton from (owner, symbols) pairs in linear time."""
        automaton, last = cls([{}], [-1], [0], [0]), 0
        for owner, symbols in sorted(passages, key=lambda passage: passage[0]):
            for symbol in (*symbols, _PASSAGE_SEPARATOR):
                last = automaton._extend(last, symbol, owner)
        return automaton

    def matching_statistics(
        self, symbols: Iterable[Hashable], owner_limit: int
    ) -> Iterator[int]:
        """Yield the longest match length ending at each symbol, for owners below `owner_limit`."""
        edges, links, lengths, owners = self
        state = length = 0
        for symbol in symbols:
            while (target := edges[state].get(symbol)) is None or owners[
                target
            ] >= owner_limit:
                if not state:
                    target, length = 0, -1
                    break
                state = links[state]
                length = lengths[state]
            state, length = target, length + 1
            yield length

    def maximal_spans(
        self, symbols: Iterable[Hashable], owner_limit: int, min_length: int
    ) -> list[list[int]]:
        """Return spans of matches of at least `min_length`, merged if overlapping or adjacent."""
        spans: list[list[int]] = []
        for end, length in enumerate(self.matching_statistics(symbols, owner_limit), 1):
            if length < min_length:
                continue
            if spans and end - length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - length, end])
        return spans

    def _extend(self, last: int, symbol: Hashable, owner: int) -> int:
        edges, links, lengths, owners = self
        new_state = self._add_state({}, 0, lengths[last] + 1, owner)
        while last >= 0 and symbol not in edges[last]:
            edges[last][symbol] = new_state
            last = links[last]
        if last < 0:
            return new_state
        target = links[new_state] = edges[last][symbol]
        if lengths[target] > lengths[last] + 1:
            length = lengths[last] + 1
            clone = self._add_state(
                dict(edges[target]), links[target], length, owners[target]
            )
            links[target] = links[new_state] = clone
            while last >= 0 and edges[last].get(symbol) == target:
                edges[last][symbol] = clone
                last = links[last]
        return new_state

    def _add_state(self, edges: dict, link: int, length: int, owner: int) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.lengths.append(length)
        self.owners.append(owner)
        return len(self.links) - 1
