"""Find squares (tandem repeats) in a sequence using a suffix automaton and a link-cut tree over its suffix links.

Each state is coloured with the end position of its most recent occurrence. Appending a symbol recolours the path from
the newest state to the root. That path consists of a few single-colour segments, which are the preferred paths
of a link-cut tree (Sleator and Tarjan, 1983), so one access visits them all in amortised logarithmic time. If the
distance from a segment's previous end to the new one is at most the length of its deepest state, the two occurrences
are adjacent or overlap, and a square of that period ends here. No occurrence lies between, so the period is minimal.
"""

from collections.abc import Iterator, Sequence

# The automaton's root represents only the empty string and yields no square, so its index doubles as the null node.
_ROOT = 0


class _ColouredPaths:
    """Link-cut tree over the suffix links. Each single-colour path is a splay tree whose root stores the colour."""

    def __init__(self, size: int):
        self._above, self._below, self._parent, self._colour = (
            [_ROOT] * size for _ in range(4)
        )

    def _rotate(self, node: int) -> None:
        left = self._above
        right = self._below
        parents = self._parent
        parent = parents[node]
        grandparent = parents[node] = parents[parent]
        if left[grandparent] == parent:
            left[grandparent] = node
        elif right[grandparent] == parent:
            right[grandparent] = node
        if left[parent] == node:
            subtree = left[parent] = right[node]
            right[node] = parent
        else:
            subtree = right[parent] = left[node]
            left[node] = parent
        parents[subtree], parents[parent] = parent, node
        self._colour[node] = self._colour[parent]

    def _splay(self, node: int) -> None:
        left = self._above
        right = self._below
        parents = self._parent
        while (is_left := left[parent := parents[node]] == node) or right[
            parent
        ] == node:
            grandparent = parents[parent]
            if (parent_is_left := left[grandparent] == parent) or right[
                grandparent
            ] == parent:
                self._rotate(parent if is_left == parent_is_left else node)
            self._rotate(node)

    def insert_above(self, node: int, new_node: int) -> None:
        """Insert ``new_node`` between ``node`` and its parent, with the same colour as ``node``."""
        self._splay(node)
        self._above[new_node] = left_subtree = self._above[node]
        self._parent[left_subtree], self._parent[new_node], self._above[node] = (
            new_node,
            node,
            new_node,
        )

    def recolour(self, leaf: int, link: int, colour: int) -> list[tuple[int, int]]:
        """Attach ``leaf`` to ``link`` and recolour its root path. Return each old segment's deepest state and colour."""
        right = self._below
        parents = self._parent
        colours = self._colour
        segments, child, node = [], leaf, link
        parents[leaf] = link
        while node != _ROOT:
            self._splay(node)
            segments.append((node, colours[node]))
            colours[right[node]] = colours[node]
            right[node] = child
            child, node = node, parents[node]
        colours[child] = colour
        self._splay(leaf)
        return segments


def iter_squares(symbols: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, period)`` for every primitively rooted square, ordered by end position.

    The square is the last two periods before ``end``, and ``start`` marks how far back the repetition extends.
    """
    size = 2 * len(symbols) + 1
    transitions = [{}]
    links = [None] * size
    lengths = [0] * size
    paths = _ColouredPaths(size)
    last_state = _ROOT
    for end, symbol in enumerate(symbols, start=1):
        state, last_state = last_state, len(transitions)
        transitions.append({})
        while state is not None and symbol not in transitions[state]:
            transitions[state][symbol] = last_state
            state = links[state]
        link = _ROOT if state is None else transitions[state][symbol]
        if state is not None and lengths[link] > lengths[state] + 1:
            original, link = link, len(transitions)
            transitions.append(transitions[original].copy())
            lengths[link], links[link], links[original] = (
                lengths[state] + 1,
                links[original],
                link,
            )
            paths.insert_above(original, link)
            while state is not None and transitions[state][symbol] == original:
                transitions[state][symbol] = link
                state = links[state]
        lengths[last_state], links[last_state] = end, link
        for deepest_state, previous_end in paths.recolour(last_state, link, end):
            if end - previous_end <= lengths[deepest_state]:
                yield previous_end - lengths[deepest_state], end, end - previous_end
