"""Wrapper induction with union-free regular expressions over page tokens (Crescenzi, Mecca and Merialdo, 2001).

A page is itself such an expression. Aligning two expressions produces one that matches both: text mismatches become
slots, consecutive repeats become repeated groups, and spans present on only one side become optional.

Pages can be nested arbitrarily deep, so tree traversals are iterative to avoid Python's recursion limit.
"""

import json
from collections import Counter
from collections.abc import Generator, Iterator, Sequence
from difflib import SequenceMatcher
from functools import reduce
from typing import NamedTuple

import xxhash

from reelwright.llm.html_tokens import CLOSE, TEXT

GROUP = ""
_MAX_PERIOD = 3


class Pattern(NamedTuple):
    """A pattern tree node: an element with its children, a text slot, or a :data:`GROUP` of siblings.

    ``number`` is the node's id within a wrapper, and ``tokens`` holds the positions of the page tokens it matched.
    """

    label: str
    children: tuple["Pattern", ...] = ()
    optional: bool = False
    repeated: bool = False
    number: int | None = None
    tokens: tuple[int, ...] = ()

    def walk(self) -> Iterator[tuple["Pattern", int]]:
        """Yield each node in pre-order along with its parent's pre-order index, or -1 for the root."""
        stack, index = [(self, -1)], 0
        while stack:
            node, parent_index = stack.pop()
            yield node, parent_index
            stack += [(child, index) for child in reversed(node.children)]
            index += 1

    def expression(self) -> str:
        """Render the pattern as a string, such as ``<ul>(<li>#</>)+</>``."""
        rendered = []
        for node, _ in reversed(list(self.walk())):
            inner = "".join(rendered.pop() for _ in node.children)
            body = (
                TEXT
                if node.label == TEXT
                else inner if node.label == GROUP else f"<{node.label}>{inner}</>"
            )
            quantifier = ("", "+", "?", "*")[2 * node.optional + node.repeated]
            rendered.append(f"({body}){quantifier}" if quantifier else body)
        return rendered[0]


def to_json(pattern: Pattern) -> str:
    """Serialize a pattern's structure as a flat list, so that pages with the same shape produce identical JSON."""
    nodes = [
        [node.label, len(node.children), int(node.optional), int(node.repeated)]
        for node, _ in pattern.walk()
    ]
    return json.dumps(nodes, separators=(",", ":"))


def from_json(text: str, as_page: bool = False) -> Pattern:
    """Deserialize a pattern. A node's pre-order index becomes its ``number``, or its token position if ``as_page``."""
    stack = []
    for index, (label, num_children, optional, repeated) in reversed(
        list(enumerate(json.loads(text)))
    ):
        id_fields = (None, (index,)) if as_page else (index, ())
        stack.append(
            Pattern(
                label,
                tuple(stack.pop() for _ in range(num_children)),
                bool(optional),
                bool(repeated),
                *id_fields,
            )
        )
    return stack[0]


def _opening_label(pattern: Pattern) -> str:
    while pattern.label == GROUP:
        pattern = pattern.children[0]
    return pattern.label


def _mark_optional(nodes: Sequence[Pattern]) -> list[Pattern]:
    return [node._replace(optional=True) for node in nodes]


def _match_grouping(
    nodes: Sequence[Pattern], other_nodes: Sequence[Pattern]
) -> Sequence[Pattern]:
    """Group each span of ``nodes`` that matches a single occurrence of a group in ``other_nodes``."""
    for labels in dict.fromkeys(
        tuple(map(_opening_label, other.children))
        for other in other_nodes
        if other.label == GROUP
    ):
        grouped, start = [], 0
        while start < len(nodes):
            span = tuple(nodes[start : start + len(labels)])
            is_match = tuple(node.label for node in span) == labels
            grouped.append(Pattern(GROUP, span) if is_match else nodes[start])
            start += len(labels) if is_match else 1
        nodes = grouped
    return nodes


def _align_children(
    wrapper: Pattern, sample: Pattern
) -> Generator[tuple[Pattern, Pattern], Pattern, Pattern]:
    """Align two patterns' children. Yields each matching pair and expects the caller to send back its alignment."""
    wrapper_nodes, sample_nodes, children = wrapper.children, sample.children, []
    opcodes = [("equal", 0, len(wrapper_nodes), 0, len(sample_nodes))]
    if [node.label for node in wrapper_nodes] != [node.label for node in sample_nodes]:
        wrapper_nodes, sample_nodes = _match_grouping(
            wrapper_nodes, sample_nodes
        ), _match_grouping(sample_nodes, wrapper_nodes)
        keys = [
            [(node.label, _opening_label(node)) for node in nodes]
            for nodes in (wrapper_nodes, sample_nodes)
        ]
        opcodes = SequenceMatcher(None, *keys).get_opcodes()
    for operation, wrapper_start, wrapper_end, sample_start, sample_end in opcodes:
        left = wrapper_nodes[wrapper_start:wrapper_end]
        right = sample_nodes[sample_start:sample_end]
        if operation == "equal":
            for pair in zip(left, right, strict=True):
                children.append((yield pair))
        else:
            children += _mark_optional(left) + _mark_optional(right)
    flags = wrapper.optional or sample.optional, wrapper.repeated or sample.repeated
    return Pattern(
        wrapper.label,
        tuple(children),
        *flags,
        wrapper.number,
        wrapper.tokens + sample.tokens,
    )


def align(wrapper: Pattern, sample: Pattern) -> Pattern:
    """Minimally generalize ``wrapper`` to also match ``sample``, which must have the same root label."""
    stack = [_align_children(wrapper, sample)]
    aligned = None
    while stack:
        try:
            stack.append(_align_children(*stack[-1].send(aligned)))
            aligned = None
        except StopIteration as stop:
            stack.pop()
            aligned = stop.value
    return aligned


def assign_slot_numbers(wrapper: str, page_shape: str) -> list[int]:
    """Align a page's shape with a wrapper and return the slot number of each text node, in document order.

    Nodes missing from the wrapper get a negative number hashed from their path: the enclosing element, their label
    and their position among siblings with that label. It is therefore stable across pages with a node at that path.
    """
    scopes, slots = {-1: (0, Counter())}, {}
    for index, (node, parent_index) in enumerate(
        align(from_json(wrapper), from_json(page_shape, as_page=True)).walk()
    ):
        (enclosing_id, label_counts), node_id = scopes[parent_index], node.number
        if node_id is None:
            label_counts[node.label] += 1
            node_id = ~(
                xxhash.xxh3_64_intdigest(
                    f"{enclosing_id} {node.label} {label_counts[node.label]}".encode()
                )
                >> 1
            )
        scopes[index] = (
            scopes[parent_index] if node.label == GROUP else (node_id, Counter())
        )
        if node.label == TEXT and node.tokens:
            slots[node.tokens[0]] = node_id
    return [slots[position] for position in sorted(slots)]


def _align_all(patterns: Sequence[Pattern]) -> Pattern:
    mid = len(patterns) // 2
    return (
        align(_align_all(patterns[:mid]), _align_all(patterns[mid:]))
        if mid
        else patterns[0]
    )


def _collapse_repeats(nodes: list[Pattern]) -> tuple[Pattern, ...]:
    """Collapse consecutive repeats of sibling sequences into repeated patterns, shortest period first."""
    for period in range(1, min(_MAX_PERIOD, len(nodes) // 2) + 1):
        labels, collapsed, start = list(map(_opening_label, nodes)), [], 0
        while start < len(nodes):
            end = start + period
            while labels[end : end + period] == labels[start : start + period]:
                end += period
            if end == start + period:
                collapsed.append(nodes[start])
                start += 1
            else:
                merged = _align_all(
                    [
                        Pattern(GROUP, tuple(nodes[i : i + period]))
                        for i in range(start, end, period)
                    ]
                )
                collapsed.append(
                    (merged.children[0] if period == 1 else merged)._replace(
                        repeated=True
                    )
                )
                start = end
        nodes = collapsed
    return tuple(nodes)


def build_pattern(tokens: Sequence[str]) -> Pattern:
    """Build a pattern tree from one page's balanced token sequence."""
    open_positions, siblings = [], [[]]
    for position, token in enumerate(tokens):
        if token == TEXT:
            siblings[-1].append(Pattern(TEXT, tokens=(position,)))
        elif token == CLOSE:
            start = open_positions.pop()
            children = _collapse_repeats(siblings.pop())
            siblings[-1].append(Pattern(tokens[start], children, tokens=(start,)))
        else:
            open_positions.append(position)
            siblings.append([])
    return siblings[0][0]


def infer_wrapper(page_shapes: Sequence[str]) -> str:
    """Infer a site's wrapper by aligning the serialized patterns of its pages in order."""
    return to_json(reduce(align, map(from_json, page_shapes)))
