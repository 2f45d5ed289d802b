"""Classify which text slots of a page template belong to the article, using statistics from all pages of the host.

The *dominant path* runs from the root to where the page's novel text is concentrated, always descending into the
highest-weighted element. Markup only adjusts the weights: ``main`` and ``article`` are boosted and names like
"sidebar" are penalised, but no node on the path is dropped because of its name. The path ends at the *body*, which is
kept in full except for boilerplate. Unless the body is an ``article`` element, novel prose next to the path, such as
a lead or a title, is kept too.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

from reelwright.llm.html_tokens import (
    LIKELY_ASIDE,
    SURELY_ASIDE,
    TEXT,
    has_boilerplate_name,
    get_tag_name,
)
from reelwright.llm.wrappers import GROUP, Pattern

_PROSE_TAGS = set("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_NON_BOILERPLATE_TAGS = _PROSE_TAGS - {"p", "blockquote"}
# Elements that are kept or dropped as a whole.
_BLOCK_TAGS = _PROSE_TAGS | {"ul", "ol", "dl", "figure", TEXT}
_CONTENT_TAGS = frozenset({*_PROSE_TAGS, "main", "article"})
# Weight multipliers for main/article tags, suspected boilerplate, explicit boilerplate names and repeated records.
_DECLARED = 4
_SUSPECT = 0.5
_PLAINLY_NAMED = 0.25
_RECORDS = 0.1
# Inside an article element even recurring text keeps this fraction of its weight, for hosts made of duplicate pages.
_MIN_NOVELTY = 0.1
# Minimum average number of novel characters per page for a slot to count as prose.
_MIN_PROSE_CHARS = 60


class Slot(NamedTuple):
    """Statistics for a text slot: characters per page, and the fractions that are distinct and inside links.

    ``varies`` is true if the text is observed to differ between pages, and ``recurs`` if the same text keeps repeating.
    """

    chars: float
    novelty: float
    linked: float
    varies: bool
    recurs: bool


@dataclass(eq=False, repr=False)
class _Part:
    """A template node (element, group or slot), with statistics aggregated over the slots in its subtree."""

    label: str
    tag: str
    repeated: bool
    parent: "_Part | None"
    slot: Slot | None
    children: list["_Part"] = field(default_factory=list)
    # Content tags of its ancestors, and of its descendants that wrap novel non-link text. Both include its own tag.
    within: frozenset[str] = frozenset()
    holds: frozenset[str] = frozenset()
    weight: float = 0
    is_new: bool = False
    has_prose: bool = False
    kept: bool = False

    @property
    def is_aside(self) -> bool:
        """Whether the tag marks this node as boilerplate. Article headers and unclosed elements are exempt."""
        is_exempt = (
            self.tag == "header" and "article" in self.within or "main" in self.holds
        )
        return self.label.endswith(SURELY_ASIDE) and not is_exempt

    @property
    def is_suspect(self) -> bool:
        """Whether this is a nested article (a reply), or has a boilerplate-like name and more than headings or code."""
        if self.tag == "article" and "article" in self.parent.within:
            return True
        if not self.label.endswith(LIKELY_ASIDE) or all(
            child.within & _NON_BOILERPLATE_TAGS for child in self.children
        ):
            return False
        return has_boilerplate_name(self.label) or not self.within & _PROSE_TAGS

    @property
    def standing(self) -> float:
        """The weight after boilerplate penalties, used to rank this node against its siblings."""
        if not self.is_suspect:
            return self.weight
        return self.weight * (
            _PLAINLY_NAMED if has_boilerplate_name(self.label) else _SUSPECT
        )

    @property
    def is_records(self) -> bool:
        """Whether this is a repeated multi-field record, like a comment or teaser. Headings distinguish sections."""
        has_fields = self.tag in ("article", "div", "li") and len(self.children) > 1
        return self.repeated and (
            has_fields and not self.holds & {"h1", "h2", "h3"} or self.is_suspect
        )

    def sum_up(self) -> None:
        """Compute this node's statistics from its slot, or aggregate them from its children."""
        if self.slot:
            self.is_new = not self.slot.recurs
            self.weight = (
                self.is_new
                * self.slot.chars
                * self.slot.novelty
                * (1 - self.slot.linked)
            )
            self.has_prose = self.weight >= _MIN_PROSE_CHARS
            self.holds = frozenset(
                [TEXT] if self.is_new and self.slot.linked <= 0.7 else []
            )
            self.weight = max(
                self.weight, ("article" in self.within) * _MIN_NOVELTY * self.slot.chars
            )
            return
        candidates = [child for child in self.children if not child.is_aside]
        self.is_new = any(child.is_new for child in candidates)
        self.holds = frozenset().union(
            *(
                child.holds | {self.tag} & _CONTENT_TAGS
                for child in candidates
                if child.holds
            )
        )
        self.has_prose = any(
            child.has_prose and not (child.is_suspect or child.is_records)
            for child in candidates
        )
        is_content_root = (
            self.tag in ("main", "article") and self.tag not in self.parent.within
        )
        self.weight = sum(child.weight for child in candidates) * (
            _DECLARED if is_content_root else 1
        )
        self.weight *= _RECORDS if self.is_records else 1


def _parts(template: Pattern, slots: Sequence[Slot]) -> list[_Part]:
    nodes, slot_iter = [], iter(slots)
    for pattern, parent_idx in template.walk():
        parent = nodes[parent_idx] if nodes else None
        slot = next(slot_iter) if pattern.label == TEXT else None
        nodes.append(
            _Part(
                pattern.label,
                get_tag_name(pattern.label),
                pattern.repeated,
                parent,
                slot,
            )
        )
        if parent:
            parent.children.append(nodes[-1])
            nodes[-1].within = parent.within | {nodes[-1].tag} & _CONTENT_TAGS
    for node in reversed(nodes):
        node.sum_up()
    return nodes


def _find_dominant_path(root: _Part) -> list[_Part]:
    """Descend into the highest-weighted child while it outweighs its sibling blocks. Ties go to the first child."""
    path = [root]
    while True:
        candidates = [child for child in path[-1].children if not child.is_aside]
        best = max(
            (node for node in candidates if node.tag not in _BLOCK_TAGS),
            key=attrgetter("standing"),
            default=None,
        )
        if not best or best.standing <= sum(
            node.standing for node in candidates if node.tag in _BLOCK_TAGS
        ):
            return path
        path.append(best)


def _has_prose_sibling(node: _Part) -> bool:
    """Return whether any sibling contains novel prose, or a preceding sibling contains a novel title."""
    node_idx = node.parent.children.index(node)
    return any(
        sibling.has_prose or idx < node_idx and sibling.holds & {"h1", "h2"}
        for idx, sibling in enumerate(node.parent.children)
        if sibling is not node
        and not (sibling.is_aside or sibling.is_suspect or sibling.is_records)
    )


def _find_region_and_body(dominant_path: list[_Part]) -> tuple[_Part, _Part]:
    if articles := [node for node in dominant_path if node.tag == "article"]:
        return articles[0], articles[0]
    # A repeated node can be part of the body, but not the body itself.
    repeated_indices = (
        idx
        for idx, node in enumerate(dominant_path)
        if node.repeated or node.label == GROUP
    )
    path = dominant_path[: next(repeated_indices, len(dominant_path))]
    in_scope = (
        node
        for node in path[1:]
        if "main" in node.parent.within or "main" not in path[-1].within
    )
    return (
        next((node.parent for node in in_scope if _has_prose_sibling(node)), path[-1]),
        path[-1],
    )


def _mark_article_content(
    region: _Part, body: _Part, dominant_path: set[_Part]
) -> None:
    """Mark the article's nodes as kept. Link lists and records are only kept inside a body smaller than the page."""
    stack = [(region, False, False)]
    while stack:
        node, in_body, in_block = stack.pop()
        node.kept, in_body = True, in_body or node is body and node.parent is not None
        for child in node.children:
            is_content = (
                child.is_new if in_body else bool(child.holds) and not child.is_records
            )
            is_content = (
                is_content
                or in_block
                or child.label == GROUP
                or in_body
                and child.label in _PROSE_TAGS
            )
            if (
                child in dominant_path
                or is_content
                and not (child.is_aside or child.is_suspect)
            ):
                is_block = child.tag in _BLOCK_TAGS or child.tag == "table" and in_body
                stack.append((child, in_body, in_block or is_block))


def classify_article_slots(template: Pattern, slots: Sequence[Slot]) -> list[bool]:
    """Return a flag for each text slot of the template, in order, indicating whether it belongs to the article."""
    nodes = _parts(template, slots)
    text_nodes = [node for node in nodes if node.slot]
    if nodes[0].weight:
        dominant_path = _find_dominant_path(nodes[0])
        _mark_article_content(*_find_region_and_body(dominant_path), set(dominant_path))
        headlines = [node for node in text_nodes if "h1" in node.within and node.holds]
        if headlines and not any(node.kept for node in headlines):
            headlines[0].kept = headlines[0].slot.varies
    return [node.kept for node in text_nodes]
