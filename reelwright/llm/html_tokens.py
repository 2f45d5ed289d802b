"""A lenient HTML tokenizer that produces a balanced stream of block tags and text tokens."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

TEXT, CLOSE = "#", "/"
# Label suffixes that mark an element as definite boilerplate, or as likely boilerplate based on its names.
SURELY_ASIDE, LIKELY_ASIDE = "!", "?"

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1(?![^\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden\b|display\s*:\s*none""", re.IGNORECASE
)
_NAME_PARTS_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_INLINE_TAGS = {"img", "source", "wbr"}
# The remaining void elements, plus optional tags that carry no information because any page may omit them.
_BREAK_TAGS = set(
    "area base body br col embed head hr html input link meta param tbody track".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer header menu nav object select svg video".split()
)
# Keywords in class names, IDs and roles that suggest menus, notices, ads and reader comments.
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>, which any block tag closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}
_PHRASING_TAGS = _INLINE_TAGS | {
    "audio",
    "button",
    "canvas",
    "object",
    "select",
    "svg",
    "video",
}


class Page(NamedTuple):
    """A page's tokens and a mapping from each :data:`TEXT` token's position to its text and link text length."""

    tokens: tuple[str, ...]
    blocks: dict[int, tuple[str, int]]


def get_tag_name(label: str) -> str:
    """Return the tag name in an element's label."""
    return label.rstrip(SURELY_ASIDE + LIKELY_ASIDE).partition(".")[0]


def has_boilerplate_name(label: str) -> bool:
    """Return whether an element's first name has only boilerplate keywords, e.g. "ad" but not "with-sidebar"."""
    return _BOILERPLATE_NAMES.issuperset(
        label.removesuffix(LIKELY_ASIDE).partition(".")[2].split("-")
    )


def _build_label(tag: str, attributes: str) -> str:
    """Build an element's label from its tag and the alphabetic parts of its first class, ID or role."""
    names = " ".join(map("".join, _NAME_ATTRIBUTE_PATTERN.findall(attributes))).split()
    parts = [
        [part.lower() for part in _NAME_PARTS_PATTERN.findall(name)] for name in names
    ]
    label = f"{tag}.{'-'.join(parts[0])}" if parts else tag
    if tag in _BOILERPLATE_TAGS or _HIDDEN_PATTERN.search(attributes):
        return label + SURELY_ASIDE
    return label + LIKELY_ASIDE * (
        tag == "form" or any(_BOILERPLATE_NAMES.intersection(name) for name in parts)
    )


class _PageBuilder:
    def __init__(self):
        self.tokens: list[str] = []
        self.blocks: dict[int, tuple[str, int]] = {}
        self.open_tags: list[str] = []
        self.open_counts = Counter()
        self.texts: list[str] = []
        self.linked = 0

    def add(self, token: str) -> None:
        if self.texts:
            if text := " ".join("".join(self.texts).split()):
                self.blocks[len(self.tokens)] = text, min(self.linked, len(text))
                self.tokens.append(TEXT)
            self.texts, self.linked = [], 0
        self.tokens.append(token)

    def open(self, tag: str, label: str) -> None:
        if tag not in _PHRASING_TAGS:
            while self.open_tags and (
                self.open_tags[-1] == "p"
                or self.open_tags[-1] in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.close(self.open_tags[-1])
        self.add(label)
        self.open_tags.append(tag)
        self.open_counts[tag] += 1

    def close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self.open_tags.pop()
            self.open_counts[closed_tag] -= 1
            self.add(CLOSE)


def tokenize(html: str) -> Page:
    """Tokenize a page into element labels, :data:`CLOSE` and :data:`TEXT`, wrapped in a single root element.

    Strips scripts, styles and comments, as well as inline markup unless it hides its text. Decodes character references
    and collapses whitespace. Missing end tags are inserted and unmatched ones are ignored, at any nesting depth.
    """
    builder, in_link = _PageBuilder(), False
    builder.open("", "page")
    parts = [None, None, None, None, *_MARKUP_PATTERN.split(html)]
    for is_end_tag, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5], strict=True
    ):
        if tag:
            tag = tag.lower()
            in_link = not is_end_tag if tag == "a" else in_link
            if is_end_tag and builder.open_counts.get(tag):
                builder.close(tag)
            elif tag in _INLINE_TAGS and (
                is_end_tag
                or not attributes
                or tag in _VOID_INLINE_TAGS
                or not _HIDDEN_PATTERN.search(attributes)
            ):
                pass
            elif (
                is_end_tag
                or tag in _BREAK_TAGS
                or attributes.endswith("/")
                and attributes[-2:-1] in " \"'"
            ):
                builder.texts.append(" ")
            else:
                builder.open(
                    tag,
                    _build_label(tag, attributes) if attributes or tag != "p" else tag,
                )
        if text:
            builder.texts.append(unescape(text))
            builder.linked += in_link * len(text)
    builder.close("")
    return Page(tuple(builder.tokens), builder.blocks)
