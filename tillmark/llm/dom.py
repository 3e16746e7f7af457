"""Parse HTML into a flattened tree of elements and text blocks, tolerating malformed markup."""

import html
import re
from dataclasses import dataclass, field

TEXT_NODE = "#text"

_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|noscript|template|iframe)(?![\w:-])"
    rf"{_ATTRIBUTES}(?<!/)>.*?(?:</\1[^<>]*>|\Z)"
    rf"|<(/?)([a-z][\w:-]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?][^<>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMING_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
# Classes like has-sidebar or tag-social describe a state or topic, not the element's role.
_MODIFIER = re.compile(
    r"(?<![\w-])(?:(?:has|no|with|without|tag|category)[_-](?!cloud|list)[\w-]*+"
    r"|[\w-]+-(?:enabled|disabled|free)(?![\w-]))"
)
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden|(?<!:)\shidden(?![\w-])", re.I
)
_SPACES = re.compile(r"[ \t-\r]{2,}|[\t-\r]")

# Inline and void elements, as defined by HTML.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q"
    " rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area base br col embed hr input link meta param track".split())
# Wrapper elements that every page has, even when their tags are omitted.
_IMPLIED_TAGS = frozenset(["html", "head", "body"])
# A start tag implicitly closes an open paragraph, then any open elements listed for it here.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}


@dataclass
class DomForest:
    """DOM nodes of multiple pages in document order, so parents precede their children.

    Inline markup creates no nodes. Text between block boundaries is a leaf with the tag ``#text``.
    """

    roots: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    names: list[tuple[str, ...]] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)

    def __len__(self) -> int:
        return len(self.tags)

    def add(
        self,
        parent: int,
        tag: str,
        names: tuple[str, ...] = (),
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        """Append a node and return its index. A ``parent`` of -1 makes it a root."""
        if parent < 0:
            self.roots.append(len(self.tags))
        self.tags.append(tag)
        self.names.append(names)
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        self.texts.append(text)
        self.link_chars.append(min(link_chars, len(text)))
        return len(self.tags) - 1

    def add_page(self, page: str) -> None:
        """Parse a page and append its nodes, skipping scripts, styles, comments and the title."""
        _PageParser(self).read(page)


def _extract_name_tokens(attributes: str) -> tuple[str, ...]:
    """Return lower-case tokens from class, id, role and itemprop, plus ``hidden`` if hidden."""
    names = _MODIFIER.sub("", " ".join(_NAMING_ATTRIBUTES.findall(attributes)))
    tokens = [token.lower() for token in _NAME_TOKEN.findall(names)]
    return (*tokens, "hidden") if _HIDDEN.search(attributes) else tuple(tokens)


class _PageParser:
    def __init__(self, forest: DomForest):
        self._forest = forest
        self._open = [forest.add(-1, "body")]
        self._open_counts: dict[str, int] = {}
        self._pieces: list[str] = []
        self._link_chars = 0

    def read(self, page: str) -> None:
        parts = _MARKUP.split(page)
        in_link = False
        for start in range(0, len(parts) - 1, _MARKUP.groups + 1):
            text, _, closing, tag, attributes = parts[
                start : start + _MARKUP.groups + 1
            ]
            if text:
                self._pieces.append(html.unescape(text))
                self._link_chars += in_link * len(text)
            tag = tag and tag.lower()
            if tag == "a":
                in_link = not closing and "href" in attributes.lower()
            elif tag and tag not in _INLINE_TAGS:
                self._end_block()
                if closing:
                    self._close(tag)
                elif (
                    tag not in _VOID_TAGS
                    and tag not in _IMPLIED_TAGS
                    and not attributes.endswith("/")
                ):
                    self._begin(tag, attributes)
        self._pieces.append(html.unescape(parts[-1]))
        self._end_block()

    def _end_block(self) -> None:
        if self._pieces:
            text = _SPACES.sub(" ", "".join(self._pieces)).strip(" ")
            if text and not text.isspace():
                self._forest.add(self._open[-1], TEXT_NODE, (), text, self._link_chars)
            self._pieces, self._link_chars = [], 0

    def _begin(self, tag: str, attributes: str) -> None:
        tags = self._forest.tags
        while tags[self._open[-1]] == "p" or tags[
            self._open[-1]
        ] in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._close(tags[self._open[-1]])
        names = _extract_name_tokens(attributes) if attributes else ()
        self._open.append(self._forest.add(self._open[-1], tag, names))
        self._open_counts[tag] = self._open_counts.get(tag, 0) + 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Unmatched end tags are ignored."""
        closed_tag = None
        while closed_tag != tag and self._open_counts.get(tag):
            closed_tag = self._forest.tags[self._open.pop()]
            self._open_counts[closed_tag] -= 1
