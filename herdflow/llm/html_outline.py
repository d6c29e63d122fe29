"""Lenient, single-pass, non-recursive HTML parser that extracts a page's text and subtrees."""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from enum import Enum
from html import unescape
from itertools import accumulate, groupby

from xxhash import xxh3_64_intdigest

# Capture groups: the tag of an element whose content is never rendered as text; otherwise the
# end-tag slash ("/" or ""), the tag name and its attributes.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
# Maps a start tag to the open elements it implicitly closes. Block tags also close an open <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in classes, IDs and ARIA roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies search share sidebar social
    sponsor sponsored subscribe widget""".split()
)


class Role(Enum):
    """An element's semantic role, inferred from its tag and attributes."""

    PLAIN = 0
    ARTICLE = 1
    MAIN = 2
    HEADER = 3
    FURNITURE = 4
    # Likely boilerplate, but kept if it wraps the whole article.
    SUSPECT = 5


class SubtreePosition(Enum):
    """A subtree's position relative to the page's article element."""

    INSIDE = 0
    AROUND = 1
    BESIDE = 2
    # The page has no article markup, so the subtree may be part of the article.
    UNKNOWN = 3


def _classify_role(tag: str, attributes: str) -> Role:
    if tag in _BOILERPLATE_TAGS:
        return Role.FURNITURE
    words = set()
    for name, value in _ATTRIBUTE.findall(attributes.lower()):
        if name in ("class", "id", "role", "itemprop"):
            words.update(re.findall("[a-z]+", value))
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            return Role.SUSPECT
    if tag in ("html", "body"):
        return Role.PLAIN
    if tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(words):
        return Role.SUSPECT
    if tag == "header" or "header" in words:
        return Role.HEADER
    if tag == "article" or "articlebody" in words:
        return Role.ARTICLE
    return Role.MAIN if tag == "main" or words == {"main"} else Role.PLAIN


@dataclass(slots=True)
class Element:
    """A subtree spanning text runs ``start`` to ``stop``, with a hash of its tags and text."""

    tag: str
    role: Role
    start: int
    in_article: bool
    stop: int = 0
    digest: int = 0
    has_headline: bool = False
    content: list[str] = field(default_factory=list)


class Outline:
    """A parsed page: the text runs between tags, and the elements containing text in post-order."""

    def __init__(self, html: str):
        self._runs: list[str] = []
        self._block_of: list[int] = []
        self._linked: list[bool] = []
        self._block = 0
        self._elements: list[Element] = []
        self._open = [Element("", Role.PLAIN, 0, False)]
        self._open_blocks = self._open.copy()
        self._open_tags = Counter()

        tokens = iter(_MARKUP.split(html.removeprefix("\ufeff")))
        self._add_text(next(tokens))
        for _, is_end_tag, tag, attributes, text in zip(*[tokens] * 5, strict=True):
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while len(self._open) > 1:
            self._close_innermost()

    def _add_text(self, raw_text: str) -> None:
        self._runs.append(text := unescape(raw_text))
        self._block_of.append(self._block)
        self._linked.append(self._open_tags["a"] > 0)
        if words := text.split():
            self._open[-1].content.append(" ".join(words))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._block += 1
            tags_to_close = (
                () if tag == "br" else ("p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ()))
            )
            while self._open_blocks[-1].tag in tags_to_close:
                self._close_innermost()
        if (
            tag in _VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            return
        # Inside <pre>, classes such as "comment" indicate syntax highlighting, not boilerplate.
        role = Role.PLAIN if self._open_tags["pre"] else _classify_role(tag, attributes)
        in_article = role is Role.ARTICLE or self._open[-1].in_article
        self._open.append(element := Element(tag, role, len(self._runs), in_article))
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def _end(self, tag: str) -> None:
        self._block += tag in _BLOCK_TAGS
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            self._close_innermost()

    def _close_innermost(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._open_blocks[-1]:
            self._open_blocks.pop()
        if element.content:
            subtree = "\0".join([element.tag, *element.content])
            element.digest = xxh3_64_intdigest(subtree.encode()) - 2**63
            element.stop, element.content = len(self._runs), []
            element.has_headline |= element.tag == "h1"
            self._open[-1].content.append(str(element.digest))
            self._open[-1].has_headline |= element.has_headline
            self._elements.append(element)

    def subtrees(self) -> list[Element]:
        """Return block-level subtrees with text. Inline ones are skipped as sentence fragments."""
        return [element for element in self._elements if element.tag in _BLOCK_TAGS]

    def places(self) -> list[SubtreePosition]:
        """Return the position of each element of ``subtrees`` relative to the article."""
        containers = self._containers(self._covered(self._furniture([])))
        articles = [elem for elem in containers if elem.role is Role.ARTICLE]
        prefix_sums = [0, *accumulate(self._covered(articles))]

        def classify_position(element: Element) -> SubtreePosition:
            if element.in_article:
                return SubtreePosition.INSIDE
            if prefix_sums[element.stop] > prefix_sums[element.start]:
                return SubtreePosition.AROUND
            return SubtreePosition.BESIDE if articles else SubtreePosition.UNKNOWN

        return [classify_position(element) for element in self.subtrees()]

    def _covered(self, elements: Iterable[Element]) -> list[bool]:
        """Return a boolean mask of the text runs contained in any of the given elements."""
        deltas = [0] * (len(self._runs) + 1)
        for element in elements:
            deltas[element.start] += 1
            deltas[element.stop] -= 1
        return [depth > 0 for depth in accumulate(deltas[:-1])]

    def _measure(
        self, excluded_mask: Iterable[bool]
    ) -> tuple[Callable[[Element], int], int]:
        """Return a function giving an element's text length, and the page's total text length.

        Link text and excluded runs are not counted.
        """
        runs = zip(self._runs, self._linked, excluded_mask, strict=True)
        lengths = (
            0 if is_link or excluded else len(run.strip())
            for run, is_link, excluded in runs
        )
        prefix_sums = [0, *accumulate(lengths)]
        return (
            lambda element: prefix_sums[element.stop] - prefix_sums[element.start],
            prefix_sums[-1],
        )

    def _furniture(self, templates: list[Element]) -> list[Element]:
        text_length, total_length = self._measure(self._covered(templates))

        def is_boilerplate(element: Element) -> bool:
            if element.role is Role.SUSPECT or element.role is Role.HEADER:
                is_article_header = element.role is Role.HEADER and element.in_article
                return not (
                    element.has_headline
                    and (is_article_header or 2 * text_length(element) > total_length)
                )
            return element.role is Role.FURNITURE

        return [element for element in self._elements if is_boilerplate(element)]

    def _containers(self, excluded_mask: list[bool]) -> list[Element]:
        """Find the main content containers from markup, falling back to a headline's ancestor."""
        text_length, total_length = self._measure(excluded_mask)
        for role in (Role.ARTICLE, Role.MAIN):
            candidates = [
                elem
                for elem in self._elements
                if elem.role is role and text_length(elem)
            ]
            if candidates:
                return [elem for elem in candidates if elem.has_headline] or candidates
        ancestors = (
            elem for elem in self._elements if elem.has_headline and elem.tag != "h1"
        )
        return [elem for elem in ancestors if 3 * text_length(elem) > total_length][:1]

    def main_text(self, templates: Iterable[Element] = ()) -> str:
        """Extract the article text, one block per line, excluding ``templates`` and boilerplate."""
        templates = list(templates)
        excluded_mask = self._covered(templates + self._furniture(templates))
        containers = self._containers(excluded_mask)
        in_container = self._covered(containers)
        in_article = any(container.role is Role.ARTICLE for container in containers)
        content_indices = (
            i
            for i, excluded in enumerate(excluded_mask)
            if not excluded and (in_container[i] or not containers)
        )
        lines = []
        for _, group in groupby(content_indices, self._block_of.__getitem__):
            runs = [(self._runs[i], self._linked[i]) for i in group]
            line = " ".join("".join(run for run, _ in runs).split())
            # Outside an article element, treat blocks with high link density as navigation.
            link_length = sum(len(run.strip()) for run, is_link in runs if is_link)
            if line and (in_article or link_length < 0.75 * len(line)):
                lines.append(line)
        return "\n".join(lines)
