"""Split an HTML page into a flat list of text blocks with features derived from the markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import pairwise
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = frozenset("blockquote dd dl dt li ol p pre ul".split())
_NON_CONTAINER_TAGS = _INLINE_TAGS | _HEADING_TAGS | _PARAGRAPH_TAGS | {"html", "body"}
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())

# Common class, id and role tokens that identify articles, main content and boilerplate.
_ARTICLE_NAMES = frozenset("article entry post story".split())
_CONTENT_NAMES = frozenset("content main".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising alert aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog discussion "
    "disqus foot footer gdpr legal login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo rail recommended related replies reply respond share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_TAG_START_PATTERN = re.compile("<[a-zA-Z/!?]")

# A numeric character reference far outside the Unicode range, which Python may refuse to parse.
_OVERSIZED_CHARREF_PATTERN = re.compile("&#[0-9]{99,};?")


class Block(NamedTuple):
    """A run of text between two block-level tags."""

    text: str
    words: int
    link_density: float
    # Heading level, or 0 if the block is not a heading.
    heading: int
    # 2 inside an element marked as an article, 1 inside one marked as main content, otherwise 0.
    in_content: int
    # Maximum ``in_content`` value on the page.
    page_content: int
    # Whether the block is inside an element marked as boilerplate.
    in_periphery: int
    # Non-link word count of the block's container, relative to the page's highest such count.
    container_share: float
    # Whether the block's container has a top-level heading, or the first text after one.
    under_title: int


class _ElementContext(NamedTuple):
    """Parser state for an open element, including properties inherited from its ancestors."""

    tag: str = ""
    container: int = 0
    # The container's parent container, tag and class, used to identify siblings of the same type.
    kind: tuple = ()
    unseen: bool = False
    link: bool = False
    heading: int = 0
    content: int = 0
    periphery: int = 0


def text_blocks(html: str) -> list[Block]:
    """Extract visible text blocks in order, decoding entities and collapsing whitespace.

    A single ``<br>`` is whitespace and two in a row end a block. Unclosed tags are allowed.
    """
    parser = _BlockParser()
    # If the page is truncated inside a tag or comment, drop the incomplete markup.
    truncated_tag = _TAG_START_PATTERN.search(html, html.rfind(">") + 1)
    parser.feed(
        _OVERSIZED_CHARREF_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", html[: truncated_tag and truncated_tag.start()]
        )
    )
    parser.close()

    runs = parser.runs
    containers = _containers([context for _, _, context in parser.runs])
    # Some sites wrap the whole page in a form or similar, so ignore boilerplate enclosing content.
    wrapper_depth = min(
        (context.periphery for _, _, context in runs if context.content), default=0
    )
    is_boilerplate = [context.periphery > wrapper_depth for _, _, context in runs]
    max_content_level = max((context.content for _, _, context in runs), default=0)
    weights, title_containers = Counter(), set()
    for i, (words, link_density, context) in enumerate(runs):
        if not is_boilerplate[i]:
            weights[containers[i]] += len(words) * (1 - link_density)
            if context.heading == 1:
                title_containers.update(containers[i : i + 2])
    max_weight = max(weights.values(), default=0) or 1
    return [
        Block(
            text=" ".join(words),
            words=len(words),
            link_density=link_density,
            heading=context.heading,
            in_content=context.content,
            page_content=max_content_level,
            in_periphery=int(is_boilerplate[i]),
            container_share=weights[containers[i]] / max_weight,
            under_title=int(containers[i] in title_containers),
        )
        for i, (words, link_density, context) in enumerate(runs)
    ]


def _containers(contexts: list[_ElementContext]) -> list[int]:
    """Return each block's container id, merging adjacent single-block siblings of the same type."""
    block_counts = Counter(context.container for context in contexts)
    container_ids = [context.container for context in contexts]
    for i, (previous, context) in enumerate(pairwise(contexts)):
        if (
            previous.kind == context.kind
            and block_counts[previous.container] == block_counts[context.container] == 1
        ):
            container_ids[i + 1] = container_ids[i]
    return container_ids


class _BlockParser(HTMLParser):
    """HTML parser that collects ``runs`` of words with their link density and element context."""

    def __init__(self) -> None:
        super().__init__()
        self.runs: list[tuple[list[str], float, _ElementContext]] = []
        self._open = [_ElementContext()]
        self._depths = Counter()
        self._pieces: list[tuple[str, _ElementContext]] = []
        self._containers, self._after_break = 0, False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br" and not self._after_break:
            self._pieces.append((" ", self._open[-1]))
            self._after_break = True
            return
        if (
            tag not in _INLINE_TAGS
            and tag not in _IGNORED_TAGS
            and not self._open[-1].unseen
        ):
            self._end_block()
        if tag in _VOID_TAGS:
            return
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.handle_endtag(tag)
        self._open.append(self._enter(tag, dict(attrs)))
        self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and not self._open[-1].unseen:
            self._end_block()
        while self._depths[tag]:
            closed_tag = self._open.pop().tag
            self._depths[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append((data, self._open[-1]))
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        if not self.rawdata.startswith("<!--"):
            super().close()
        self._end_block()

    def _enter(self, tag: str, attrs: dict) -> _ElementContext:
        parent = self._open[-1]
        attr_tokens = set()
        if attrs and tag not in ("html", "body"):
            labels = " ".join(
                attrs.get(name) or "" for name in ("class", "id", "role")
            ).split()
            # A class such as "has-sidebar" describes the layout, not the element itself.
            element_labels = (
                label for label in labels if not re.match("(has|no|with)[-_]", label)
            )
            attr_tokens = {
                token.lower()
                for label in element_labels
                for token in _NAME_TOKEN_PATTERN.findall(label)
            }
        hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
            attrs.get("style") or ""
        )
        tokens = attr_tokens | {tag}
        content_level = (
            2 if tokens & _ARTICLE_NAMES else int(bool(tokens & _CONTENT_NAMES))
        )
        is_header = "header" in tokens and not (parent.content or content_level == 2)
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or is_header
            or bool(attr_tokens & _BOILERPLATE_NAMES)
        )
        self._containers += 1
        new_container = self._containers, (parent.container, tag, attrs.get("class"))
        return _ElementContext(
            tag,
            *(
                (parent.container, parent.kind)
                if tag in _NON_CONTAINER_TAGS
                else new_container
            ),
            parent.unseen or tag in _IGNORED_TAGS or bool(hidden),
            parent.link or (tag == "a" and "href" in attrs),
            int(tag[1]) if tag in _HEADING_TAGS else parent.heading,
            max(parent.content, 0 if is_boilerplate else content_level),
            parent.periphery + is_boilerplate,
        )

    def _end_block(self) -> None:
        fragments, self._pieces, self._after_break = self._pieces, [], False
        if words := "".join(text for text, _ in fragments).split():
            link_word_count = sum(
                len(text.split()) for text, context in fragments if context.link
            )
            context = max(fragments, key=lambda fragment: len(fragment[0].strip()))[1]
            self.runs.append((words, min(link_word_count / len(words), 1.0), context))
