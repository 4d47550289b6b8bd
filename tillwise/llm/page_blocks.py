"""Parse a web page into block elements and text blocks, tolerating malformed HTML."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|svg|iframe|select|button)(?=[\s/>])"
    rf"{_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_NAMING_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s>]+))""",
    re.IGNORECASE,
)
_HIDDEN = re.compile(
    r"""\shidden(?=[\s=/]|$)(?![^=]*["'])|aria-hidden=.true|display:\s*none""",
    re.IGNORECASE,
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

# Elements that a start tag closes implicitly. Any block-level start tag closes an open paragraph or heading.
_AUTO_CLOSED_TAGS = HEADINGS | {"p"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(eq=False)
class Element:
    """A block-level element. ``names`` holds the tokens from its class, id and role attributes."""

    tag: str
    names: tuple[str, ...] = ()
    parent: "Element | None" = None
    children: list["Element"] = field(default_factory=list)


@dataclass
class TextBlock:
    """A run of text directly inside ``element``. ``link_chars`` counts link text, excluding links in an ``h1``."""

    element: Element
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the page's elements in pre-order (root first) and its text blocks in document order."""
    root = Element("page")
    elements, blocks = [root], []
    stack, open_tags = [("page", root)], Counter()
    text_buffer, link_chars, in_link = [], 0, False
    parts = _MARKUP.split(html)
    for text, _, is_end_tag, tag, attributes in zip(
        *[iter([*parts, None, "/", "hr", ""])] * 5, strict=True
    ):
        if text:
            text_buffer.append(unescape(text))
            link_chars += in_link * len(text_buffer[-1].strip())
        tag = tag and tag.lower()
        if tag == "a":
            in_link = (
                not is_end_tag and "href" in attributes.lower() and not open_tags["h1"]
            )
        elif tag == "br":
            text_buffer.append(" ")
        if tag not in _BLOCK_TAGS:
            continue

        if text_buffer and (block_text := " ".join("".join(text_buffer).split())):
            blocks.append(
                TextBlock(stack[-1][1], block_text, min(link_chars, len(block_text)))
            )
        text_buffer, link_chars, in_link = [], 0, False
        if is_end_tag:
            target_open_count = open_tags[tag] - 1
            while open_tags[tag] > target_open_count >= 0:
                open_tags[stack.pop()[0]] -= 1
            continue
        while stack[-1][0] in _AUTO_CLOSED_TAGS or stack[-1][
            0
        ] in _IMPLIED_END_TAGS.get(tag, ()):
            open_tags[stack.pop()[0]] -= 1
        if tag != "hr":
            element = Element(
                tag, _attribute_tokens(attributes) if attributes else (), stack[-1][1]
            )
            element.parent.children.append(element)
            elements.append(element)
            stack.append((tag, element))
            open_tags[tag] += 1
    return elements, blocks


def _attribute_tokens(attributes: str) -> tuple[str, ...]:
    values = " ".join(map("".join, _NAMING_ATTRIBUTES.findall(attributes)))
    hidden = ["hidden"] if _HIDDEN.search(attributes) else []
    return tuple(sorted({*map(str.lower, _NAME_PART.findall(values)), *hidden}))
