"""Single-pass, linear-time parsing of HTML into text blocks and their enclosing block-level elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# A block whose fraction of link text exceeds this threshold is wrapped in a synthetic "a" element.
MAX_LINK_DENSITY = 0.6

# Block-level tags by role: text structure, page layout, and boilerplate around the main content.
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
TEXT_TAGS = HEADINGS | {
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "hgroup",
    "figure",
    "figcaption",
    "table",
    "caption",
    "thead",
    "tbody",
    "tfoot",
    "tr",
    "th",
    "td",
    "details",
    "summary",
}
CONTAINER_TAGS = frozenset(
    {"div", "section", "article", "main", "center", "address", "fieldset"}
)
BOILERPLATE_TAGS = frozenset(
    {"nav", "menu", "header", "footer", "aside", "form", "dialog"}
)

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")
_BLOCK_TAGS = TEXT_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_SKIPPED_TAGS = "script|style|title|noscript|template|textarea|select|button|iframe|svg"
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
        | (?P<unread>{_SKIPPED_TAGS})(?=[\s/>]){_ATTRIBUTES} (?: (?<=/)> | .*?(?:</(?P=unread)\s*>|\Z) )
        | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
        | [!?][^>]*+(?:>|\Z) ) | \Z""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)


@dataclass(eq=False)
class Element:
    """A block-level element. ``titled`` is true if it contains an ``h1``."""

    parent: "Element | None"
    tag: str
    attributes: str = ""
    titled: bool = False


def parse_blocks(page: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """Parse an HTML page into its elements and text blocks, in document order.

    Inline elements and single line breaks do not end a block. Scripts, styles and form controls are skipped.
    """
    current = Element(None, "body")
    elements = [current]
    blocks = []
    open_counts = Counter()
    text_parts = []
    link_chars = 0
    in_link = False
    after_break = False
    position = 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > position:
            text_parts.append(html.unescape(page[position : markup.start()]))
            link_chars += len(text_parts[-1].strip()) if in_link else 0
            after_break = after_break and text_parts[-1].isspace()
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag == "a":
            in_link = "href" in markup["attributes"].lower()
        elif tag == "br" and not after_break:
            text_parts.append(" ")
            after_break = True
        elif text_parts and (
            tag in _BLOCK_TAGS or tag in ("br", "hr") or not markup[0]
        ):
            if text := " ".join("".join(text_parts).split()):
                is_link = (
                    link_chars > MAX_LINK_DENSITY * len(text) and current.tag != "h1"
                )
                elements += [Element(current, "a")] if is_link else []
                blocks.append((elements[-1] if is_link else current, text))
                in_link = False
            text_parts, link_chars = [], 0
        if tag in _BLOCK_TAGS:
            current = (
                _close_element(current, tag, open_counts)
                if markup["closing"]
                else _open_element(current, tag, markup["attributes"], open_counts)
            )
            elements += [] if markup["closing"] else [current]
    return elements, blocks


def _open_element(
    current: Element, tag: str, attributes: str, open_counts: Counter
) -> Element:
    for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
        if current.tag == implied_end_tag or current.tag in HEADINGS:
            current = _close_element(current, current.tag, open_counts)
    ancestor = current if tag == "h1" else None
    while ancestor and not ancestor.titled:
        ancestor.titled, ancestor = True, ancestor.parent
    open_counts[tag] += 1
    return Element(current, tag, attributes)


def _close_element(current: Element, tag: str, open_counts: Counter) -> Element:
    """Close the innermost open element with this tag, if any, along with its open descendants."""
    target_count = open_counts[tag] - 1
    while open_counts[tag] > target_count >= 0:
        open_counts[current.tag] -= 1
        current = current.parent
    return current
