"""Main text extraction from web pages using tag-path ratios (based on Wu et al., CIKM 2013).

A page is split into text blocks, each with a tag path from the root. An article's blocks share a few
paths that contain long, punctuated text, so text length and punctuation counts are aggregated per path
and combined into a score. Scores are then smoothed over the path tree, which boosts the headings and
lists between an article's paragraphs. Blocks whose path score meets a threshold are kept.
"""

import math
import re
from dataclasses import dataclass, field
from itertools import dropwhile

import pyarrow as pa
from pyspark.sql import DataFrame

from connsift.llm.batches import sanitize_text, with_computed_columns
from connsift.llm.html_blocks import (
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    HEADINGS,
    TEXT_TAGS,
    Element,
    parse_blocks,
)

# Minimum path score, as a fraction of the page's highest score.
THRESHOLD = 0.5
# Multiplier applied when a score propagates into or out of a layout container.
DECAY = 0.3
# Score multipliers for a path inside an article element, and for one that is next to the title or contains
# the lead (the first block after the title with at least LEAD_LENGTH characters).
ARTICLE_BONUS = 3.0
TITLE_BONUS = 5.0
LEAD_LENGTH = 80

# Keywords in a class, id or role attribute that indicate article content or boilerplate.
ARTICLE_WORDS = frozenset({"article", "post", "entry", "story"})
BOILERPLATE_WORDS = frozenset(
    {
        "nav",
        "navbar",
        "navigation",
        "menu",
        "breadcrumb",
        "breadcrumbs",
        "pagination",
        "pager",
        "toolbar",
        "header",
        "masthead",
        "banner",
        "footer",
        "contentinfo",
        "copyright",
        "sidebar",
        "aside",
        "complementary",
        "widget",
        "related",
        "share",
        "social",
        "byline",
        "tags",
        "notice",
        "cookie",
        "cookies",
        "consent",
        "alert",
        "popup",
        "modal",
        "dialog",
        "ad",
        "ads",
        "advert",
        "adverts",
        "advertisement",
        "sponsor",
        "sponsored",
        "promo",
        "newsletter",
        "subscribe",
        "signup",
        "login",
        "search",
        "comment",
        "comments",
        "reply",
        "replies",
        "discussion",
    }
)

_NAMES = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""\shidden(?![\w-])|display\s*:\s*none|aria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)
_PUNCTUATION = ".,;:!?。，、،।"


@dataclass(eq=False)
class Path:
    """A tag path, with aggregate statistics for the text blocks directly under it.

    Elements with the same tag are distinguished by their class, id and role keywords and by whether they
    contain the title. ``marks`` counts punctuation, and ``furniture`` flags boilerplate.
    """

    parent: "Path | None"
    tag: str
    titled: bool
    names: frozenset[str] = frozenset()
    hidden: bool = False
    elements: int = 0
    blocks: int = 0
    length: int = 0
    marks: int = 0
    tags_below: set[str] = field(default_factory=set)
    length_below: int = 0
    in_article: bool = False
    furniture: bool = False
    score: float = 0.0


def extract_main_text(
    pages: DataFrame, source: str = "html", threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``text``: each page's article blocks in document order, one per line.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Null,
    empty and boilerplate-only pages yield an empty string. Malformed HTML is parsed on a best-effort basis,
    and tied paths are all kept.

    Pages are never truncated. Duplicate rows are preserved, empty input yields empty output, and an
    existing ``text`` column is overwritten.
    """

    def extract_batch(documents: pa.Array) -> list:
        return [[main_text(page, threshold) for page in documents.to_pylist()]]

    return with_computed_columns(
        pages, sanitize_text(source), "text string", extract_batch
    )


def main_text(page: str, threshold: float = THRESHOLD) -> str:
    """Extract the main text from a single HTML page."""
    paths, blocks = _aggregate_paths(*parse_blocks(page))
    _mark_boilerplate(paths)
    after_title = dropwhile(
        lambda block: block[0].tag != "h1" or block[0].furniture, blocks
    )
    lead_candidates = (
        path
        for path, text in after_title
        if len(text) >= LEAD_LENGTH and path.tag != "h1"
    )
    _score_paths(
        paths, next((path for path in lead_candidates if not path.furniture), None)
    )
    min_score = threshold * max(path.score for path in paths)
    _smooth_scores(paths)
    blocks = [block for block in blocks if not block[0].furniture]
    scores = [0, *(path.score for path, _ in blocks), 0]
    # A heading scores at least the minimum of the previous and next blocks' scores.
    return "\n".join(
        text
        for (path, text), prev_score, next_score in zip(blocks, scores, scores[2:])
        if max(path.score, min(prev_score, next_score) * (path.tag in HEADINGS))
        >= min_score
    )


def _aggregate_paths(
    elements: list[Element], blocks: list[tuple[Element, str]]
) -> tuple[list[Path], list[tuple[Path, str]]]:
    """Return the distinct paths with their statistics, parents first, and each block paired with its path."""
    paths, path_by_element = {}, {None: None}
    for element in elements:
        key = (
            path_by_element[element.parent],
            element.tag,
            element.titled,
            *_parse_element_traits(element.tag, element.attributes),
        )
        path_by_element[element] = paths.get(key) or paths.setdefault(key, Path(*key))
        path_by_element[element].elements += 1
    path_blocks = [(path_by_element[element], text) for element, text in blocks]
    for path, text in path_blocks:
        path.blocks += 1
        path.length += len(text)
        path.marks += sum(map(text.count, _PUNCTUATION))
    return list(paths.values()), path_blocks


def _parse_element_traits(tag: str, attributes: str) -> tuple[frozenset[str], bool]:
    """Return the keywords that distinguish an element from its siblings, and whether it is hidden."""
    if not attributes:
        return frozenset(), False
    words = frozenset(
        word.lower()
        for word in _NAME_WORDS.findall(" ".join(_NAMES.findall(attributes)))
    )
    keywords = (
        words if tag in CONTAINER_TAGS or tag == "td" else words & BOILERPLATE_WORDS
    )
    return keywords, _HIDDEN.search(attributes) is not None


def _mark_boilerplate(paths: list[Path]) -> None:
    """Flag paths as boilerplate based on their markup."""
    for path in reversed(paths):
        path.length_below += path.length
        if path.parent:
            path.parent.length_below += path.length_below
            path.parent.tags_below.update(path.tags_below, (path.tag,))
    for path in paths[1:]:
        boilerplate_hints = (path.names & BOILERPLATE_WORDS) | (
            {path.tag} & BOILERPLATE_TAGS
        )
        # A container that wraps the whole article may still have a boilerplate keyword, as in "has-sidebar".
        contains_most_text = (
            "p" in path.tags_below and 2 * path.length_below > paths[0].length_below
        )
        wraps_article = "main" in path.tags_below or (
            path.titled and contains_most_text and path.tag != "header"
        )
        is_article_header = (
            boilerplate_hints == {"header"} and path.titled and path.parent.in_article
        )
        is_explicit_boilerplate = (
            bool(boilerplate_hints) and not wraps_article and not is_article_header
        )
        is_byline = (
            path.parent.tag == "header" and path.tag not in HEADINGS and not path.titled
        )
        is_menu = path.tag == "a" and not (
            path.parent.tag in ("p", *HEADINGS) and path.parent.length > path.length
        )
        path.furniture = (
            path.parent.furniture
            or path.hidden
            or is_explicit_boilerplate
            or is_byline
            or is_menu
        )
        is_article = path.tag in ("article", "main") or not ARTICLE_WORDS.isdisjoint(
            path.names
        )
        path.in_article = path.parent.in_article or is_article


def _score_paths(paths: list[Path], lead: Path | None) -> None:
    """Score each path by text length and punctuation, normalized by its block and parent element counts.

    An article has many paragraphs in one element, whereas comments and teasers each have their own element.
    """
    for path in paths:
        if path.blocks and not path.furniture:
            container = path.parent or path
            normalizer = math.sqrt(path.blocks * container.elements)
            text_ratio = path.length / normalizer
            punctuation_ratio = (path.marks + 1) / normalizer
            beside_title = (
                container.titled
                and path.tag != "h1"
                and (container.parent is not None or path.tag in TEXT_TAGS)
            )
            near_title = beside_title or path is lead
            path.score = (
                text_ratio
                * punctuation_ratio**0.25
                * ARTICLE_BONUS**path.in_article
                * TITLE_BONUS**near_title
            )


def _smooth_scores(paths: list[Path]) -> None:
    """Propagate scores up and then down the tree, keeping the maximum at each path."""
    for path in reversed(paths[1:]):
        # Treat text directly inside a container as a paragraph of the parent container.
        is_paragraph = 2 * path.length > path.length_below and path.tag != "td"
        is_passthrough = (path.tag in TEXT_TAGS and path.tag != "td") or (
            path.tag == "section" and path.in_article
        )
        path.parent.score = max(
            path.parent.score,
            path.score * (1 if is_paragraph or is_passthrough else DECAY),
        )
    for path in paths[1:]:
        is_subsection = path.tag != "article" and (
            path.tag == "section" or path.titled or not path.names
        )
        if path.tag == "h1":
            # The title is often outside the container that holds the paragraphs.
            multiplier = 1 / DECAY
        elif (
            (is_subsection and path.parent.in_article)
            or path.tag == "a"
            or (path.tag in TEXT_TAGS and not path.names)
        ):
            multiplier = 1
        else:
            multiplier = DECAY
        path.score = max(path.score, path.parent.score * multiplier)
