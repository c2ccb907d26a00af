"""Extract a page's main content using each block's document frequency within its host.

Frequency alone would keep user comments, which are unique, and drop an article that is posted twice, so markup is
used as well. Blocks marked up as boilerplate are always removed, and a paragraph inside the article only counts as
boilerplate if it appears on most of the host's pages. Without semantic markup, the body container is inferred from
all of the host's pages, and unique text before the headline or after that body is removed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Sequence
from itertools import groupby
from typing import NamedTuple

from tallyhouse.llm.html_blocks import PROSE_TAGS, Block, Container, Element

MAX_LINK_SHARE = 0.7
# Weight multiplier for text grouped with the headline when selecting the body.
HEADLINE_WEIGHT = 4
# An article element without a headline is treated as a teaser if it has less than this fraction of the page's text.
MIN_ARTICLE_SHARE = 0.25
# Minimum (fraction, count) of a host's pages for a paragraph to be boilerplate, with and without an article element.
SITE_WIDE_IN_ARTICLE = (0.8, 5)
SITE_WIDE_ELSEWHERE = (0.5, 2)
# Minimum number of pages that must share a body style before it is applied to the host's other pages.
MIN_TEMPLATE_PAGES = 3

Style = tuple[str, str]


class WeightedBlock(NamedTuple):
    """A block with its word count, and the count (``spread``) and fraction (``share``) of host pages containing it."""

    block: Block
    words: int
    spread: int
    share: float

    @property
    def element(self) -> Element:
        return self.block.element

    @property
    def weight(self) -> float:
        return self.words / self.spread

    @property
    def is_headline(self) -> bool:
        return self.element.block == "h1"


def select_content_blocks(
    pages: Sequence[Sequence[WeightedBlock]], min_repeat_tokens: int
) -> list[list[Block]]:
    """Return the main content blocks of each page of one host, including blocks shared by only a few pages."""
    host_body_style = _most_common_body_style(pages)
    return [
        select_page_content_blocks(page, host_body_style, min_repeat_tokens)
        for page in pages
    ]


def select_page_content_blocks(
    page: Sequence[WeightedBlock], host_body_style: Style | None, min_repeat_tokens: int
) -> list[Block]:
    """Like :func:`select_content_blocks`, but for a single page, given its host's body container style."""
    text_blocks = _filter_boilerplate_markup(page)
    return (
        [
            item.block
            for item in _select_body_blocks(
                text_blocks, host_body_style, min_repeat_tokens
            )
        ]
        if text_blocks
        else []
    )


def body_vote(page: Sequence[WeightedBlock]) -> Style | None:
    """Return the style of the container with the highest text weight, or None if the page has no text."""
    text_blocks = _filter_boilerplate_markup(page)
    return (
        _highest_weight_group(text_blocks, _get_container, headline_weight=1).style
        if text_blocks
        else None
    )


def needs_host_body_style(page: Sequence[WeightedBlock]) -> bool:
    """Return whether the host's body style can affect the content extracted from this page."""
    text_blocks = _filter_boilerplate_markup(page)
    return bool(text_blocks) and not _find_article_blocks(text_blocks)


def _select_body_blocks(
    text_blocks: Sequence[WeightedBlock],
    host_body_style: Style | None,
    min_repeat_tokens: int,
) -> list[WeightedBlock]:
    article = _find_article_blocks(text_blocks)
    candidates = article or text_blocks
    style_matches = (
        []
        if article
        else [
            item
            for item in candidates
            if item.element.container.style == host_body_style
        ]
    )
    body = _highest_weight_group(style_matches or candidates, _get_container)
    # Allow for reposts: if an article is posted three times, all of its blocks appear on at least three pages.
    body_blocks = [item for item in candidates if item.element.container == body]
    num_copies = min(
        item.spread
        for item in [item for item in body_blocks if item.words >= min_repeat_tokens]
        or body_blocks
    )
    content_styles = {
        (item.element.block, item.element.style)
        for item in candidates
        if item.spread <= num_copies
    }
    min_share, min_pages = SITE_WIDE_IN_ARTICLE if article else SITE_WIDE_ELSEWHERE

    def should_keep(item: WeightedBlock) -> bool:
        element = item.element
        return item.spread <= num_copies or (
            (bool(article) or element.container == body or item.is_headline)
            and (
                element.block in PROSE_TAGS
                or (element.block, element.style) in content_styles
            )
            and (item.share < min_share or item.spread < min_pages)
        )

    runs = [
        list(run) for is_content, run in groupby(candidates, should_keep) if is_content
    ]
    if article:
        return [item for run in runs for item in run]
    # On a single page, a long comment looks like body text after a short lead. Keep both rather than lose content.
    return _trim_to_body(
        runs,
        {
            body,
            _highest_weight_group(
                style_matches or candidates, _get_container, headline_weight=1
            ),
        },
    )


def _filter_boilerplate_markup(page: Sequence[WeightedBlock]) -> list[WeightedBlock]:
    """Drop blocks marked up as boilerplate. If any remaining blocks are in the main element, return only those."""
    by_boilerplate_id = defaultdict(list)
    for item in filter(_is_content_text, page):
        by_boilerplate_id[item.element.furniture].append(item)
    candidates = by_boilerplate_id[0]
    if not any(item.is_headline for item in candidates):
        # Some sites wrap everything, headline included, in a form or in an element named after its sidebar.
        wrapped = [
            items
            for element_id, items in by_boilerplate_id.items()
            if element_id > 0 and _has_headline_and_text(items)
        ]
        candidates = max(
            [candidates, *wrapped], key=lambda items: sum(item.weight for item in items)
        )
    return [item for item in candidates if item.element.main] or candidates


def _has_headline_and_text(items: Sequence[WeightedBlock]) -> bool:
    return 0 < sum(item.is_headline for item in items) < len(items)


def _most_common_body_style(pages: Sequence[Sequence[WeightedBlock]]) -> Style | None:
    """Return the body container style chosen by majority vote, or None if too few pages agree."""
    votes = Counter(filter(None, map(body_vote, pages)))
    min_votes = max(MIN_TEMPLATE_PAGES, votes.total() // 2 + 1)
    return next((style for style, count in votes.items() if count >= min_votes), None)


def _get_container(item: WeightedBlock) -> Container:
    return item.element.container


def _find_article_blocks(items: Sequence[WeightedBlock]) -> list[WeightedBlock]:
    """Return the blocks of the page's primary article element, or an empty list if there is none."""
    if not (candidates := [item for item in items if item.element.article]):
        return []
    article_id = _highest_weight_group(candidates, lambda item: item.element.article)
    article = [item for item in candidates if item.element.article == article_id]
    meets_min_share = sum(item.weight for item in article) >= MIN_ARTICLE_SHARE * sum(
        item.weight for item in items
    )
    return (
        article if meets_min_share or any(item.is_headline for item in article) else []
    )


def _is_content_text(item: WeightedBlock) -> bool:
    """Return False for menus and for header text other than the headline, such as bylines."""
    is_menu = item.block.link_share > MAX_LINK_SHARE and item.element.block != "p"
    return item.is_headline or not (item.element.header or is_menu)


def _highest_weight_group(
    items: Sequence[WeightedBlock],
    key_fn: Callable[[WeightedBlock], Hashable],
    headline_weight: int = HEADLINE_WEIGHT,
):
    weights = Counter()
    for item in items:
        weights[key_fn(item)] += item.weight
    headline_groups = {key_fn(item) for item in items if item.is_headline}
    return max(
        weights,
        key=lambda group: weights[group]
        * (headline_weight if group in headline_groups else 1),
    )


def _trim_to_body(
    runs: Sequence[Sequence[WeightedBlock]], bodies: set[Container]
) -> list[WeightedBlock]:
    """Keep runs that overlap the headline or any of ``bodies``, trimming leading and trailing sidebars and comments."""
    items = [item for run in runs for item in run]
    headline_containers = {item.element.container for item in items if item.is_headline}
    # A body containing the headline is the whole article. Any other may continue in siblings with the same style.
    continuation_keys = {
        (body.parent, body.style)
        for body in bodies
        if body not in headline_containers or body.name == "section"
    }
    body_ids = {body.place for body in bodies if body.name not in ("", "html", "body")}

    def is_body(item: WeightedBlock) -> bool:
        container = item.element.container
        is_nested_paragraph = container.parent in body_ids and item.element.block == "p"
        return (
            container in bodies
            or (container.parent, container.style) in continuation_keys
            or is_nested_paragraph
        )

    selected = [
        item
        for run in runs
        if any(item.is_headline or is_body(item) for item in run)
        for item in run
    ]
    content_indices = [
        i for i, item in enumerate(selected) if item.is_headline or is_body(item)
    ]
    return (
        selected
        if all(selected[i].is_headline for i in content_indices)
        else selected[content_indices[0] : content_indices[-1] + 1]
    )
