"""Extract a page's main content, using the lines it shares with a neighbouring page to detect boilerplate.

Shared lines are treated as the site template and removed, with two refinements. Articles can also share lines, so
shared prose is kept inside an article element or when the neighbour is a near-duplicate. Ads, comments and some
menus differ on every page, so a unique line is also removed if the markup clearly marks it as boilerplate, or if it
falls outside the main content block.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from itertools import accumulate

from scorebook.llm.markup import HEADING_TAGS, PROSE_TAGS, Element, Outline

# Weight of a shared or suspected boilerplate line, relative to a unique line, when locating the article.
_SHARED_WEIGHT = 0.05
# A neighbour that shares more than this fraction of an article's text is a near-duplicate.
_COPIED_SHARE = 0.75
# Score multiplier for a candidate block that contains a heading of this level.
_HEADING_BONUS = {"h1": 5, "h2": 2}
# Elements that structure prose without forming a separate content container.
_STRUCTURAL_TAGS = frozenset(
    "blockquote dd dl figure header hgroup li ol table tbody tfoot thead tr ul".split()
)
_ROOT_TAGS = ("", "html", "body")


def _select_subtrees(
    outline: Outline, is_root: Callable[[Element], bool]
) -> set[Element]:
    """Return the blocks that match ``is_root`` and all their descendants."""
    selected = set()
    for block in outline.blocks:
        if block.parent in selected or is_root(block):
            selected.add(block)
    return selected


def _find_boilerplate_blocks(outline: Outline) -> tuple[set[Element], set[Element]]:
    """Return the boilerplate blocks and the suspected boilerplate blocks, each including their descendants.

    A wrapper around the main element, or around the headline and most of the text, is exempt regardless of its name.
    Headers count as boilerplate, except for the headings in an article's own header.
    """
    cumulative_chars = [0, *accumulate(line.unlinked_chars for line in outline.lines)]
    cumulative_h1s = [0, *accumulate(line.block.tag == "h1" for line in outline.lines)]
    main = next(
        (block for block in outline.blocks if block.tag == "main" and block.lines), None
    )

    def is_wrapper(block: Element) -> bool:
        start, end = block.first_line, block.last_line
        wraps_content = (
            cumulative_h1s[end] > cumulative_h1s[start]
            and 2 * (cumulative_chars[end] - cumulative_chars[start])
            > cumulative_chars[-1]
        )
        return wraps_content or (
            main is not None and start <= main.first_line and main.last_line <= end
        )

    in_article = _select_subtrees(
        outline, lambda block: block.tag in ("article", "main")
    )
    in_header = _select_subtrees(outline, lambda block: block.tag == "header")
    boilerplate = _select_subtrees(
        outline, lambda block: block.is_furniture and not is_wrapper(block)
    )
    boilerplate |= {
        block
        for block in in_header
        if block not in in_article or block.tag not in HEADING_TAGS
    }
    suspect_blocks = _select_subtrees(
        outline,
        lambda block: block.is_suspect
        and block not in in_article
        and not is_wrapper(block),
    )
    return boilerplate, suspect_blocks


def _find_containers(outline: Outline) -> list[Element]:
    """Return each line's nearest block that groups paragraphs, skipping single paragraphs and structural elements."""
    child_counts = Counter(block.parent for block in outline.blocks if block.lines)
    container_by_block = {}
    for block in outline.blocks:
        groups_paragraphs = (
            len(block.lines) > 1
            and block.tag not in _STRUCTURAL_TAGS
            and (child_counts[block] or block.tag != "p")
        )
        is_container = groups_paragraphs or block.tag in (
            "article",
            "main",
            *_ROOT_TAGS,
        )
        container_by_block[block] = (
            block if is_container else container_by_block[block.parent]
        )
    return [container_by_block[line.block] for line in outline.lines]


def _find_article_range(
    outline: Outline, containers: Sequence[Element], weights: Sequence[float]
) -> range:
    """Return the line range of the article element, or of the best container with its headline and similar siblings."""
    body_weights = Counter()
    heading_weights = Counter()
    bonus = {}
    for line, container, weight in zip(outline.lines, containers, weights):
        (heading_weights if line.block.tag in HEADING_TAGS else body_weights)[
            container
        ] += weight
        bonus[container] = max(
            bonus.get(container, 1),
            _HEADING_BONUS.get(line.block.tag, 1) if weight else 1,
        )
    best_container = max(
        bonus,
        key=lambda container: body_weights[container] * bonus[container]
        + heading_weights[container],
    )

    cumulative_weights = [0, *accumulate(weights)]
    articles = (block for block in outline.blocks if block.tag == "article")
    article_weights = {
        block: cumulative_weights[block.last_line]
        - cumulative_weights[block.first_line]
        for block in articles
    }
    if any(article_weights.values()):
        best_article = max(
            article_weights,
            key=lambda block: article_weights[block] * bonus.get(block, 1),
        )
        if (
            bonus.get(best_article) == _HEADING_BONUS["h1"]
            or 3 * article_weights[best_article] >= body_weights[best_container]
        ):
            return best_article.lines

    sections = [best_container]
    if best_container.classes or best_container.tag == "section":
        signature = best_container.parent, best_container.tag, best_container.classes
        sections = [
            block
            for block in outline.blocks
            if (block.parent, block.tag, block.classes) == signature
        ]
    start = sections[0].first_line
    end = sections[-1].last_line
    # If the article has its own headline, a shared headline above it is the site name.
    min_weight = 1 if bonus[best_container] > 1 else _SHARED_WEIGHT
    headline_indices = [
        index
        for index, line in enumerate(outline.lines[:end])
        if line.block.tag == "h1"
        and weights[index] >= min_weight * (line.unlinked_chars + 1)
    ]
    return range(min([start, *headline_indices[-1:]]), end)


def extract_main_lines(outline: Outline, shared_indices: set[int]) -> list[str]:
    """Return the article's lines. ``shared_indices`` identifies the lines that also appear on the neighbouring page."""
    lines, containers, (boilerplate, suspect_blocks) = (
        outline.lines,
        _find_containers(outline),
        _find_boilerplate_blocks(outline),
    )
    candidates = {
        index for index, line in enumerate(lines) if line.block not in boilerplate
    }
    if not candidates:
        return []
    if shared_indices >= candidates:
        # The neighbour is a duplicate, so it cannot be used to identify the template.
        shared_indices = set()
    weights = [
        (
            (line.unlinked_chars + 1)
            * (
                _SHARED_WEIGHT
                if index in shared_indices or line.block in suspect_blocks
                else 1
            )
            if index in candidates
            else 0
        )
        for index, line in enumerate(lines)
    ]
    article_indices = [
        index
        for index in _find_article_range(outline, containers, weights)
        if index in candidates
    ]
    lengths = {index: len(lines[index].text) for index in article_indices}
    is_near_duplicate = sum(
        lengths[index] for index in shared_indices & lengths.keys()
    ) > _COPIED_SHARE * sum(lengths.values())
    has_root_paragraph = any(
        containers[index].tag in _ROOT_TAGS and lines[index].block.tag == "p"
        for index in article_indices
    )
    in_article = _select_subtrees(outline, lambda block: block.tag == "article")
    content_styles = {
        (containers[index], lines[index].block.classes)
        for index in article_indices
        if index not in shared_indices
    }
    content_containers = {container for container, _ in content_styles}

    def should_keep(index: int) -> bool:
        block = lines[index].block
        container = containers[index]
        is_nested = container.tag not in _ROOT_TAGS
        is_link = not lines[index].unlinked_chars
        if has_root_paragraph and block in suspect_blocks:
            return False
        if index not in shared_indices:
            return (
                not is_link
                or block in in_article
                or block.tag in HEADING_TAGS
                or (is_nested and block.tag == "p")
            )
        is_plain_prose = block.tag in PROSE_TAGS and not block.classes
        matches_style = (container, block.classes) in content_styles or (
            is_plain_prose
            and (container in content_containers or container.tag == "article")
        )
        return (
            is_nested
            and not is_link
            and (
                block.tag == "h1"
                or (matches_style and (is_near_duplicate or block in in_article))
            )
        )

    return [lines[index].text for index in article_indices if should_keep(index)]
