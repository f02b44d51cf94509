"""Ancestor, text and position features of leaf blocks for the main-text extraction model."""

import sys
from collections import Counter
from itertools import accumulate

from dialmart.llm.dom import ARTICLE, CONTENT, FURNITURE, MAIN, Block, Element

LANDMARK = "landmark"
OUTSIDE = "outside"
UNMARKED = "unmarked"

# A boilerplate element with the last h1 and at least this fraction of the text is a page wrapper.
_WRAPPER_SHARE = 0.5
# A landmark with no h1 and less than this fraction of the non-link text is treated as a teaser.
_TEASER_SHARE = 0.3
_SENTENCE_ENDS = tuple('.!?…。"”»')


def assign_zones(blocks: list[Block]) -> list[str]:
    """Assign each block to a page zone based on the markup.

    Boilerplate is ``FURNITURE``. Other blocks are in the ``LANDMARK`` (the page's article, falling
    back to its main element) or ``OUTSIDE`` it. On pages without a landmark, they are ``CONTENT``
    if they have that role and ``UNMARKED`` otherwise.
    """
    boilerplate_flags = _boilerplate_flags(blocks)
    candidates = [
        block for block, flag in zip(blocks, boilerplate_flags, strict=True) if not flag
    ]
    landmark = next(
        (role for role in (ARTICLE, MAIN) if _marks_main_text(role, candidates)), None
    )

    def get_zone(block: Block) -> str:
        if landmark:
            return LANDMARK if landmark in block.element.roles else OUTSIDE
        return CONTENT if CONTENT in block.element.roles else UNMARKED

    return [
        FURNITURE if flag else get_zone(block)
        for block, flag in zip(blocks, boilerplate_flags, strict=True)
    ]


def block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the feature names for each block.

    Text features get separate weights on pages without a landmark, where they are the main signal.
    """
    zones = assign_zones(blocks)
    densest_range = _densest_container(blocks, zones)
    headline_range = _headline_container(blocks[: densest_range.stop])
    features, after_headline = [], False
    for i, (block, zone) in enumerate(zip(blocks, zones, strict=True)):
        text, element = block.text, block.element
        after_headline |= element.tag == "h1"
        is_marked = zone not in (CONTENT, UNMARKED)
        features.append(
            [
                f"zone {zone}",
                f"zone {zone}, densest {i in densest_range}, headed {i in headline_range}",
                f"zone {zone}, after headline {after_headline}",
                f"{is_marked} tag {element.tag}",
                f"{is_marked} length {min(len(text).bit_length(), 9)}",
                f"{is_marked} links {min(-(-3 * block.link_characters // len(text)), 3)}",
                f"{is_marked} sentence {text.endswith(_SENTENCE_ENDS)}",
                f"{is_marked} copyright {'©' in text}",
                *element.tags,
            ]
        )
    return features


def _boilerplate_flags(blocks: list[Block]) -> list[bool]:
    cum_chars = [0, *accumulate(len(block.text) for block in blocks)]
    cum_headlines = [0, *accumulate(block.element.tag == "h1" for block in blocks)]

    def is_boilerplate(block: Block) -> bool:
        if not (container := block.element.furniture):
            return False
        start = container.first
        end = container.end or len(blocks)
        has_most_text = (
            cum_chars[end] - cum_chars[start] >= _WRAPPER_SHARE * cum_chars[-1]
        )
        has_wrapper_tag = container.tag in ("div", "form", "section", "article")
        has_last_headline = (
            cum_headlines[-1] == cum_headlines[end] > cum_headlines[start]
        )
        return not (has_wrapper_tag and has_most_text and has_last_headline)

    return list(map(is_boilerplate, blocks))


def _densest_container(blocks: list[Block], zones: list[str]) -> range:
    """Return the block range of the element whose children contain the most non-link text."""
    text_lengths = Counter()
    for block, zone in zip(blocks, zones, strict=True):
        if zone != FURNITURE:
            text_lengths[block.element.parent or block.element] += _non_link_length(
                block
            )
    return _block_range(max(text_lengths, key=text_lengths.get, default=None))


def _headline_container(blocks: list[Block]) -> range:
    """Return the block range of the last h1's parent; empty if that is ``html`` or ``body``."""
    parent = next(
        (b.element.parent for b in reversed(blocks) if b.element.tag == "h1"), None
    )
    return _block_range(
        parent if parent and parent.tag not in ("html", "body") else None
    )


def _marks_main_text(role: str, blocks: list[Block]) -> bool:
    role_blocks = [block for block in blocks if role in block.element.roles]
    if any(block.element.tag == "h1" for block in role_blocks):
        return True
    return bool(role_blocks) and sum(
        map(_non_link_length, role_blocks)
    ) >= _TEASER_SHARE * sum(map(_non_link_length, blocks))


def _non_link_length(block: Block) -> int:
    return max(len(block.text) - block.link_characters, 0)


def _block_range(element: Element | None) -> range:
    return range(element.first, element.end or sys.maxsize) if element else range(0)
