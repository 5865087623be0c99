"""Extract the main text of web pages with two-pass block classification (based on Pomikálek, 2011).

The context-free pass classifies each block by its length, link density and stop-word density. It labels
clear cases good or bad and leaves short and near-good blocks undecided. The context-sensitive pass
resolves those from the nearest good or bad block on each side.

Semantic markup is used when present: menus, adverts and comments are excluded, and the article
boundaries count as good neighbours. Without article markup, blocks that share a container with a
good block are classified more leniently, and the article starts at its headline.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from skyetl.llm.columns import utf8_bytes
from skyetl.llm.html_blocks import Block, Region, Role, parse_blocks

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it its more not of
    on or she so that the their there they this to was we were what when which who will with would you

    aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist
    mit nach nicht noch oder sich sie sind um und von war werden wie wir wird zu zum

    à au aux avec ce cette dans de du elle en est et il ils je la le les mais ne nous ou par pas plus pour que qui
    sa se ses son sont sur un une vous

    al como con del el ella esta este fue ha las lo los más no o para pero por si sin sobre su sus una y ya
    """.split())

_WORD = re.compile(r"\w+")


class _Label(Enum):
    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the context-free pass. Lengths are in characters and densities are fractions of a block."""

    short_below: int = 70
    long_from: int = 200
    max_link_density: float = 0.4
    few_stop_words: float = 0.08
    many_stop_words: float = 0.16
    stop_words: frozenset[str] = STOP_WORDS


def _classify_context_free(
    block: Block, in_article: bool, rules: BlockRules, among_good: bool = False
) -> _Label:
    if block.link_density > rules.max_link_density and not (
        in_article and block.heading == "h1"
    ):
        return _Label.BAD
    if not in_article and "©" in block.text:
        return _Label.BAD
    likely_content = in_article or among_good
    if len(block.text) < rules.short_below:
        if likely_content:
            return (
                _Label.NEAR_GOOD
                if block.heading == "h1" or block.text[-1] in ".!?"
                else _Label.SHORT
            )
        return _Label.BAD if block.link_density else _Label.SHORT

    words = _WORD.findall(block.text.lower())
    stop_word_density = sum(map(rules.stop_words.__contains__, words)) / max(
        len(words), 1
    )
    if (
        stop_word_density >= rules.many_stop_words
        and len(block.text) >= rules.long_from
    ):
        return _Label.GOOD
    return (
        _Label.NEAR_GOOD
        if stop_word_density >= rules.few_stop_words or likely_content
        else _Label.BAD
    )


def _relabel_without_article_markup(
    blocks: Sequence[Block], labels: Sequence[_Label], rules: BlockRules
) -> list[_Label]:
    """Relabel a page that has no article markup, using the positions and containers of its good blocks."""
    good_containers = {
        block.container
        for block, label in zip(blocks, labels, strict=True)
        if label is _Label.GOOD
    } - {None}
    leading_blocks = enumerate(blocks[: labels.index(_Label.GOOD)])
    headline_index = max(
        (i for i, block in leading_blocks if block.heading == "h1"), default=0
    )
    return [_Label.BAD] * headline_index + [
        (
            label
            if label is _Label.GOOD
            else _classify_context_free(
                block, False, rules, among_good=block.container in good_containers
            )
        )
        for block, label in zip(
            blocks[headline_index:], labels[headline_index:], strict=True
        )
    ]


def _nearest_preceding_labels(
    labels: Sequence[_Label], boundary_label: _Label
) -> list[tuple[_Label, _Label]]:
    """For each block, return the nearest preceding good or bad label and the nearest preceding non-short label."""
    nearest = []
    last_decided = boundary_label
    last_non_short = boundary_label
    for label in labels:
        nearest.append((last_decided, last_non_short))
        last_decided = label if label in (_Label.GOOD, _Label.BAD) else last_decided
        last_non_short = last_non_short if label is _Label.SHORT else label
    return nearest


def _classify_by_neighbours(
    blocks: Sequence[Block], labels: Sequence[_Label], boundary_label: _Label
) -> Iterable[bool]:
    """Yield whether to keep each block. ``boundary_label`` is assumed before the first block and after the last.

    A near-good block needs one good neighbour, and a short heading needs a good neighbour after it. Other short
    blocks need two good neighbours, or one plus a near-good block between them and the bad neighbour.
    """
    neighbours = _nearest_preceding_labels(labels, boundary_label), reversed(
        _nearest_preceding_labels(labels[::-1], boundary_label)
    )
    for block, label, (before, non_short_before), (after, non_short_after) in zip(
        blocks, labels, *neighbours, strict=True
    ):
        has_good_neighbour = _Label.GOOD in (before, after)
        if label is _Label.SHORT:
            is_content_heading = block.heading is not None and after is _Label.GOOD
            yield is_content_heading or (
                has_good_neighbour
                and _Label.BAD not in (non_short_before, non_short_after)
            )
        else:
            yield label is _Label.GOOD or (
                label is _Label.NEAR_GOOD and has_good_neighbour
            )


def _region_mask(num_blocks: int, regions: Iterable[Region], role: Role) -> list[bool]:
    depth_deltas = [0] * (num_blocks + 1)
    for region in regions:
        if region.role is role:
            depth_deltas[region.start] += 1
            depth_deltas[region.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:num_blocks])]


def _select_candidate_blocks(
    blocks: list[Block], regions: list[Region]
) -> tuple[list[Block], bool]:
    """Return the blocks not excluded by markup, and whether they are marked up as the article."""
    cum_chars = [0, *accumulate(len(block.text) for block in blocks)]
    cum_headlines = [0, *accumulate(block.heading == "h1" for block in blocks)]

    def is_page_wrapper(region: Region) -> bool:
        """Check if a region has a headline and most of the text, so is not boilerplate regardless of its role."""
        has_headline = cum_headlines[region.end] > cum_headlines[region.start]
        return (
            has_headline
            and 2 * (cum_chars[region.end] - cum_chars[region.start]) > cum_chars[-1]
        )

    def extend_to_headline(region: Region) -> Region:
        """Extend a region to include an immediately preceding ``h1``, unless it is in the site header."""
        previous = region.start - 1
        follows_headline = (
            0 < region.start < region.end
            and blocks[previous].heading == "h1"
            and not in_header[previous]
        )
        return region._replace(start=previous) if follows_headline else region

    inner_regions = [region for region in regions if not is_page_wrapper(region)]
    in_boilerplate, in_header = (
        _region_mask(len(blocks), inner_regions, role)
        for role in (Role.FURNITURE, Role.HEADER)
    )
    candidates = [
        block
        for i, block in enumerate(blocks)
        if not (in_boilerplate[i] or in_header[i])
    ]
    for role in (Role.ARTICLE, Role.MAIN, Role.CONTENT):
        in_region = _region_mask(len(blocks), map(extend_to_headline, regions), role)
        article = [
            block
            for i, block in enumerate(blocks)
            if in_region[i]
            and not in_boilerplate[i]
            and (block.heading or not in_header[i])
        ]
        # Teasers are marked as articles too, but have neither the headline nor much of the text.
        if any(block.heading == "h1" for block in article) or 3 * _total_text_length(
            article
        ) > _total_text_length(candidates):
            return article, True
    return candidates, False


def _total_text_length(blocks: Iterable[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def extract_page_text(page: str, rules: BlockRules) -> str:
    """Return the main text of a page, one block per line in document order."""
    blocks, in_article = _select_candidate_blocks(*parse_blocks(page))
    labels = [_classify_context_free(block, in_article, rules) for block in blocks]
    if _Label.GOOD not in labels and _Label.NEAR_GOOD in labels:
        # A short article has no block long enough to be good, so promote its longest near-good block.
        lengths = [
            len(block.text) * (label is _Label.NEAR_GOOD)
            for block, label in zip(blocks, labels, strict=True)
        ]
        labels[lengths.index(max(lengths))] = _Label.GOOD
    if _Label.GOOD in labels and not in_article:
        labels = _relabel_without_article_markup(blocks, labels, rules)
    keep_mask = _classify_by_neighbours(
        blocks, labels, _Label.GOOD if in_article else _Label.BAD
    )
    return "\n".join(block.text for block in compress(blocks, keep_mask))


def extract_main_text(pages: DataFrame, rules: BlockRules | None = None) -> DataFrame:
    """Add ``text``, the article extracted from ``html``, and ``n_chars``, its length in code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded, whitespace within a block is collapsed, and
    blocks are joined with newlines. A null or empty page, or one without an article, yields an
    empty string. Long and malformed pages are parsed in full, duplicate rows are preserved, and
    empty input produces empty output. No shuffle is required.
    """
    rules = rules or BlockRules()

    @arrow_udf("string")
    def extract_text(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text(page.as_py().decode(errors="replace"), rules)
                for page in html_batch
            ],
            pa.string(),
        )

    return pages.withColumn("text", extract_text(utf8_bytes("html"))).withColumn(
        "n_chars", length("text").cast("long")
    )
