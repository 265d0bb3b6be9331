"""Main text extraction from web pages, based on text density per line.

Text length, summed over a sliding window of lines from `parse_page_lines`, rises sharply where prose
begins and drops to zero where it ends. The first dense region between such points anchors the article.
The anchor's ancestors are never treated as boilerplate, even if they are forms or have boilerplate-like
names, and the article extends through regions with a similar layout.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarnflow.llm.batches import apply_text_udf
from tarnflow.llm.page_lines import (
    CELL_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    block_name,
    parse_page_lines,
)
from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)

# Matches comment section headings (English only).
_COMMENTS_HEADING = re.compile(
    r"(\d+ )?(reader )?(comments?|responses?|replies)( \(\d+\))?|leave a (comment|reply)",
    re.I,
)
_SENTENCE_END = re.compile(r"""[.!?。]["'”’)]?\Z""")


class TextRegion(NamedTuple):
    """A line range `[first, end)` with non-zero text density, plus its peak window sum and total weight."""

    first: int
    end: int
    peak: int
    weight: int


def extract_main_text(
    pages: DataFrame, window: int = 3, min_density: int = 80
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` extracted from each row's `html`.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space. Null or empty HTML and pages without main text yield an empty string. Malformed markup is parsed
    on a best-effort basis, and long pages are never truncated. Rows are processed independently, so
    duplicates and null ids are preserved. If two candidate articles tie, the first is chosen.

    Args:
        window: The number of lines whose text lengths are summed.
        min_density: The window sum that separates prose from boilerplate. It is lowered for pages that peak
            below it, and is only used to locate the article: short passages within the article are kept.
    """
    text = apply_text_udf(
        lambda htmls: [
            extract_article_text(html, window, min_density)
            for html in htmls.to_pylist()
        ],
        StringType(),
        F.col("html"),
    )
    return pages.select("page_id", "url", text.alias("text"))


def extract_article_text(html: str, window: int = 3, min_density: int = 80) -> str:
    lines = parse_page_lines(html, window)
    regions = find_text_regions(lines, window)
    if not (anchor := _select_anchor_region(lines, regions, min_density)):
        return ""
    anchor_block = lines[anchor.first].block
    allowed_suspects = {None, *_suspect_ancestors(anchor_block)}
    if anchor_block.marked:
        first, end = anchor_block.marked.first, min(len(lines), anchor_block.marked.end)
    else:
        eligible = [
            region
            for region in regions
            if lines[region.first].block.suspect in allowed_suspects
        ]
        first, end = _find_article_bounds(
            lines,
            [
                region
                for region in eligible
                if region.peak >= min(min_density, anchor.peak)
            ],
            anchor,
            min_density,
        )
    if not (anchor_block.marked and anchor_block.marked.name == "article"):
        end = next(
            (
                idx
                for idx in range(anchor.first + 1, end)
                if _is_comments_heading(lines[idx])
            ),
            end,
        )
    content_lines = (
        line
        for line in lines[first:end]
        if line.weight or not line.blanks and line.block.path == anchor_block.path
    )
    return " ".join(
        line.text for line in content_lines if line.block.suspect in allowed_suspects
    )


def find_text_regions(lines: Sequence[Line], window: int) -> list[TextRegion]:
    """Return the regions of a page where the sliding-window sum of line weights stays above zero."""
    positions = np.cumsum([line.blanks + 1 for line in lines], dtype=np.int64)
    weights = np.zeros(positions[-1] + 2 if lines else 1, np.int64)
    weights[positions] = [line.weight for line in lines]
    # Entry i sums lines i - window + 1 through i, so it becomes non-zero at a region's first line.
    window_sums = np.convolve(weights, np.ones(window, np.int64))
    edges = np.flatnonzero(np.diff(window_sums > 0, prepend=False)).reshape(-1, 2)
    bounds = np.searchsorted(positions, edges - (0, window - 1)).tolist()
    return [
        TextRegion(*span, window_sums[start:end].max(), weights[start:end].sum())
        for span, (start, end) in zip(bounds, edges)
    ]


def _select_anchor_region(
    lines: Sequence[Line], regions: Sequence[TextRegion], min_density: int
) -> TextRegion | None:
    """Select the first top-priority region scoring near the maximum, since comments can outscore the article but follow it."""

    def get_priority(region: TextRegion) -> int:
        block = lines[region.first].block
        is_dense = region.peak >= min_density
        if block.condemned:
            return 2 * (is_dense and region.end - region.first > 1)
        return 4 if block.marked else 3 if is_dense else int(block.suspect is None)

    top_priority = max(map(get_priority, regions), default=0)
    scores = {
        region: region.weight * lines[region.first].block.trust
        for region in regions
        if get_priority(region) == top_priority > 0
    }
    max_score = max(scores.values(), default=0)
    return next(
        (
            region
            for region, score in scores.items()
            if score >= max_score / (3 if region.peak >= min_density else 1)
        ),
        None,
    )


def _find_article_bounds(
    lines: Sequence[Line],
    prose_regions: Sequence[TextRegion],
    anchor: TextRegion,
    min_density: int,
) -> tuple[int, int]:
    """Return the line range of an article that no element marks, extended to include short leading and trailing lines."""

    def get_paragraph_indices(region: TextRegion) -> list[int]:
        indices = range(region.first, region.end)
        return [idx for idx in indices if 2 * lines[idx].weight >= min_density] or list(
            indices
        )

    def shares_container(idx: int, *paragraph_indices: int) -> bool:
        containers = [
            lines[paragraph_idx].block.box for paragraph_idx in paragraph_indices
        ]
        return any(
            (
                container.first <= idx < container.end
                if container
                else lines[idx].block.box is None
            )
            for container in containers
        )

    def continues_article(region: TextRegion) -> bool:
        has_same_path = (
            lines[start := get_paragraph_indices(region)[0]].block.path
            == lines[lead_idx].block.path
        )
        return (
            start < lead_idx
            or has_same_path
            or shares_container(start, lead_idx)
            or block_name(lines[region.first].block) in HEADING_TAGS
        )

    def extends_start(idx: int) -> bool:
        return (
            shares_container(idx, first)
            or lines[idx].weight > 0
            and block_name(lines[idx].block) in HEADING_TAGS
        )

    def extends_end(idx: int) -> bool:
        line = lines[idx]
        is_sentence = line.block.path == lines[last].block.path and bool(
            _SENTENCE_END.search(line.text)
        )
        return (
            shares_container(idx, lead_idx, last)
            or line.weight > 0
            and (is_sentence or block_name(line.block) in CELL_TAGS)
        )

    lead_idx = get_paragraph_indices(anchor)[0]
    first = get_paragraph_indices(prose_regions[0])[0]
    last = get_paragraph_indices(
        next(filter(continues_article, reversed(prose_regions)))
    )[-1]
    leading = takewhile(extends_start, reversed(range(first)))
    trailing = takewhile(extends_end, range(last + 1, len(lines)))
    return min(leading, default=first), max(trailing, default=last) + 1


def _is_comments_heading(line: Line) -> bool:
    return (
        bool(_COMMENTS_HEADING.fullmatch(line.text))
        and block_name(line.block) in HEADING_TAGS
    )


def _suspect_ancestors(element: Element) -> Iterator[Element]:
    while element.suspect:
        yield element.suspect
        element = element.suspect.parent
