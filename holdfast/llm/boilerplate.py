"""Separate a page's main content from boilerplate, based on how many of the host's pages repeat each word."""

import re
from collections import Counter

import numpy as np

from holdfast.llm.arrays import counts_to_offsets
from holdfast.llm.markup import Page

# Text on this fraction of a host's pages is site-wide. Inside a marked-up article, a minimum page count also applies.
SITE_WIDE_SHARE = 0.6
SITE_WIDE_MIN_ARTICLES = 8
# Text counts as repeated if its page count is at least this multiple of the article's.
DUPLICATE_PAGE_MARGIN = 1.5
# A block counts as repeated if at least this fraction of its words are repeated.
REPEATED_SHARE = 0.5
# The article is at the first DOM path after the headline with at least this fraction of the highest path weight.
COMPETING_BLOCK_SHARE = 0.3

# Match a DOM path's prefix up to its innermost layout container, and the suffix of a headline's path.
_CONTAINER_PATTERN = re.compile(r"(?:.*\b(?:(?:div|main|td)\.|section\.[^/])[^/]*/)?")
_HEADLINE_PATTERN = re.compile(r"\bh1\.[^/]*/$")


def main_content_mask(
    page: Page, page_counts: np.ndarray, host_pages: int
) -> np.ndarray:
    """Return a boolean mask of the words to keep.

    Site-wide text is always removed. If the markup identifies no article, the layout region with the most unique text
    is used. Text outside it is removed, as are repeated blocks inserted into it, such as rotating adverts. Text counts
    as repeated only if it appears on clearly more pages than the article itself, so a republished article stays intact.
    """
    if not page.sizes:
        return np.zeros(0, bool)
    starts = counts_to_offsets(page.sizes)[:-1]
    sizes = np.array(page.sizes)

    def flag_covered_blocks(word_mask: np.ndarray) -> np.ndarray:
        return (
            np.add.reduceat(word_mask, starts, dtype=np.int64) >= REPEATED_SHARE * sizes
        )

    is_main, in_article = _find_article_blocks(
        page.slots, np.add.reduceat(1 / page_counts, starts).tolist()
    )
    # An unmarked article may share its DOM path with longer boilerplate, so one unique paragraph marks it as original.
    is_original = (
        not page.is_article and not flag_covered_blocks(page_counts > 1)[is_main].all()
    )
    main_counts = np.sort(page_counts[is_main.repeat(sizes)])
    repeated = page_counts >= DUPLICATE_PAGE_MARGIN * (
        1 if is_original else main_counts[len(main_counts) // 4]
    )
    site_wide = repeated & (
        page_counts
        >= max(SITE_WIDE_SHARE * host_pages, SITE_WIDE_MIN_ARTICLES * page.is_article)
    )
    if page.is_article:
        return ~site_wide
    # A republished article with an added paragraph keeps its headings and quotes, which share its body's page count.
    body_counts = np.sort(page_counts[is_main.repeat(sizes) & ~site_wide])
    inserted = repeated & (page_counts != body_counts[len(body_counts) // 4])
    return (
        in_article
        & ~flag_covered_blocks(site_wide)
        & (is_main | ~flag_covered_blocks(inserted))
    ).repeat(sizes) & ~site_wide


def _find_article_blocks(
    paths: list[str], weights: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return two block masks: the article's paragraphs, and all blocks that belong to the article.

    The second includes the paragraphs' siblings, their container, and everything from headline to last paragraph.
    """
    path_weights = Counter()
    for path, weight in zip(paths, weights):
        path_weights[path] += weight
    main_path, max_weight = path_weights.most_common(1)[0]
    start = paths.index(main_path)
    if headline_indices := [
        i
        for i in range(start)
        if _HEADLINE_PATTERN.search(paths[i]) and weights[i] >= 1
    ]:
        start = headline_indices[-1]
        main_path = next(
            path
            for path in paths[start + 1 :]
            if path_weights[path] >= COMPETING_BLOCK_SHARE * max_weight
        )
    container = _CONTAINER_PATTERN.match(main_path)[0]
    parent = _parent_path(main_path)
    is_main = np.array([path == main_path for path in paths])
    in_article = np.array(
        [path.startswith(container) or _parent_path(path) == parent for path in paths]
    )
    in_article[start : np.flatnonzero(is_main)[-1]] = True
    return is_main, in_article


def _parent_path(path: str) -> str:
    return path[: path.rfind("/", 0, -1) + 1]
