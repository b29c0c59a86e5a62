"""Main text extraction from web pages using a minimum cut over a graph of text blocks.

A linear classifier predicts each block's log odds of being content, which set the capacity of its
source or sink edge. Smoothness edges connect adjacent blocks and DOM siblings, and penalise giving
them different labels. This keeps short lines inside an article and drops long ones surrounded by
navigation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, struct

from wiretally.llm.html_blocks import Element, Page
from wiretally.llm.mincut import solve_min_cut
from wiretally.llm.page_features import Features, extract_block_features
from wiretally.llm.tasks import map_column, named
from wiretally.llm.words import decode_texts

# Scale factor for converting log odds to integer capacities.
_PRECISION = 100
_MAX_TREE_DISTANCE = 8

# Features are quantised to this many steps for training. Two are fractions and eight are flags,
# so any number of labelled blocks aggregates to at most 21 * 21 * 2**9 rows.
_QUANTISATION_STEPS = 20
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class ExtractionCosts:
    """Classifier `weights` and penalties for labelling two blocks differently, all in log odds.

    `adjacent` applies to consecutive blocks and `sibling` to DOM siblings, even non-consecutive
    ones. Consecutive non-siblings also incur `sibling`, halved for each extra step of DOM distance.
    """

    weights: Features = Features(
        constant=-3.5,
        length=2.0,
        link_share=-5.0,
        ends_sentence=0.5,
        in_prose_tag=0.5,
        in_furniture=-15.0,
        in_article=5.5,
        outside_declared_article=-2.0,
        is_headline=7.0,
        has_stock_phrase=-1.5,
        is_stock_label=-8.0,
    )
    adjacent: float = 0.3
    sibling: float = 1.0


def extract_main_text(
    pages: DataFrame,
    costs: ExtractionCosts = ExtractionCosts(),
    *,
    html_column: str = "html",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns (all by default) plus each page's extracted article `text`.

    Removes menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. A single `<br>` counts as whitespace and two end a block.
    `n_blocks` counts all blocks and `n_kept_blocks` counts article blocks. No shuffle is required.

    Null HTML and pages without an article produce an empty string. Pages are parsed in full, even
    if long, deeply nested or malformed. Ties in cost go to the smaller article. Duplicate rows are
    preserved, other columns may contain nulls, and existing columns with an output column's name
    are overwritten. Empty input returns an empty DataFrame.
    """

    def extract_batch(batch: pa.Array) -> tuple[list[str], list[int], list[int]]:
        parsed_pages = _parse_pages(batch)
        articles = [extract_main_blocks(page, costs) for page in parsed_pages]
        texts = ["\n".join(article) for article in articles]
        return (
            texts,
            [len(page.blocks) for page in parsed_pages],
            list(map(len, articles)),
        )

    result_schema = "text string, n_blocks int, n_kept_blocks int"
    return map_column(pages, html_column, extract_batch, result_schema, keep)


def fit_costs(
    pages: DataFrame,
    base: ExtractionCosts = ExtractionCosts(),
    *,
    pull: float = 0.1,
    html_column: str = "html",
    article_column: str = "article",
) -> ExtractionCosts:
    """Return `base` with its classifier weights fitted to all pages with a labelled `article`.

    A block is labelled as content if it equals a line of the article after whitespace
    normalisation. Weights are fitted by logistic regression with an L2 penalty of strength `pull`
    centred on the base weights, so features absent from the training data keep their base weight.

    Rows with null HTML or a null article are ignored, while an empty article marks a page with no
    content. Duplicate rows all count, other columns are ignored, and empty input returns `base`.
    """
    if pull <= 0:
        raise ValueError("pull must be positive")

    def label_batch(batch: pa.Array) -> list[list]:
        html, articles = batch.flatten()
        return [list(map(_label_blocks, _parse_pages(html), decode_texts(articles)))]

    html = named(html_column).alias("html")
    article = named(article_column).alias("article")
    labelled = pages.select(struct(html, article).alias("page")).filter(
        "page.article IS NOT NULL"
    )
    result_schema = "blocks array<struct<steps: array<tinyint>, is_content: boolean>>"
    blocks = map_column(labelled, "page", label_batch, result_schema, keep=[]).select(
        inline("blocks")
    )
    grouped_rows = sorted(blocks.groupBy("steps", "is_content").count().collect())
    if not grouped_rows:
        return base
    quantised, is_content, counts = (
        np.array(values, float) for values in zip(*grouped_rows)
    )
    weights = _fit_logistic_regression(
        quantised / _QUANTISATION_STEPS,
        is_content,
        counts,
        np.array(base.weights),
        pull,
    )
    return replace(base, weights=Features(*weights.tolist()))


def extract_main_blocks(
    page: Page, costs: ExtractionCosts = ExtractionCosts()
) -> list[str]:
    """Return the text of each block that the minimum cut labels as content."""
    log_odds = (
        sum(map(mul, features, costs.weights))
        for features in extract_block_features(page)
    )
    gains = [round(_PRECISION * value) for value in log_odds]
    edges = (
        (u, v, round(_PRECISION * cost))
        for u, v, cost in _build_smoothness_edges(page, costs)
    )
    content_mask = solve_min_cut(gains, edges)
    return [
        block.text for block, is_content in zip(page.blocks, content_mask) if is_content
    ]


def _parse_pages(html: pa.Array) -> list[Page]:
    return [
        Page(text.removeprefix("\N{BYTE ORDER MARK}")) for text in decode_texts(html)
    ]


def _label_blocks(page: Page, article: str) -> list[tuple[list[int], bool]]:
    article_lines = {" ".join(line.split()) for line in article.split("\n")}
    return [
        (
            [round(_QUANTISATION_STEPS * value) for value in features],
            block.text in article_lines,
        )
        for block, features in zip(page.blocks, extract_block_features(page))
    ]


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    l2_reg: float,
) -> np.ndarray:
    """Minimise the L2-regularised log loss by Newton's method with a step-halving line search."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + l2_reg * np.sum((weights - prior) ** 2) / 2

    weights = prior
    for _ in range(_MAX_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (counts * (probs - labels)) + l2_reg * (weights - prior)
        hessian = (features.T * counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + l2_reg * np.eye(len(prior)), gradient)
        if np.abs(step).max() < 0.1 / _PRECISION:
            break
        weights = min(
            (weights - step / 2**halvings for halvings in range(50)), key=loss
        )
    return weights


def _build_smoothness_edges(
    page: Page, costs: ExtractionCosts
) -> Iterator[tuple[int, int, float]]:
    containers = [block.element.box for block in page.blocks]
    last_child_index: dict[Element | None, int] = {}
    for index, container in enumerate(containers):
        if index:
            extra_distance = max(
                _tree_distance(containers[index - 1], container) - 2, 0
            )
            yield index - 1, index, costs.adjacent + costs.sibling / 2**extra_distance
        if last_child_index.get(container.parent, index) < index - 1:
            yield last_child_index[container.parent], index, costs.sibling
        last_child_index[container.parent] = index


def _tree_distance(left: Element, right: Element) -> int:
    """Return the path length between two elements, capped at `_MAX_TREE_DISTANCE`."""
    for distance in range(_MAX_TREE_DISTANCE):
        if left is right:
            return distance
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
    return _MAX_TREE_DISTANCE
