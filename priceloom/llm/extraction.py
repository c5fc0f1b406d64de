"""Main text extraction from web pages using maximum subsequence segmentation (Pasternack and Roth, 2009).

Words have a positive score: the probability of being content. Tags have a negative score: the scaled log probability of
appearing within the content. Both are learned from labelled pages, which mark their content with ``<article>`` or
``<main>``. The fitted weights apply to both labelled and unlabelled pages.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from priceloom.llm.batches import (
    limit_arrow_batch_size,
    to_valid_utf8,
    with_arrow_column,
)
from priceloom.llm.markup import (
    BLOCK_ELEMENTS,
    ELSEWHERE,
    FURNITURE,
    FURNITURE_TAG,
    INLINE_ELEMENTS,
    LINK_WORDS,
    MAIN,
    UNKNOWN_TAG,
    WORDS,
    Token,
    tokenize,
)

# Zone assigned to all non-boilerplate tokens on an unlabelled page.
_UNMARKED = "unmarked"

# Strength of the prior, as a token pseudocount. The prior treats prose and its markup as mostly content.
_PRIOR_TOKENS = 20
_PROSE_ELEMENTS = INLINE_ELEMENTS | frozenset(
    "blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre td th tr ul".split()
)


@dataclass(frozen=True)
class ExtractionModel:
    """Main text extractor with per-word and per-tag weights keyed by (kind, zone)."""

    weights: Mapping[tuple[str, str], float]

    def main_text(self, page: str) -> str:
        tokens = tokenize(page)
        zone_map = (
            {}
            if _find_marked_content(tokens)
            else {MAIN: _UNMARKED, ELSEWHERE: _UNMARKED}
        )
        start, end = find_max_subarray(
            self.weights[kind, zone_map.get(zone, zone)] * size
            for kind, zone, size, _ in tokens
        )
        # The span may start or end at inline markup, so expand it to the block boundaries.
        while 0 < start < end and tokens[start - 1].text is not None:
            start -= 1
        while start < end < len(tokens) and tokens[end].text is not None:
            end += 1
        texts = (token.text for token in tokens[start:end] if token.zone != FURNITURE)
        blocks = (
            "".join(group).split()
            for is_break, group in groupby(texts, lambda text: text is None)
            if not is_break
        )
        return "\n\n".join(" ".join(words) for words in blocks if words)


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return (start, end) of the first maximum subarray (Kadane's algorithm), or (0, 0) if no score is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_span, best_sum = (start, end), running_sum
    return best_span


def fit_extraction(
    pages: DataFrame, *, html_col: str = "html", tag_weight: float = 2.0
) -> ExtractionModel:
    """Fit token weights on all labelled pages, falling back to the prior if there are none.

    A higher `tag_weight` increases the tag penalty, so extraction stops sooner at likely non-content markup.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, str, bool]] = Counter()
        for page in (page for batch in batches for page in batch["html"].to_pylist()):
            tokens = tokenize(page)
            if content_range := _find_marked_content(tokens):
                for position, (kind, zone, size, _) in enumerate(tokens):
                    counts[
                        kind, zone, zone == MAIN and position in content_range
                    ] += size
        if counts:
            columns = [*map(list, zip(*counts, strict=True)), list(counts.values())]
            yield pa.record_batch(columns, ["kind", "zone", "content", "tokens"])

    html_df = limit_arrow_batch_size(
        pages.select(to_valid_utf8(html_col).alias("html"))
    )
    partial_counts = html_df.mapInArrow(
        count_tokens, "kind string, zone string, content boolean, tokens long"
    )
    totals = partial_counts.groupBy("kind", "zone", "content").sum("tokens").collect()
    return fit_token_weights(
        Counter({tuple(row[:3]): row[3] for row in totals}), tag_weight
    )


def fit_token_weights(
    counts: Counter[tuple[str, str, bool]], tag_weight: float = 2.0
) -> ExtractionModel:
    """Build a model from token counts keyed by (kind, zone, is_content)."""
    priors = {WORDS: 0.9, LINK_WORDS: 0.3, FURNITURE_TAG: 0.4, UNKNOWN_TAG: 0.6}
    for name in BLOCK_ELEMENTS | INLINE_ELEMENTS:
        priors[f"<{name}>"] = priors[f"</{name}>"] = (
            0.9 if name in _PROSE_ELEMENTS else 0.3
        )

    weights = {}
    for kind, kind_prior in priors.items():
        for zone, prior in {
            MAIN: 0.99,
            FURNITURE: 1e-5,
            ELSEWHERE: 1e-5,
            _UNMARKED: kind_prior,
        }.items():
            sources = (MAIN, ELSEWHERE) if zone == _UNMARKED else (zone,)
            n_content, n_other = (
                sum(counts[kind, source, is_content] for source in sources)
                for is_content in (True, False)
            )
            probability = (n_content + _PRIOR_TOKENS * prior) / (
                n_content + n_other + _PRIOR_TOKENS
            )
            weights[kind, zone] = (
                probability
                if kind in (WORDS, LINK_WORDS)
                else tag_weight * math.log(probability)
            )
    return ExtractionModel(weights)


def with_main_text(
    pages: DataFrame,
    model: ExtractionModel,
    *,
    html_col: str = "html",
    output_col: str = "text",
) -> DataFrame:
    """Add or replace `output_col` with the text of each page's highest-scoring span, excluding boilerplate.

    Blocks are separated by blank lines, entities are decoded and whitespace within a block is collapsed. Ties go to the
    first span. Null pages and pages without content yield an empty string. Preserves all rows and other columns.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [model.main_text(page) for page in html_batch.to_pylist()], pa.string()
        )

    return with_arrow_column(
        pages, output_col, "string", extract_batch, to_valid_utf8(html_col)
    )


def _find_marked_content(tokens: list[Token]) -> range:
    """Return the token range from the first to the last word that the page marks as content."""
    positions = [
        position
        for position, token in enumerate(tokens)
        if token.zone == MAIN and token.size and token.kind in (WORDS, LINK_WORDS)
    ]
    return range(positions[0], positions[-1] + 1) if positions else range(0)
