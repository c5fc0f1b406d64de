"""License detection using a positional inverted index of rare words.

The first pass computes the document frequency of each template word. Each template is then indexed by just enough of
its rarest words that any match must contain at least one. The second pass looks up those words in each text, aligns
candidate templates by relative position and verifies their required phrases. Neither pass shuffles text.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from priceloom.llm.batches import (
    to_utf8_bytes,
    limit_arrow_batch_size,
    with_arrow_column,
)
from priceloom.llm.license_templates import TEMPLATES, LicenseTemplate

_SCAN_SCHEMA = "n_words long, matches array<struct<start: long, label: string, base: boolean, score: double>>"
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

# Allowed offsets from a word's expected position, nearest first. Notices often have names and versions inserted.
_SHIFTS = (0, 1, -1, 2, -2, 3, -3)


def tokenize_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII punctuation, whitespace and control characters."""
    return text.translate(_NORMALIZATION_TABLE).split()


class LicenseIndex:
    """Inverted index of templates by their rarest words. Matches need at least `min_coverage` of a template's IDF."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        idf: Mapping[bytes, float],
        min_coverage: float = 0.8,
    ):
        if not 0 < min_coverage <= 1:
            raise ValueError("min_coverage must be above 0 and at most 1")
        self._min_coverage = min_coverage
        self._postings: dict[bytes, list[tuple[_CompiledTemplate, int]]] = defaultdict(
            list
        )
        for pattern in (_CompiledTemplate(template, idf) for template in templates):
            for offset in pattern.anchors(min_coverage):
                self._postings[pattern.words[offset]].append((pattern, offset))
        self.rare_words = frozenset(self._postings)

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, str, bool, float]]]:
        """Return the word count and a sorted list of (start, label, base, score) matches."""
        words = tokenize_words(text)
        if self.rare_words.isdisjoint(words):
            return len(words), []
        candidates = {
            (pattern, position - offset)
            for position, word in enumerate(words)
            for pattern, offset in self._postings.get(word, ())
        }
        scores: dict[tuple[int, str, bool], float] = {}
        for pattern, origin in candidates:
            start = pattern.find_key_phrases(words, origin)
            if (
                start is not None
                and (coverage := pattern.coverage(words, origin)) >= self._min_coverage
            ):
                match = start, pattern.template.label, pattern.template.base
                scores[match] = max(
                    scores.get(match, 0), coverage * pattern.template.relevance
                )
        return len(words), [(*match, score) for match, score in sorted(scores.items())]


def index_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    *,
    text_col: str = "text",
) -> LicenseIndex:
    """Build a template index using IDF weights computed from `docs`. Weights are uniform if `docs` is empty."""
    vocabulary = frozenset(
        word
        for template in templates
        for word in tokenize_words(template.wording.encode())
    )
    total_docs_key = b""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter({total_docs_key: 0})
        for batch in batches:
            counts[total_docs_key] += batch.num_rows
            for text in batch["text"].to_pylist():
                counts.update(vocabulary.intersection(tokenize_words(text)))
        yield pa.record_batch(
            {"word": list(counts), "documents": list(counts.values())}
        )

    texts = limit_arrow_batch_size(docs.select(to_utf8_bytes(text_col).alias("text")))
    totals = (
        texts.mapInArrow(count_doc_freqs, "word binary, documents long")
        .groupBy("word")
        .sum("documents")
        .collect()
    )
    doc_freqs = Counter({bytes(word): doc_count for word, doc_count in totals})
    idf = {
        word: 1 + math.log((doc_freqs[total_docs_key] + 1) / (doc_freqs[word] + 1))
        for word in vocabulary
    }
    return LicenseIndex(templates, idf, min_coverage)


def with_licenses(
    docs: DataFrame,
    index: LicenseIndex,
    *,
    text_col: str = "text",
    output_col: str = "licenses",
) -> DataFrame:
    """Add or replace `output_col` with the full text's n_words and license matches (start, label, base, score).

    `start` is the zero-based word offset of the first required phrase. `score` is the template's relevance multiplied
    by its IDF-weighted coverage. Null texts are treated as empty. Preserves all rows and other columns.
    """
    result_type = to_arrow_type(StructType.fromDDL(_SCAN_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([index.scan(text) for text in texts.to_pylist()], result_type)

    return with_arrow_column(
        docs, output_col, _SCAN_SCHEMA, scan_batch, to_utf8_bytes(text_col)
    )


class _CompiledTemplate:
    """A tokenized template with IDF weights and the offsets of its required phrases."""

    def __init__(self, template: LicenseTemplate, idf: Mapping[bytes, float]):
        self.template = template
        self.words: list[bytes] = []
        self._key_phrases: list[range] = []
        for i, segment in enumerate(template.wording.replace("}", "{").split("{")):
            start = len(self.words)
            self.words += tokenize_words(segment.encode())
            if i % 2:
                self._key_phrases.append(range(start, len(self.words)))
        self._key_phrases = self._key_phrases or [range(len(self.words))]
        self._weights = [idf[word] for word in self.words]

    def anchors(self, min_coverage: float) -> Iterator[int]:
        """Yield word offsets, rarest first, until one is required or the remaining words can't reach `min_coverage`."""
        miss_budget = (1 - min_coverage) * sum(self._weights)
        for offset in sorted(
            range(len(self.words)), key=lambda offset: -self._weights[offset]
        ):
            yield offset
            miss_budget -= self._weights[offset]
            if miss_budget < 0 or any(offset in phrase for phrase in self._key_phrases):
                return

    def find_key_phrases(self, words: list[bytes], origin: int) -> int | None:
        """Return the start of the first required phrase, or None if any required phrase is missing.

        Each phrase must appear near its expected position when the template is aligned at `origin`.
        """
        starts = []
        for phrase in self._key_phrases:
            expected = self.words[phrase.start : phrase.stop]
            positions = (origin + phrase.start + shift for shift in _SHIFTS)
            starts.append(
                next(
                    (
                        i
                        for i in positions
                        if i >= 0 and words[i : i + len(expected)] == expected
                    ),
                    None,
                )
            )
        return None if None in starts else starts[0]

    def coverage(self, words: list[bytes], origin: int) -> float:
        """Return the IDF-weighted fraction of template words found near their expected offsets from `origin`."""
        max_shift = max(_SHIFTS)
        matched_weights = (
            weight
            for position, (word, weight) in enumerate(
                zip(self.words, self._weights, strict=True), origin
            )
            if word
            in words[max(position - max_shift, 0) : max(position + max_shift + 1, 0)]
        )
        return sum(matched_weights) / sum(self._weights)
