"""Language identification by unigram models over one fixed vocabulary, with segmentation summed out (Kudo, 2018).

Every language has its own probability for each piece. No piece spans two words, so a text's likelihood is the product
of its words', and each distinct word needs one run of the forward algorithm. Fitting reads the texts once, to count
their words; expectation maximisation then works on those counts alone.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from string import digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.llm.batches import (
    limit_arrow_batch_size,
    to_valid_utf8,
    with_arrow_column,
)
from priceloom.llm.lattice import Lattice, PieceFinder
from priceloom.llm.memo import MemoizedArrayFunction
from priceloom.runtime.scratch import materialize

UNDETERMINED = "und"

# The shares of a language's piece probabilities that come from all languages together and from a flat distribution.
_POOLED_SHARE, _FLAT_SHARE = 0.02, 0.001

# Words times languages: how many scores one lattice computes.
_LATTICE_SCORES = 1 << 14

_WORD_SEPARATOR_PATTERN = r"(^\p{M}|[^\p{L}\p{M}])\P{L}*"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """`log_probabilities` has a row for each piece and a column for each language, in the order of their names."""

    pieces: Sequence[bytes]
    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The row of every word, and the words: lower-cased runs of letters with their combining marks."""
    chunks = pc.ascii_split_whitespace(texts)
    distinct = pc.list_flatten(chunks).dictionary_encode()
    trimmed = pc.ascii_trim(pc.utf8_lower(distinct.dictionary), punctuation + digits)
    mixed = pc.invert(pc.utf8_is_alpha(trimmed))
    parted = pc.replace_substring_regex(
        trimmed.filter(mixed), _WORD_SEPARATOR_PATTERN, " "
    )
    runs = pc.ascii_split_whitespace(pc.replace_with_mask(trimmed, mixed, parted))
    words = runs.values.dictionary_encode()

    numbered = pa.ListArray.from_arrays(runs.offsets, words.indices).take(
        distinct.indices
    )
    rows = pc.list_parent_indices(chunks).take(pc.list_parent_indices(numbered))
    filled = pc.not_equal(words.dictionary, "").take(numbered.values)
    used = pa.DictionaryArray.from_arrays(
        numbered.values.filter(filled), words.dictionary
    )
    return rows.filter(filled).to_numpy(), used


def fit_languages(
    docs: DataFrame,
    pieces: Sequence[bytes],
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    iterations: int = 3,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model to all the words of all rows whose language is not null; repeated rows count each time.

    `pieces` must include every single byte. The model holds a number for each piece and language, so a table with more
    than `max_languages` is refused. A table without labelled rows gives a model that knows no language.
    """
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        to_valid_utf8(text_col).alias("text"),
    ).dropna()
    sizes = sorted(labelled.groupBy("lang").count().limit(max_languages + 1).collect())
    if len(sizes) > max_languages:
        raise ValueError(
            f"{lang_col} has more than {max_languages} values; raise max_languages if they are languages"
        )
    languages = [name for name, _ in sizes]
    documents = np.array([size for _, size in sizes], float)

    log_probabilities = np.full(
        (len(pieces), len(languages)), -np.log(len(pieces)), np.float32
    )
    if languages:
        word_counts = materialize(_count_words(labelled, languages))
        for _ in range(iterations):
            log_probabilities = _smoothed_log_probabilities(
                _expected_piece_counts(word_counts, pieces, log_probabilities)
            )
    return LanguageModel(
        pieces, languages, np.log(documents / documents.sum()), log_probabilities
    )


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    output_col: str = "language",
) -> DataFrame:
    """Add or replace `output_col`: the `name` of the likeliest language of the whole text, and its `probability`.

    Ties go to the first name. A text that is null or has no letter is ``und`` with probability 0, as is every text
    if the model knows no language. All rows and other columns stay.
    """
    identify = _LanguageDetector(model).identify
    return with_arrow_column(
        docs,
        output_col,
        "name string, probability double",
        identify,
        to_valid_utf8(text_col),
    )


class _LanguageDetector:
    """A model at work in one task, with the scores of the words that it has met."""

    def __init__(self, model: LanguageModel):
        self._model = model

    def identify(self, texts: pa.Array) -> pa.Array:
        names = pa.array([*self._model.languages, UNDETERMINED])
        best = np.full(len(texts), len(names) - 1)
        probability = np.zeros(len(texts))
        rows, words = split_words(texts)
        if len(rows) and self._model.languages:
            scores = (
                self._memo.results(words.dictionary)
                .flatten()
                .to_numpy()
                .reshape(len(words.dictionary), -1)
            )
            numbers = words.indices.to_numpy()
            worded = np.bincount(rows, minlength=len(texts)) > 0
            totals = np.stack(
                [
                    np.bincount(rows, column[numbers], len(texts))[worded]
                    for column in scores.T
                ],
                axis=1,
            )
            totals += self._model.log_priors
            best[worded] = totals.argmax(axis=1)
            probability[worded] = 1 / np.exp(
                totals - totals.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [names.take(best), pa.array(probability)], ["name", "probability"]
        )

    def _word_scores(self, words: pa.Array) -> pa.Array:
        """Each word's log-likelihood in every language."""
        language_count = len(self._model.languages)
        step = max(1, _LATTICE_SCORES // language_count)
        scores = np.empty((len(words), language_count), np.float32)
        for start in range(0, len(words), step):
            lattice = Lattice(self._finder, words[start : start + step])
            scores[start : start + step] = lattice.log_likelihoods(
                self._model.log_probabilities
            )
        return pa.FixedSizeListArray.from_arrays(
            pa.array(scores.ravel()), language_count
        )

    @cached_property
    def _memo(self) -> MemoizedArrayFunction:
        return MemoizedArrayFunction(self._word_scores)

    @cached_property
    def _finder(self) -> PieceFinder:
        return PieceFinder(self._model.pieces)


def _count_words(labelled: DataFrame, languages: Sequence[str]) -> DataFrame:
    """How often each word stands in each language, which is given by its number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, words = split_words(batch["text"])
            spoken = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()[rows]
            pairs, counts = np.unique_counts(
                words.indices.to_numpy().astype(np.int64) * len(languages) + spoken
            )
            word, language = np.divmod(pairs, len(languages))
            yield pa.record_batch(
                {
                    "language": language,
                    "word": words.dictionary.take(word),
                    "times": counts,
                }
            )

    counted = limit_arrow_batch_size(labelled).mapInArrow(
        count, "language long, word string, times long"
    )
    return counted.groupBy("language", "word").agg(F.sum("times").alias("times"))


def _expected_piece_counts(
    words: DataFrame, pieces: Sequence[bytes], log_probabilities: np.ndarray
) -> np.ndarray:
    """How often each language uses each piece, with every segmentation weighted by its present probability."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PieceFinder(pieces)
        uses = np.zeros(log_probabilities.shape)
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                own = batch.filter(pc.equal(batch["language"], language))
                lattice = Lattice(finder, own["word"])
                weights = (
                    lattice.edge_shares(log_probabilities[:, language])
                    * own["times"].to_numpy()[lattice.words]
                )
                uses[:, language] += np.bincount(lattice.pieces, weights, len(pieces))
        cells = np.flatnonzero(uses)
        yield pa.record_batch({"cell": cells, "uses": uses.flat[cells]})

    expected = words.mapInArrow(expect, "cell long, uses double")
    totals = expected.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(log_probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    own = counts / np.maximum(counts.sum(axis=0), 1)
    shared = _POOLED_SHARE * own.mean(axis=1, keepdims=True) + _FLAT_SHARE / len(counts)
    mixed = (1 - _POOLED_SHARE - _FLAT_SHARE) * own + shared
    return np.log(mixed / mixed.sum(axis=0)).astype(np.float32)
