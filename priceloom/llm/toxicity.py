"""A linear toxicity classifier over character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Training takes two passes over a bounded sample: one counts n-grams per class, the other feeds the selected n-grams,
scaled by their ratios, to Spark's logistic regression. Scoring is a single pass over full texts, with no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from priceloom.llm.batches import (
    to_utf8_bytes,
    limit_arrow_batch_size,
    unique_column_name,
    with_arrow_column,
)
from priceloom.operators.joins import broadcast_if_small
from priceloom.runtime.scratch import materialize

THRESHOLD = 0.5

_BUCKET_BITS = 22
_BLOCK_BUCKETS = 1 << 15
_EXAMPLES_PER_TASK = 2500
_MULTIPLIER = np.uint32(0x9E3779B1)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters.

    `max_examples` caps the sample, which is selected by a hash of the id. An n-gram becomes a feature if it is more
    frequent in toxic texts and its log-likelihood ratio against independence from the label exceeds `min_evidence`;
    the top `max_features` are kept. No features are selected for the clean class, so harmless words can't offset an
    insult. Each text adds at most `max_sightings` to an n-gram's count, so a repeated line can't dominate it.

    `penalty` is the L2 regularization strength relative to the summed loss, in which toxic examples are weighted by
    `toxic_weight`.
    """

    gram_lengths: tuple[int, ...] = (4, 5, 6, 7)
    max_examples: int = 30_000
    max_features: int = 16_384
    min_evidence: float = 10.0
    max_sightings: int = 16
    penalty: float = 3.0
    toxic_weight: float = 2.0
    iterations: int = 40


@dataclass(frozen=True, eq=False)
class NgramFeatures:
    """The hash buckets of the selected n-grams and their log-count ratios."""

    gram_lengths: tuple[int, ...]
    buckets: np.ndarray
    ratios: np.ndarray

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted feature indices of a text and their values.

        Counts are log-scaled and normalized by the fourth root of the length: spurious matches increase with text
        length, but a single insult must still be detectable in a long text.
        """
        hits = self._numbers.take(hash_ngrams(text, self.gram_lengths))
        indices, counts = np.unique_counts(hits[hits >= 0])
        return (
            indices,
            self.ratios[indices]
            * (1 + np.log(counts))
            / (len(text) / 1000 + 0.2) ** 0.25,
        )

    @cached_property
    def _numbers(self) -> np.ndarray:
        bucket_to_index = np.full(
            1 << _BUCKET_BITS, -1, np.min_scalar_type(-len(self.buckets) - 1)
        )
        bucket_to_index[self.buckets] = np.arange(len(self.buckets))
        return bucket_to_index


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        margins = [
            self.weights[indices] @ values
            for indices, values in map(self.features.of, texts.to_pylist())
        ]
        return pa.array(np.exp(-np.logaddexp(0, -(np.array(margins) + self.intercept))))


def hash_ngrams(text: bytes, lengths: tuple[int, ...]) -> np.ndarray:
    """Hash every character n-gram after lowercasing the words and delimiting them with single spaces."""
    normalized = b" ".join([b"", *text.translate(_PUNCTUATION_TO_SPACE).split(), b""])
    code_points = np.frombuffer(
        normalized.decode(errors="replace").lower().encode("utf-32-le"), np.uint32
    )
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    ngram_hashes = []
    for length in range(1, max(lengths) + 1):
        hashes = (hashes[:-1] ^ code_points[length - 1 :]) * _MULTIPLIER
        hashes ^= hashes >> 15
        if length in lengths:
            ngram_hashes.append(hashes)
    return np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the documents whose id is labeled 0 or 1 in `labels`.

    Other label values, null ids and labels with no matching document are ignored. Texts are deduplicated and labeled
    toxic if any duplicate is. With only one class or no informative features, the model predicts the base rate, which
    is 0.1 for an empty training set.
    """
    examples, total, n_toxic = _sample_examples(
        docs, labels, settings.max_examples, id_col, text_col, label_col
    )
    features = NgramFeatures(settings.gram_lengths, np.empty(0, int), np.empty(0))
    if 0 < n_toxic < total:
        features = _select_features(examples, settings)
    if not len(features.buckets):
        return ToxicityModel(
            features, np.empty(0), math.log((n_toxic + 0.1) / (total - n_toxic + 0.9))
        )
    # Standardization would undo the ratio scaling, which reduces the effective penalty on informative n-grams.
    lr = LogisticRegression(
        regParam=settings.penalty / total,
        maxIter=settings.iterations,
        standardization=False,
    )
    weight = F.when(F.col("label") == 1, settings.toxic_weight).otherwise(1.0)
    lr_model = lr.setWeightCol("weight").fit(
        _vectorize_examples(examples, features).withColumn("weight", weight)
    )
    return ToxicityModel(features, lr_model.coefficients.toArray(), lr_model.intercept)


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    output_col: str = "toxicity",
) -> DataFrame:
    """Add or replace `output_col` with the probability that the full text is toxic. Null text is scored as empty."""
    return with_arrow_column(
        docs, output_col, "double", model.probabilities, to_utf8_bytes(text_col)
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows scoring below `threshold`, unchanged. Each row, duplicate or not, is scored on its text alone."""
    score = unique_column_name(docs, "toxicity")
    return (
        with_toxicity(docs, model, text_col=text_col, output_col=score)
        .where(F.col(score) < threshold)
        .drop(score)
    )


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    limit: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> tuple[DataFrame, int, int]:
    """Sample up to `limit` distinct labeled texts and return them with their total and toxic counts."""
    valid_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
    ).dropna()
    valid_labels = (
        valid_labels.where(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = broadcast_if_small(
        valid_labels.orderBy(F.xxhash64("id")).limit(limit), limit
    )
    texts = docs.select(
        F.col(id_col).alias("id"), to_utf8_bytes(text_col).alias("text")
    ).join(sampled_labels, "id")
    examples = materialize(texts.groupBy("text").agg(F.max("label").alias("label")))
    total, n_toxic = examples.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    return (
        limit_arrow_batch_size(
            examples.coalesce(max(1, math.ceil(total / _EXAMPLES_PER_TASK)))
        ),
        total,
        n_toxic,
    )


def _select_features(examples: DataFrame, settings: ToxicitySettings) -> NgramFeatures:
    """Count n-grams per class and hash bucket, then score them by block. Only the top features are collected."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
        for batch in batches:
            for text, label in zip(
                batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True
            ):
                buckets, occurrences = np.unique_counts(
                    hash_ngrams(text, settings.gram_lengths)
                )
                counts[label][buckets] += np.minimum(
                    occurrences, settings.max_sightings
                )
        totals = counts.sum(axis=1)
        for block_start in range(0, counts.shape[1], _BLOCK_BUCKETS):
            block = counts[:, block_start : block_start + _BLOCK_BUCKETS].tobytes()
            yield pa.record_batch(
                {"first": [block_start], "counts": [block], "totals": [totals]}
            )

    def score_buckets(blocks: pa.Table) -> pa.Table:
        return _select_toxic_buckets(blocks, settings.min_evidence)

    counts_df = examples.mapInArrow(
        count_ngrams, "first long, counts binary, totals array<long>"
    )
    scored_df = counts_df.groupBy("first").applyInArrow(
        score_buckets, "bucket long, evidence double, ratio double"
    )
    selected = (
        scored_df.orderBy(F.desc("evidence"), "bucket")
        .limit(settings.max_features)
        .toArrow()
    )
    return NgramFeatures(
        settings.gram_lengths,
        selected["bucket"].to_numpy(),
        selected["ratio"].to_numpy(),
    )


def _select_toxic_buckets(blocks: pa.Table, min_evidence: float) -> pa.Table:
    """Merge one block's per-task counts and return the buckets that predict toxicity, with their log-count ratios."""
    counts = sum(
        np.frombuffer(block.as_buffer(), np.int32) for block in blocks["counts"]
    ).reshape(2, -1)
    totals = np.sum(blocks["totals"].to_pylist(), axis=0)[:, None] + 1
    priors = totals / totals.sum()
    candidates = np.flatnonzero(counts[0] + counts[1] > 1)
    observed = counts[:, candidates]
    evidence = (
        observed * np.log(np.maximum(observed, 1) / (priors * observed.sum(axis=0)))
    ).sum(axis=0)
    # Additive smoothing: two pseudocounts, split by class size, shrink the log ratio of a rare n-gram towards zero.
    clean, toxic = (observed + 2 * priors) / totals
    columns = {
        "bucket": blocks["first"][0].as_py() + candidates,
        "evidence": evidence,
        "ratio": np.log(toxic / clean),
    }
    return pa.table(columns).filter((evidence > min_evidence) & (toxic > clean))


def _vectorize_examples(examples: DataFrame, features: NgramFeatures) -> DataFrame:
    vector_type = VectorUDT()
    feature_count = len(features.buckets)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = (
                SparseVector(feature_count, *features.of(text))
                for text in batch["text"].to_pylist()
            )
            serialized = pa.array(
                map(vector_type.serialize, vectors), to_arrow_type(vector_type)
            )
            yield pa.record_batch({"label": batch["label"], "features": serialized})

    return examples.mapInArrow(
        vectorize, StructType().add("label", "integer").add("features", vector_type)
    )
