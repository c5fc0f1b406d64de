"""Near-duplicate detection using SimHash (Charikar, 2002) and a Gray-order hierarchical index.

Only fingerprints are shuffled, and each distinct one only once, so exact duplicates add no cost. Spark builds the top
levels of the index, where each node is a masked bit pattern covering a bounded number of fingerprints. Tasks build the
lower levels (`gray_index`) and return a spanning forest of the edges they find rather than every matching pair.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from priceloom.llm.batches import (
    to_utf8_bytes,
    row_key,
    unique_column_name,
    with_arrow_column,
    anti_join_row_keys,
)
from priceloom.llm.components import connected_components
from priceloom.llm.gray_index import GrayIndex
from priceloom.operators.joins import KeyList, broadcast_if_small, lookup_join
from priceloom.runtime.inline import from_columns
from priceloom.runtime.scratch import materialize
from priceloom.session import get_core_count

_SEED = 42
_NODES_PER_CELL = 16


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for linking texts whose word-shingle fingerprints are within Hamming distance `max_distance`.

    `node_rows` only affects performance: it caps the number of fingerprints that a task compares with each other.
    """

    shingle_words: int = 4
    max_distance: int = 4
    node_rows: int = 4096


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of a text: the bits set in more than half of its shingles' XXH64 hashes.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A text shorter than `shingle_words` words is hashed
    as a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def cluster_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `id_col`, fingerprint and component_id (the smallest id in its connected component).

    Null texts are treated as empty, and empty texts are clustered like any other. Duplicate rows are preserved, and
    null ids are ignored when choosing component_id. Other columns are ignored, and empty input returns no rows.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, settings.shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    texts = docs.select(
        F.col(id_col).alias("id"), to_utf8_bytes(text_col).alias("text")
    )
    hashed_docs = materialize(
        with_arrow_column(texts, "fingerprint", "long", hash_texts, F.col("text")).drop(
            "text"
        )
    )
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )

    labels = connected_components(
        link_fingerprints(fingerprints.select("fingerprint"), settings)
    )
    labelled = materialize(
        fingerprints.join(
            labels.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    component_ids = labelled.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = lookup_join(labelled, component_ids, "label").select(
        "fingerprint", "component_id"
    )
    clusters = fingerprints.join(assignments, "fingerprint", "left")
    return lookup_join(hashed_docs, clusters, "fingerprint").select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.coalesce("component_id", "first_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows that share an id are each clustered by their own text, and a hash of the text breaks ties within a cluster.
    Rows with a null id are not compared and are always kept.
    """
    key = unique_column_name(docs, "row_key")
    keyed_docs = docs.filter(F.col(id_col).isNotNull()).withColumn(
        key, row_key(id_col, text_col)
    )
    clusters = cluster_near_duplicates(
        keyed_docs, settings, id_col=key, text_col=text_col
    )
    key_counts = clusters.groupBy(
        key, (F.col(key) == F.col("component_id")).alias("leads")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("leads") | (F.col("count") > 1))
    )
    deduplicated = anti_join_row_keys(keyed_docs, duplicate_keys, key)
    # Rows with the same id and text share a key, so exact copies of a canonical row are deduplicated separately.
    duplicate_canonical_keys = KeyList.counted(duplicate_keys.filter("leads"), key)
    if duplicate_canonical_keys.at_most:
        deduplicated = deduplicated.unionByName(
            duplicate_canonical_keys.matching(keyed_docs).dropDuplicates([key])
        )
    return docs.filter(F.col(id_col).isNull()).unionByName(deduplicated.drop(key))


def link_fingerprints(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return edges (node, other) giving distinct fingerprints the same components as all pairs within max_distance."""
    members, member_count = _build_top_level_nodes(fingerprints, settings)
    n_cells = max(
        math.ceil(member_count / (settings.node_rows * _NODES_PER_CELL)),
        4 * get_core_count(members.sparkSession),
    )

    def find_edges(cell: pa.Table) -> pa.Table:
        return _spanning_forest(cell, settings.max_distance)

    members = members.withColumn(
        "cell", F.pmod(F.xxhash64("mask", "pattern"), F.lit(n_cells))
    ).drop("pattern")
    return members.groupBy("cell").applyInArrow(find_edges, "node long, other long")


def _build_top_level_nodes(
    fingerprints: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, int]:
    """Return (mask, pattern, fingerprint) rows in which every close pair shares a node, and a row count upper bound.

    An oversized node splits its unmasked bits into `max_distance` + 1 bands. Two fingerprints within that distance
    match on at least one band, so they share a child node. Each split masks more bits, which guarantees termination.
    """
    spark = fingerprints.sparkSession
    n_bands = settings.max_distance + 1
    max_node_rows = max(settings.node_rows, 2**settings.max_distance)
    members = fingerprints.withColumn("mask", F.explode(F.lit(_split_mask(0, n_bands))))
    finalized = []
    total_rows = fingerprints.count() * n_bands
    while True:
        members = members.withColumn(
            "pattern", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized = materialize(
            members.groupBy("mask", "pattern")
            .count()
            .filter(F.col("count") > max_node_rows)
        )
        node_count, row_count, masks = oversized.agg(
            F.count("*"), F.sum("count"), F.collect_set("mask")
        ).first()
        if not node_count:
            return reduce(DataFrame.unionByName, finalized, members), total_rows
        oversized_keys = KeyList(oversized.select("mask", "pattern"), node_count)
        finalized.append(oversized_keys.others(members))

        splits = {
            "mask": np.repeat(masks, n_bands),
            "child": np.concatenate([_split_mask(mask, n_bands) for mask in masks]),
        }
        children = broadcast_if_small(
            from_columns(spark, splits, "mask long, child long"), len(masks) * n_bands
        )
        members_to_split = materialize(oversized_keys.matching(members).drop("pattern"))
        members = members_to_split.join(children, "mask").select(
            "fingerprint", F.col("child").alias("mask")
        )
        total_rows += row_count * n_bands


def _split_mask(mask: int, n_bands: int) -> np.ndarray:
    """Return a node's child masks, each combining the parent mask with one band of its unmasked bits."""
    bits = np.int64(1) << np.arange(64)
    return np.array(
        [
            mask | np.bitwise_or.reduce(band)
            for band in np.array_split(bits[bits & mask == 0], n_bands)
        ]
    )


def _spanning_forest(cell: pa.Table, max_distance: int) -> pa.Table:
    """Link each fingerprint to the smallest fingerprint in its connected component within the cell."""
    masks = cell["mask"].to_numpy()
    fingerprints = cell["fingerprint"].to_numpy()
    node_ids = (
        np.unique_inverse(masks)[1] * len(masks)
        + np.unique_inverse(fingerprints & masks)[1]
    )
    unique_fingerprints, inverse_indices = np.unique_inverse(fingerprints)
    roots = np.arange(len(unique_fingerprints))
    for left, right in GrayIndex(node_ids, fingerprints.view(np.uint64)).close_pairs(
        max_distance
    ):
        _union_sets(roots, inverse_indices[left], inverse_indices[right])
    has_parent = roots != np.arange(len(unique_fingerprints))
    return pa.table(
        {
            "node": unique_fingerprints[has_parent],
            "other": unique_fingerprints[roots[has_parent]],
        }
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so every element points to the smallest member of its set."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
