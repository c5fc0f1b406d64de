"""Connected components by repeated local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.runtime.inline import create_empty_df
from priceloom.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected node with its component's unique `label`, given edges (node, other) between long ids.

    Each iteration relabels every node with the lowest-ranked node in its neighbourhood and drops the resulting
    self-loops. Iterations are materialized to shared storage, and their count is logarithmic in the longest path.
    """
    edges = materialize(edges.filter(F.col("node") != F.col("other")))
    label_mappings: list[DataFrame] = []
    while not edges.isEmpty():
        # Rank by id first to collapse stars immediately, then by hash to also shorten paths whose ids are sorted.
        mapping = materialize(
            _label_by_min_neighbour(edges, F.xxhash64 if label_mappings else F.col)
        )
        label_mappings.append(mapping)
        edges = edges.join(mapping, "node").select(
            F.col("other").alias("node"), F.col("label").alias("other")
        )
        edges = edges.join(mapping, "node").filter(F.col("label") != F.col("other"))
        endpoints = F.greatest("label", "other").alias("node"), F.least(
            "label", "other"
        ).alias("other")
        edges = materialize(edges.select(*endpoints).distinct())

    labels = (
        label_mappings.pop()
        if label_mappings
        else create_empty_df(edges.sparkSession, "node long, label long")
    )
    for previous_mapping in reversed(label_mappings):
        final_labels = labels.toDF("label", "final")
        labels = previous_mapping.join(final_labels, "label", "left").select(
            "node", F.coalesce("final", "label").alias("label")
        )
    return labels


def _label_by_min_neighbour(
    edges: DataFrame, rank_fn: Callable[[str], Column]
) -> DataFrame:
    symmetric_edges = edges.union(edges.select("other", "node"))
    min_neighbours = symmetric_edges.groupBy("node").agg(
        F.min_by("other", rank_fn("other")).alias("other")
    )
    label = F.when(rank_fn("other") < rank_fn("node"), F.col("other")).otherwise(
        F.col("node")
    )
    return min_neighbours.select("node", label.alias("label"))
