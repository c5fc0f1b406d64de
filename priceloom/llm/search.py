"""Exact top-k inner-product search by block-max pruning (Mallia, Suel and Tonellotto, SIGIR 2024).

Spark partitions the corpus into shards and the queries into groups, both of bounded size, and pairs every group with
every shard. Each task indexes its shard as blocks of consecutive ids. For each query, it scans blocks in descending
order of upper bound and stops once a bound falls below the kth score. The per-shard results are then merged per query.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceloom.session import get_core_count

_LONG = np.iinfo(np.int64)


def quantize(
    df: DataFrame, scale: float = 1024, *, vector_col: str = "embedding"
) -> DataFrame:
    """Quantize each vector component x to the integer floor(scale * x).

    Rows whose vector is null, or contains a null, NaN or infinite component, are dropped.
    """
    is_invalid = F.exists(
        vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)
    )
    quantized = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    return df.filter(~is_invalid).withColumn(vector_col, quantized)


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
    block_rows: int = 16,
    tile_values: int = 1 << 22,
) -> DataFrame:
    """Return each query's top `k` corpus rows by integer inner product: query_id, rank (1-based), `id_col`, score.

    Ties go to the smaller id. Rows with a null id or vector are dropped, and missing or null components count as zero.
    For duplicate ids, the smallest vector in Spark's sort order is used. Scores are clamped to the int64 range. Other
    columns are ignored, and the result is empty if either input is. Each task holds about `tile_values` components
    per input.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be positive")
    queries, corpus = (
        _select_vectors(df, id_col, vector_col) for df in (queries, corpus)
    )
    n_groups = _count_partitions(queries, tile_values)
    n_shards = max(
        _count_partitions(corpus, tile_values),
        math.ceil(get_core_count(corpus.sparkSession) / n_groups),
    )

    group = F.pmod(F.xxhash64("id"), F.lit(n_groups)).cast("int")
    shard = F.pmod(F.xxhash64(F.expr(f"id div {block_rows}")), F.lit(n_shards)).cast(
        "int"
    )
    all_groups, all_shards = (
        F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        for count in (n_groups, n_shards)
    )
    tiled_queries = _deduplicate_by_id(queries).select(
        group.alias("group"), all_shards.alias("shard"), "id", "vector"
    )
    tiled_corpus = _deduplicate_by_id(corpus).select(
        all_groups.alias("group"), shard.alias("shard"), "id", "vector"
    )

    def search(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, corpus_table, k, block_rows, skip_own_id)

    tiles = tiled_queries.groupBy("group", "shard").cogroup(
        tiled_corpus.groupBy("group", "shard")
    )
    candidates = tiles.applyInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_col), "score"
    ).filter(F.col("rank") <= k)


class BlockIndex:
    """Block-max index over vectors sorted by id. Each block has a forward index and per-dimension minima and maxima."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        slots = np.arange(math.ceil(len(ids) / block_rows) * block_rows).reshape(
            -1, block_rows
        )
        row_indices = np.minimum(slots, len(ids) - 1)
        self._filled = slots < len(ids)
        self._ids = ids[row_indices]
        self._forward = vectors[row_indices]
        self._maxima, self._minima = self._forward.max(axis=1), self._forward.min(
            axis=1
        )
        self.blocks_scored = 0

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k ids and scores. Blocks are scored in batches of doubling size to limit Python overhead."""
        upper_bounds = self._maxima @ np.maximum(query, 0) + self._minima @ np.minimum(
            query, 0
        )
        pending = np.argsort(-upper_bounds)
        ids = np.empty(0, np.int64)
        scores = np.empty(0, query.dtype)
        kth_score, batch_size = -math.inf, 1
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_ids = self._ids[blocks]
            batch_scores = np.tensordot(self._forward[blocks], query, 1)
            is_candidate = (
                self._filled[blocks]
                & (batch_scores >= kth_score)
                & (batch_ids != excluded_id)
            )
            ids = np.append(ids, batch_ids[is_candidate])
            scores = np.append(scores, batch_scores[is_candidate])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(ids) == k:
                # Keep blocks whose upper bound equals the kth score: they may contain a tie with a smaller id.
                kth_score = scores[-1]
                pending = pending[upper_bounds[pending] >= kth_score]
            self.blocks_scored += len(blocks)
            batch_size *= 2
        return ids, scores


def _select_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<long>")
    return df.select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector")
    ).dropna()


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep the smallest vector per id so duplicates can't skew a tile. Most are merged map-side, before the shuffle."""
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _count_partitions(vectors: DataFrame, tile_values: int) -> int:
    total_values = vectors.agg(F.sum(F.size("vector") + 1)).first()[0]
    return math.ceil((total_values or 1) / tile_values)


def _search_tile(
    query_table: pa.Table,
    corpus_table: pa.Table,
    k: int,
    block_rows: int,
    skip_own_id: bool,
) -> pa.Table:
    results = {"query_id": [], "id": [], "score": []}
    if query_table.num_rows and corpus_table.num_rows:
        dim = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (query_table, corpus_table)
            ),
        )
        (query_ids, queries), (ids, vectors) = _to_padded_matrix(
            query_table, dim
        ), _to_padded_matrix(corpus_table, dim)
        dtype = _choose_exact_dtype(queries, vectors)
        index = BlockIndex(ids, vectors.astype(dtype), block_rows)
        for query_id, query in zip(
            query_ids.tolist(), queries.astype(dtype), strict=True
        ):
            top_ids, scores = index.search(query, k, query_id if skip_own_id else None)
            results["query_id"] += [query_id] * len(top_ids)
            results["id"] += top_ids.tolist()
            results["score"] += [
                min(max(int(score), _LONG.min), _LONG.max) for score in scores
            ]
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in results.items()}
    )


def _to_padded_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and a matrix of their vectors, zero-padded to `dim` columns."""
    ids = table["id"].to_numpy()
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(ids), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = (
        pc.list_flatten(table["vector"]).fill_null(0).to_numpy()
    )
    order = np.argsort(ids)
    return ids[order], matrix[order]


def _choose_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents every partial sum of the integer inner products exactly."""
    sum_bound = np.abs(queries.astype(float)).sum(axis=1).max() * max(
        float(vectors.max()), -float(vectors.min())
    )
    return (
        np.float32 if sum_bound < 2**24 else np.float64 if sum_bound < 2**52 else object
    )
