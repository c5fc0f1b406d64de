import math

import numpy as np
import pytest

from priceloom.llm.search import BlockIndex, quantize, top_k
from tests.llm.corpus import get_physical_plan, create_df, with_colliding_columns

SCHEMA = "vec_id long, embedding array<long>"


def find_neighbours_brute_force(queries, corpus, k):
    neighbours = []
    for query_id, query in queries:
        scored = [
            (-sum(map(math.prod, zip(query, vector, strict=False))), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(neighbours)


@pytest.mark.parametrize(
    ("magnitude", "tile_values"), [(1, 1 << 22), (1000, 60), (10**6, 500), (10**9, 500)]
)
def test_matches_brute_force_with_ties_duplicates_and_unequal_lengths(
    spark, magnitude, tile_values
):
    vectors = (
        np.random.default_rng(1).integers(-magnitude, magnitude + 1, (400, 6)).tolist()
    )
    vectors += [vectors[0]] * 200 + [[], [magnitude], [0] * 6]
    corpus = [(7 * i - 700, vector) for i, vector in enumerate(vectors)]
    queries = corpus[::20] + corpus[-3:]
    input_dfs = (
        with_colliding_columns(create_df(spark, rows, SCHEMA))
        for rows in (queries, corpus)
    )
    result_df = top_k(*input_dfs, 10, block_rows=4, tile_values=tile_values)
    assert sorted(map(tuple, result_df.collect())) == find_neighbours_brute_force(
        dict(queries).items(), corpus, 10
    )
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Broadcast" not in get_physical_plan(result_df)


def test_prunes_blocks_that_cannot_reach_top_k():
    """Adjacent ids share a topic, simulating a corpus ordered by source."""
    rng = np.random.default_rng(2)
    vectors = np.repeat(np.eye(50) * 100, 80, axis=0) + rng.integers(0, 3, (4000, 50))
    index = BlockIndex(np.arange(4000), vectors, block_rows=16)
    ids, _ = index.search(vectors[1000], 10)
    assert (
        ids.tolist()
        == np.argsort(-(vectors @ vectors[1000]), kind="stable")[:10].tolist()
    )
    assert index.blocks_scored <= 7


def test_handles_few_candidates_duplicate_ids_nulls_and_score_overflow(spark):
    vectors_df = create_df(
        spark,
        [
            (1, [2**62]),
            (2, [5]),
            (2, [-9]),
            (3, [None, 4]),
            (4, None),
            (None, [1]),
            (5, [8]),
        ],
        SCHEMA,
    )
    result_df = top_k(vectors_df.filter("vec_id = 1"), vectors_df)
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 5, 2**63 - 1),
        (1, 2, 3, 0),
        (1, 3, 2, -(2**63)),
    ]


def test_skewed_id_is_deduplicated_before_reaching_a_tile(spark):
    corpus = list(
        enumerate(np.random.default_rng(3).integers(-9, 10, (200, 4)).tolist())
    )
    vectors_df = create_df(spark, corpus + corpus[:1] * 5000, SCHEMA)
    result_df = top_k(vectors_df.filter("vec_id = 0"), vectors_df)
    assert sorted(map(tuple, result_df.collect())) == find_neighbours_brute_force(
        corpus[:1], corpus, 10
    )
    assert "partial_min" in get_physical_plan(result_df)


def test_no_queries_or_candidates_returns_no_rows(spark):
    single_row_df = create_df(spark, [(1, [1])], SCHEMA)
    empty_df = create_df(spark, [], SCHEMA)
    assert (
        top_k(single_row_df, empty_df).collect()
        == top_k(empty_df, single_row_df).collect()
        == top_k(single_row_df, single_row_df).collect()
        == []
    )


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], None, [None], [math.nan], [1.0, -math.inf], []]
    quantized_df = quantize(
        create_df(
            spark, list(enumerate(vectors)), "vec_id long, embedding array<float>"
        )
    )
    assert sorted(map(tuple, quantized_df.collect())) == [(0, [512, -1]), (5, [])]
