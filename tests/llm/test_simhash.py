import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from priceloom.llm.components import connected_components
from priceloom.llm.gray_index import GrayIndex, gray_rank
from priceloom.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    link_fingerprints,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    create_documents_df,
    get_physical_plan,
    generate_text,
    create_df,
    with_colliding_columns,
)


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(members) for node, members in components.items()}


def close(left, right):
    return ((left ^ right) % 2**64).bit_count() <= 4


def generate_clustered_fingerprints(centres, each, flips):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(centres)]
    noise_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(flips)))
        for _ in range(len(centres) * each)
    )
    return sorted(
        {
            centre ^ mask
            for centre, mask in zip(centres * each, noise_masks, strict=True)
        }
    )


def test_clusters_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(99, 20_000), *[generate_text(0, 300)] * 40]
    texts += [
        f"{generate_text(seed, 300)} {generate_text(suffix_length + 100, suffix_length)}"
        for seed in range(8)
        for suffix_length in range(12)
    ]
    random.Random(1).shuffle(texts)
    fingerprints = [compute_reference_fingerprint(text) for text in texts]
    ids = range(len(texts))
    expected = compute_reference_components(
        ids,
        [
            (a, b)
            for a, b in combinations(ids, 2)
            if close(fingerprints[a], fingerprints[b])
        ],
    )
    assert len(set(expected.values())) < len(set(fingerprints)) - 20

    rows = sorted(cluster_near_duplicates(create_documents_df(spark, texts)).collect())
    assert [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ] == [(doc_id, fingerprints[doc_id], expected[doc_id]) for doc_id in ids]


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 4, 2**40 + 5, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> 1)).tolist() == ranks.tolist()


@pytest.mark.parametrize("size", [1, 2, 3, 777])
def test_gray_index_returns_each_close_pair_within_a_group_once(size):
    fingerprints = generate_clustered_fingerprints(centres=30, each=40, flips=6)[:size]
    groups = np.arange(size) % 2
    pairs = GrayIndex(groups, np.array(fingerprints, np.uint64)).close_pairs(4)
    actual = sorted(
        tuple(sorted(pair))
        for left, right in pairs
        for pair in zip(left, right, strict=True)
    )
    assert actual == [
        (a, b)
        for a, b in combinations(range(size), 2)
        if a % 2 == b % 2 and close(fingerprints[a], fingerprints[b])
    ]


def test_splitting_oversized_nodes_preserves_connectivity(spark):
    fingerprints = [
        fingerprint - 2**63
        for fingerprint in generate_clustered_fingerprints(centres=2, each=400, flips=9)
    ]
    fingerprints_df = create_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, SimHashSettings(node_rows=60)).collect()
    expected = compute_reference_components(
        fingerprints, [pair for pair in combinations(fingerprints, 2) if close(*pair)]
    )
    assert compute_reference_components(fingerprints, edges) == expected


def test_connected_components_of_sorted_chain_star_and_pair(spark):
    edges = [
        *pairwise(range(40)),
        *((500, leaf) for leaf in range(400, 600)),
        (-1, -2),
        (-2, -1),
    ]
    labels = dict(
        connected_components(create_df(spark, edges, "node long, other long")).collect()
    )
    expected = compute_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    assert labels.keys() == expected.keys()
    assert (
        len(set(labels.values()))
        == len({(labels[node], expected[node]) for node in labels})
        == 3
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 2000)
    rows = [
        (5, text),
        (5, text),
        (6, text.upper()),
        (7, f"{text} more"),
        (8, generate_text(2, 50)),
        (None, text),
        (9, None),
    ]
    docs_df = with_colliding_columns(create_df(spark, rows, "doc_id long, text string"))
    deduped_df = drop_near_duplicates(docs_df)
    rows = deduped_df.collect()
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in rows), key=str) == [5, 8, 9, None]
    assert_colliding_columns_preserved(rows[0])


def test_rows_with_same_id_are_deduplicated_by_text(spark):
    first, second, third = (generate_text(seed, 300) for seed in (1, 2, 3))
    rows = [(5, first), (7, first), (7, second), (7, third), (7, third.upper())]
    deduped_rows = drop_near_duplicates(
        create_df(spark, rows, "doc_id long, text string")
    ).collect()
    expected = [(5, first), (7, second), (7, third)]
    assert sorted((doc_id, text.lower()) for doc_id, text in deduped_rows) == sorted(
        (doc_id, text.lower()) for doc_id, text in expected
    )


def test_deduplication_does_not_shuffle_retained_texts(spark):
    deduped_df = drop_near_duplicates(
        create_documents_df(spark, [generate_text(seed // 2, 50) for seed in range(6)])
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(deduped_df)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2, 4]


def test_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []
