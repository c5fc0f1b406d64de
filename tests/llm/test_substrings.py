import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from priceloom.llm.gaps import pack_runs, unpack_runs
from priceloom.llm.substrings import assign_shards, remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    create_documents_df,
    get_physical_plan,
    generate_text,
    create_df,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_removals_brute_force(texts, window):
    seen, removed_positions = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions[doc_id] = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions[doc_id].update(range(start, start + window))
            seen.add(ngram)
    return removed_positions


def generate_overlapping_texts():
    """Return texts keyed by random ids, with excerpts of one source both shorter and longer than the window."""
    rng = random.Random(5)
    source_words = generate_text(0, 300).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "same " * 5000,
        generate_text(1, 30_000, vocabulary=2),
        generate_text(2, 25),
        generate_text(2, 25).upper(),
    ]
    # Long words that differ only in the middle collide at the lower matching levels.
    texts += [
        " ".join(f"{'a' * 9}{i}{position:02}{'z' * 9}" for position in range(30))
        for i in range(2)
    ]
    for i in range(150):
        start = rng.randrange(260)
        excerpt = rng.choice([" ", "\n", " \t "]).join(
            source_words[start : start + rng.randrange(1, 45)]
        )
        texts.append(
            f"{generate_text(i + 10, rng.randrange(9))} {excerpt} {generate_text(-i - 500, rng.randrange(9))}"
        )
    return dict(
        zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts, strict=True)
    )


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(20, 4 << 20), (23, 1500), (3, 4 << 20)]
)
def test_matches_brute_force(spark, window, shard_bytes):
    texts = generate_overlapping_texts()
    expected = find_removals_brute_force(texts, window)
    rows = remove_duplicate_substrings(
        create_documents_df(spark, texts), window, shard_bytes=shard_bytes
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        words, removed_positions = split_words(texts[row.doc_id]), expected[row.doc_id]
        assert (row.repeats.n_words, row.repeats.n_removed) == (
            len(words),
            len(removed_positions),
        )
        assert {
            position
            for start, end in row.repeats.spans
            for position in range(start, end)
        } == removed_positions
        assert split_words(row.text) == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        assert removed_positions or row.text == texts[row.doc_id]
        assert_colliding_columns_preserved(row, "repeats")


def test_preserves_whitespace_and_orders_duplicates_and_null_ids_last(spark):
    passage = generate_text(1, 20)
    other_passage = generate_text(2, 20)
    rows = [
        (None, passage),
        (9, f" Title\n\n{passage}\nEnd.\n"),
        (8, f"Start\n{passage}\n"),
        (7, passage),
    ]
    result_df = remove_duplicate_substrings(
        create_df(
            spark,
            [*rows, (3, other_passage), (3, other_passage)],
            "doc_id long, text string",
        )
    )
    actual = sorted(((row.doc_id, row.text) for row in result_df.collect()), key=str)
    assert actual == [
        (3, ""),
        (3, other_passage),
        (7, passage),
        (8, "Start"),
        (9, " Title\n\nEnd.\n"),
        (None, ""),
    ]
    assert (
        get_physical_plan(result_df).count("ReusedExchange") == 3
    ), "all levels share one shuffle of the texts"


@pytest.mark.parametrize("twin_id", [7, None])
def test_skewed_duplicates_are_spread_across_shards_and_text_is_kept_once(
    spark, twin_id
):
    passage = generate_text(1, 30)
    unique_rows = [
        (doc_id, generate_text(doc_id, 30), doc_id) for doc_id in range(100, 700)
    ]
    duplicate_rows = [(twin_id, passage, -i) for i in range(300)]
    docs_df = create_df(
        spark, duplicate_rows + unique_rows, "doc_id long, text string, lot long"
    )

    sharded_df, _ = assign_shards(docs_df, 8000, "doc_id", "text")
    assert (
        max(row["count"] for row in sharded_df.groupBy("shard").count().collect()) < 100
    )

    rows = remove_duplicate_substrings(docs_df, shard_bytes=8000).collect()
    assert sorted(row[:3] for row in rows if row.lot > 0) == unique_rows
    assert sorted(row.text for row in rows if row.lot <= 0) == [""] * 299 + [passage]
    assert len({row.lot for row in rows}) == 900


def test_empty_input(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1).map(sorted)))
def test_gap_encoding_round_trip(runs):
    values = np.array([value for run in runs for value in run], np.int64)
    unpacked, lengths = unpack_runs(pack_runs(values, np.cumsum([0, *map(len, runs)])))
    assert (unpacked.tolist(), lengths.tolist()) == (
        values.tolist(),
        [len(run) for run in runs],
    )
