import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from priceloom.llm.decontamination import drop_contaminated, with_overlap
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    create_documents_df,
    get_physical_plan,
    generate_text,
    create_df,
    with_colliding_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def find_overlaps_brute_force(text, items):
    words = split_words(text)
    spans = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                spans.add((start, start + ngram_size))
                matched_ids.add(item_id)
    matched_positions = {
        position for start, end in spans for position in range(start, end)
    }
    return (
        len(words),
        len(matched_positions),
        sorted(spans),
        sorted(matched_ids - {None}),
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_overlap_matches_brute_force_without_python_udfs(
    spark, request, monkeypatch, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(1)
    long_item = generate_text(1, 40)
    items = [
        (10, long_item),
        (9, generate_text(1, 12)),
        (9, generate_text(1, 12)),
        (2, "two, words"),
        (3, "ONE"),
        (4, "École"),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (None, generate_text(2, 7)),
        (7, "again " * 15),
        (8, generate_text(3, 30, vocabulary=2)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "again " * 9,
        "again " * 500,
        generate_text(2, 7),
        generate_text(4, 5000, vocabulary=2),
        *[long_item] * 30,
    ]
    texts.append(f"{generate_text(5, 30_000)} {long_item}")
    for seed in range(60):
        start = rng.randrange(35)
        excerpt = rng.choice([" ", ".\n", "_"]).join(
            long_item.split()[start : start + rng.randrange(4, 16)]
        )
        texts.append(
            f"{generate_text(seed + 10, rng.randrange(4))} {excerpt.upper()} {generate_text(seed + 99, rng.randrange(4))}"
        )

    plans = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_physical_plan(writer._df))
        or original_parquet(writer, path),
    )
    result = with_overlap(
        create_documents_df(spark, texts),
        with_colliding_columns(create_df(spark, items, BENCHMARK_SCHEMA)),
    )
    rows = sorted(result.collect(), key=lambda row: row.doc_id)
    assert [tuple(row.overlap) for row in rows] == [
        find_overlaps_brute_force(text, items) for text in texts
    ]
    assert_colliding_columns_preserved(rows[0])
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(result)]),
    )


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    leaked_text = generate_text(1, 10)
    rows = [
        (1, leaked_text),
        (1, "clean"),
        (None, leaked_text),
        (None, "also clean"),
        (2, None),
        (2, None),
        (3, leaked_text),
        (3, leaked_text),
    ]
    docs = with_colliding_columns(create_df(spark, rows, "doc_id long, text string"))
    clean_docs = drop_contaminated(
        docs, create_df(spark, [(1, leaked_text)], BENCHMARK_SCHEMA)
    )
    assert clean_docs.columns == docs.columns
    assert sorted((row[:2] for row in clean_docs.collect()), key=str) == [
        rows[1],
        rows[4],
        rows[5],
        rows[3],
    ]


def test_empty_tables(spark):
    assert tuple(
        with_overlap(
            create_documents_df(spark, ["a b"]), create_df(spark, [], BENCHMARK_SCHEMA)
        )
        .first()
        .overlap
    ) == (2, 0, [], [])
    assert (
        with_overlap(
            create_documents_df(spark, []),
            create_df(spark, [(1, "a b")], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
