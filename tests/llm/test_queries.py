"""Validate corpus queries on the sample tables against reference SQL or by accuracy on held-out rows."""

import html
import re
from hashlib import sha256

import duckdb
import pytest
from priceloom.llm import queries, queries_sql
from tests.comparison import assert_same_table


@pytest.fixture(scope="module")
def tables(medium_shop):
    with duckdb.connect() as connection:
        for name in (
            "documents",
            "embeddings",
            "benchmark",
            "labels",
            "conversations",
            "pages",
        ):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_shop}/{name}.parquet'"
            )
        yield connection


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.benchmark_overlaps, queries_sql.BENCHMARK_OVERLAPS),
        (queries.license_findings, queries_sql.BASE_LICENSE_NAMES),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, medium_shop, tables, query, sql):
    expected = tables.sql(sql).to_arrow_table()
    assert_same_table(
        query(spark, medium_shop).toArrow().select(expected.column_names), expected
    )


def test_chat_digests_match_reference_sql(spark, medium_shop, tables):
    digests_df = queries.chat_digests(
        queries.read_table(spark, medium_shop, "conversations")
    )
    assert_same_table(
        digests_df.toArrow(), tables.sql(queries_sql.CHAT_DIGESTS).to_arrow_table()
    )


def test_exact_duplicates_share_a_cluster(spark, medium_shop, tables):
    tables.register("classes", queries.near_duplicates(spark, medium_shop).toArrow())
    num_texts, num_pairs, fingerprints_valid = tables.sql(
        """SELECT count(DISTINCT text), count(DISTINCT (text, component_id)), bool_and(fingerprint ~ '[0-9a-f]{16}')
        FROM classes JOIN documents USING (doc_id)"""
    ).fetchall()[0]
    assert num_texts == num_pairs and fingerprints_valid


def test_held_out_toxicity_accuracy_and_precision(spark, medium_shop, tables):
    tables.register("scores", queries.toxicity_scores(spark, medium_shop).toArrow())
    accuracy, precision = tables.sql(
        """SELECT avg((predicted = toxic)::INT), avg(toxic) FILTER (predicted = 1)
        FROM scores JOIN labels USING (doc_id) WHERE held_out"""
    ).fetchall()[0]
    assert accuracy > 0.9 and precision > 0.8


def test_held_out_language_accuracy(spark, medium_shop, tables):
    tables.register(
        "languages", queries.document_languages(spark, medium_shop).toArrow()
    )
    accuracy_sql = "SELECT avg((lang_pred = lang)::INT) FROM languages JOIN documents USING (doc_id) WHERE held_out"
    assert tables.sql(accuracy_sql).fetchall()[0][0] > 0.97


def test_tokens_decode_to_original_text(spark, medium_shop, tables):
    digests = {
        row.doc_id: row.decoded_sha256
        for row in queries.token_digests(spark, medium_shop).collect()
    }
    texts = tables.sql("SELECT doc_id, text FROM documents").fetchall()
    assert digests == {
        doc_id: sha256(text.encode()).hexdigest() for doc_id, text in texts
    }


def test_page_texts_match_article_blocks(spark, medium_shop, tables):
    texts = {
        row.page_id: row.text
        for row in queries.page_texts(spark, medium_shop).collect()
    }
    for page_id, page in tables.sql("SELECT page_id, html FROM pages").fetchall():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert texts[page_id] == "\n\n".join(filter(None, blocks))
