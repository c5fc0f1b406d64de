from hashlib import sha256

import pytest

import corpus_pipeline
from priceloom.runtime.scratch import materialize
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    create_df,
    with_colliding_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(1, 60)
ITEM = generate_text(2, 15)

# "snorfwit" is a synthetic insult used only for testing.
TOXIC_TEXTS = {
    doc_id: f"{generate_text(doc_id, 30)} snorfwit {generate_text(doc_id + 5000, 30)}"
    for doc_id in range(100, 160)
}
CLEAN_TEXTS = {
    doc_id: f"{generate_text(doc_id, 40)}\n\n{generate_text(doc_id + 5000, 40)}\n"
    for doc_id in range(200, 400)
}
INJECTED_TEXTS = {
    1: generate_text(3, 3000),
    2: generate_text(3, 3000),
    3: generate_text(3, 3001),
    4: f"{generate_text(4, 30)} {PASSAGE}",
    5: f"{generate_text(5, 30)}\n{PASSAGE} {generate_text(6, 30)}",
    6: PASSAGE,
    7: f"{generate_text(7, 30)} {ITEM.upper()}",
    8: None,
    9: "",
    None: generate_text(8, 30),
}
EXPECTED_TEXTS = (
    CLEAN_TEXTS
    | {doc_id: INJECTED_TEXTS[doc_id] for doc_id in (1, 4, 8, None)}
    | {5: f"{generate_text(5, 30)}\n{generate_text(6, 30)}"}
)


def write_corpus(spark, data_dir, texts):
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in TOXIC_TEXTS)) for doc_id in texts]
    with_colliding_columns(
        create_df(spark, rows + rows[:3], DOCUMENTS_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, CLEAN_TEXTS | TOXIC_TEXTS | INJECTED_TEXTS)
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids = {*CLEAN_TEXTS, *TOXIC_TEXTS, *INJECTED_TEXTS}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1],
        [set(TOXIC_TEXTS), {2, 3, 9}, {6}, {7}],
        strict=True,
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        rows = docs_df.collect()
        expected_ids -= dropped_ids
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id for row in rows} == expected_ids

    assert len(rows) == len(EXPECTED_TEXTS)
    for row in rows:
        assert (row.text, row.n_chars) == (
            EXPECTED_TEXTS[row.doc_id],
            len(EXPECTED_TEXTS[row.doc_id] or ""),
        )
        assert_colliding_columns_preserved(row)
    for row in corpus_pipeline.encode(spark, docs_df, data_dir).collect():
        assert (
            row.decoded_sha256
            == sha256((EXPECTED_TEXTS[row.doc_id] or "").encode()).hexdigest()
        )
        assert (
            row.ids_sha256
            == sha256(" ".join(map(str, row.token_ids)).encode()).hexdigest()
        )


@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: "word"}], ids=["no rows", "two rows"]
)
def test_pipeline_end_to_end(spark, tmp_path, texts):
    result_df = corpus_pipeline.run_pipeline(
        spark, write_corpus(spark, tmp_path, texts)
    )
    assert {row.doc_id: row.n_tokens for row in result_df.collect()} == {
        doc_id: doc_id - 1 for doc_id in texts
    }
