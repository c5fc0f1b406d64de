import random

import pytest

from priceloom.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    with_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    create_documents_df,
    get_physical_plan,
    generate_text,
    create_df,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic insults used only for testing.
INSULTS = ["snorfwit", "blargface", "gubbler"]


def generate_comment(doc_id):
    rng = random.Random(doc_id)
    insult = rng.choice(INSULTS) if doc_id % 5 == 0 else ""
    return f"{generate_text(doc_id, rng.randrange(5, 80), 400)} {insult}, {generate_text(doc_id + 9000, rng.randrange(5, 80), 400)}"


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    labels += [(0, 1), (1, None), (None, 1), (2, 7), (10**9, 1)]
    docs_df = create_documents_df(
        spark, [generate_comment(doc_id) for doc_id in range(600)]
    )
    return fit_toxicity(
        docs_df,
        create_df(spark, labels, LABELS_SCHEMA),
        ToxicitySettings(max_examples=500),
    )


def test_drops_unseen_toxic_documents_without_a_shuffle(spark, model):
    clean_df = drop_toxic(
        create_documents_df(
            spark, {doc_id: generate_comment(doc_id) for doc_id in range(1000, 1300)}
        ),
        model,
    )
    rows = clean_df.collect()
    assert sorted(row.doc_id for row in rows) == [
        doc_id for doc_id in range(1000, 1300) if doc_id % 5
    ]
    assert_colliding_columns_preserved(rows[0])
    assert "Exchange" not in get_physical_plan(clean_df)


def test_features_are_scaled_by_log_count_ratio(model):
    indices, values = model.features.of(b"snorfwit")
    assert (
        len(indices) > 10
        and (model.features.ratios[indices] > 0).all()
        and model.features.ratios[indices].mean() > 4
    )
    assert values / model.features.ratios[indices] == pytest.approx(0.208**-0.25)


def test_features_predictive_of_clean_class_are_excluded(spark):
    texts = [
        f"{generate_comment(doc_id)} {'kind regards' if doc_id % 5 else ''}"
        for doc_id in range(600)
    ]
    labels_df = create_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)], LABELS_SCHEMA
    )
    features = fit_toxicity(create_documents_df(spark, texts), labels_df).features
    assert (features.ratios > 0).all() and not len(features.of(b"kind regards")[0])


def test_learns_repeated_insult_from_two_examples(spark):
    def generate_toxic_text(seed):
        return f" {INSULTS[0]} ".join(
            generate_text(10 * seed + part, 15, 400) for part in range(5)
        )

    texts = [
        generate_toxic_text(1),
        generate_toxic_text(2),
        *(generate_text(seed, 80, 400) for seed in range(100, 130)),
    ]
    labels_df = create_df(
        spark,
        [(doc_id, int(doc_id < 2)) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    unseen_df = create_documents_df(
        spark, [generate_toxic_text(3), generate_text(200, 80, 400)]
    )
    assert [
        row.doc_id
        for row in drop_toxic(
            unseen_df, fit_toxicity(create_documents_df(spark, texts), labels_df)
        ).collect()
    ] == [1]


def test_edge_case_texts_score_low_and_long_texts_are_not_truncated(spark, model):
    long_text = generate_text(1, 50_000, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} {' '.join(INSULTS * 20)}",
        "you SNORFWITS!",
    ]
    scores = [
        row.toxicity
        for row in sorted(
            with_toxicity(create_documents_df(spark, texts), model).collect()
        )
    ]
    assert all(0 <= score < 0.5 for score in scores[:-2]) and all(
        0.5 < score <= 1 for score in scores[-2:]
    )
    assert scores[0] == scores[1]
    assert with_toxicity(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "base_rate"), [([], 0.1), ([(0, 0)], 0.05), ([(0, 1), (1, 1)], 0.7)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, base_rate):
    docs_df = create_documents_df(spark, ["some words", None])
    scored_df = with_toxicity(
        docs_df, fit_toxicity(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    )
    assert [row.toxicity for row in scored_df.collect()] == pytest.approx(
        [base_rate] * 2
    )
