import math
import random

import numpy as np
import pyarrow as pa
import pytest

from priceloom.llm.language import fit_languages, split_words, with_language
from priceloom.llm.lattice import Lattice, PieceFinder
from priceloom.llm.queries import LANGUAGE_VOCABULARY
from priceloom.llm.vocabulary import read_ranked_pieces, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    create_documents_df,
    create_df,
    with_colliding_columns,
)

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b" a",
    b"aba",
    b"bab",
    b" abab",
    b"b a",
    "é".encode(),
]

# Three synthetic languages; the first two use the same alphabet.
SYLLABLES = {
    "aa": "the ing and sto ler wi",
    "bb": "der sch ung ein lit wa",
    "cc": "при вет ско ло да ны",
}


def generate_language_text(language, seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randrange(1, 4)))
        for _ in range(num_words)
    )


def enumerate_segmentations(data):
    if not data:
        return [[]]
    prefix_ids = (
        piece_id for piece_id, piece in enumerate(PIECES) if data.startswith(piece)
    )
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in enumerate_segmentations(data[len(PIECES[piece_id]) :])
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_language_text(language, seed, 60))
        for language in SYLLABLES
        for seed in range(20)
    ]
    rows += [
        (None, generate_language_text("aa", 1, 500)),
        *(("bb", text) for text in EDGE_CASE_TEXTS),
    ]
    pieces = read_ranked_pieces(resolve_vocabulary_path(LANGUAGE_VOCABULARY))
    return fit_languages(
        with_colliding_columns(create_df(spark, rows, "lang string, text string")),
        pieces,
    )


def test_lattice_sums_over_all_segmentations():
    words = ["ababab", "b", "", "aéb"]
    log_probabilities = np.log(
        np.random.default_rng(1).uniform(0.01, 0.2, (len(PIECES), 2))
    )
    lattice = Lattice(PieceFinder(PIECES), pa.array(words))
    expected_counts = np.zeros(len(PIECES))
    for word, actual in zip(
        words, lattice.log_likelihoods(log_probabilities), strict=True
    ):
        segmentations = enumerate_segmentations(f" {word}".encode())
        likelihoods = np.exp(
            [
                log_probabilities[segmentation].sum(axis=0)
                for segmentation in segmentations
            ]
        )
        assert actual == pytest.approx(np.log(likelihoods.sum(axis=0)))
        for segmentation, posterior in zip(
            segmentations, likelihoods[:, 0] / likelihoods[:, 0].sum(), strict=True
        ):
            np.add.at(expected_counts, segmentation, posterior)
    assert np.bincount(
        lattice.pieces, lattice.edge_shares(log_probabilities[:, 0]), len(PIECES)
    ) == pytest.approx(expected_counts)


def test_split_words_returns_lowercase_letter_sequences():
    row_indices, words = split_words(
        pa.array(["L'Été 2024, x1y", "", " 12 ́ ", "हिन्दी。中"])
    )
    assert list(zip(row_indices, words.to_pylist(), strict=True)) == [
        (0, "l"),
        (0, "été"),
        (0, "x"),
        (0, "y"),
        (3, "हिन्दी"),
        (3, "中"),
    ]


def test_detects_language_of_unseen_texts(spark, model):
    assert np.exp(model.log_probabilities.astype(float)).sum(axis=0) == pytest.approx(
        [1, 1, 1], abs=1e-4
    )
    languages = [language for language in SYLLABLES for _ in range(50)]
    texts = [
        generate_language_text(language, 100 + seed, 3).title() + "."
        for seed, language in enumerate(languages)
    ]
    texts.append(
        f"{generate_language_text('aa', 1, 5000)} {generate_language_text('bb', 1, 50_000)}"
    )
    rows = sorted(with_language(create_documents_df(spark, texts), model).collect())
    assert [row.language.name for row in rows] == [*languages, "bb"]
    assert_colliding_columns_preserved(rows[0])


def test_only_texts_without_letters_are_undetermined(spark, model):
    for row in with_language(
        create_documents_df(spark, EDGE_CASE_TEXTS), model
    ).collect():
        if any(char.isalpha() for char in row.text or ""):
            assert (
                row.language.name in SYLLABLES
                and 1 / 3 <= row.language.probability <= 1
            )
        else:
            assert tuple(row.language) == ("und", 0)
    assert with_language(create_documents_df(spark, []), model).collect() == []


def test_ties_are_broken_alphabetically(spark):
    tied_df = create_df(spark, [("y", "ab"), ("x", "ab")], "lang string, text string")
    prediction = (
        with_language(tied_df, fit_languages(tied_df, PIECES, iterations=1))
        .first()
        .language
    )
    assert prediction.name == "x" and math.isclose(prediction.probability, 0.5)
    with pytest.raises(ValueError, match="more than 1 values"):
        fit_languages(tied_df, PIECES, max_languages=1)


def test_model_without_training_data_predicts_undetermined(spark):
    model = fit_languages(create_df(spark, [], "lang string, text string"), PIECES)
    assert tuple(
        with_language(create_documents_df(spark, ["words"]), model).first().language
    ) == ("und", 0)
