import random

import pytest

from priceloom.llm.license_templates import TEMPLATES, LicenseTemplate
from priceloom.llm.licenses import index_licenses, with_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    create_documents_df,
    generate_text,
)

BASE = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MIT_NOTICE = next(
    template.wording
    for template in TEMPLATES
    if template.label == "mit" and template.relevance == 1
)


@pytest.fixture(scope="module")
def index(spark):
    return index_licenses(create_documents_df(spark, []))


def scan_labels(index, text):
    return {label for _, label, _, _ in index.scan(text.encode())[1]}


def test_base_name_positions_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [*BASE, *" ".join(BASE).split(), "other"]
    tokenized_texts = [
        " ".join(rng.choices(fragments, k=rng.randrange(30))).split()
        for _ in range(300)
    ]
    tokenized_texts.append([*generate_text(1, 100_000).split(), "cc", "by"])
    docs_df = create_documents_df(
        spark,
        [
            rng.choice([" ", "-", ".\n"]).join(words).upper()
            for words in tokenized_texts
        ],
    )
    for row in with_licenses(docs_df, index_licenses(docs_df)).collect():
        words = tokenized_texts[row.doc_id]
        windows = [
            " ".join([*words[start : start + 4], ""]) for start in range(len(words))
        ]
        expected = [
            (start, BASE[name])
            for start, window in enumerate(windows)
            for name in BASE
            if window.startswith(f"{name} ")
        ]
        assert [
            (match.start, match.label) for match in row.licenses.matches if match.base
        ] == expected
        assert row.licenses.n_words == len(words)


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.label)
def test_each_template_matches_its_own_text(index, template):
    _, matches = index.scan(
        f"{generate_text(1, 9)} {template.wording} {generate_text(2, 9)}".encode()
    )
    assert (template.label, template.relevance) in {
        (label, score) for _, label, _, score in matches
    }


def test_fuzzy_match_allows_rewording_but_requires_key_phrases(index):
    # The license notices are intentionally modified for this test.
    _, [(_, label, _, score)] = index.scan(
        MIT_NOTICE.replace("any person", "all and sundry folk").encode()
    )
    assert label == "mit" and 0.8 <= score < 1
    assert (
        scan_labels(
            index, MIT_NOTICE.replace("without restriction", "with restriction")
        )
        == set()
    )
    assert scan_labels(index, " ".join(sorted(MIT_NOTICE.split()))) == set()


def test_variant_labels_are_returned_with_base_labels(index):
    assert scan_labels(index, "Licensed under CC BY-NC 4.0.") == {"cc-by", "cc-by-nc"}
    assert scan_labels(index, "under the GNU General Public License, version 3.") == {
        "gpl",
        "gpl-3.0",
    }
    assert scan_labels(index, "submit license, MIT licensed, Apache License") == set()


def test_template_is_indexed_by_its_rarest_word_in_corpus(spark):
    templates = [LicenseTemplate("mit", "MIT License")]
    assert index_licenses(
        create_documents_df(spark, ["mit dir", "mit mir"]), templates
    ).rare_words == {b"license"}
    assert index_licenses(
        create_documents_df(spark, ["a license", None]), templates
    ).rare_words == {b"mit"}


def test_edge_case_texts_and_empty_input(spark, index):
    rows = sorted(
        with_licenses(create_documents_df(spark, EDGE_CASE_TEXTS), index).collect()
    )
    assert [tuple(row.licenses) for row in rows[:6]] == [
        (0, []),
        (0, []),
        (0, []),
        (1, []),
        (2, []),
        (1, []),
    ]
    assert_colliding_columns_preserved(rows[0])
    assert with_licenses(create_documents_df(spark, []), index).collect() == []
