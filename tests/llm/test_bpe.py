import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from priceloom.llm.bpe import SPLIT_PATTERN, BytePairCodec, decode_tokens, encode_texts
from priceloom.llm.memo import MemoizedArrayFunction
from priceloom.llm.piece_model import to_bytes
from priceloom.llm.queries import ENCODING_VOCABULARY
from priceloom.llm.vocabulary import read_ranked_pieces, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    create_documents_df,
    get_physical_plan,
    generate_text,
    create_df,
)


@pytest.fixture(scope="module")
def pieces():
    return read_ranked_pieces(resolve_vocabulary_path(ENCODING_VOCABULARY))


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_rank_file(resolve_vocabulary_path(ENCODING_VOCABULARY))


@pytest.fixture(scope="module")
def expected_ids(pieces):
    ranks = {piece: rank for rank, piece in enumerate(pieces)}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_model_scores_pieces_by_negative_rank(codec, pieces):
    processor = SentencePieceProcessor(model_proto=codec.model)
    for rank in (0, 255, 256, 31_337, len(pieces) - 1):
        assert (to_bytes(processor.id_to_piece(rank)), processor.get_score(rank)) == (
            pieces[rank],
            -rank,
        )


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text(" \n\t\x1c \u0085  　'sdlaé19.日😀", max_size=30), max_size=4
    )
)
def test_whitespace_and_contraction_splitting_matches_tiktoken(
    codec, expected_ids, texts
):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_for_all_pieces_and_assigned_characters(
    codec, pieces, expected_ids
):
    characters = (
        chr(code_point)
        for code_point in range(0x20000)
        if unicodedata.category(chr(code_point)) not in ("Cs", "Cn")
    )
    texts = [piece.decode(errors="ignore") for piece in pieces] + [
        f"a{char}'s {char}1" for char in characters
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_dataframe_round_trips_without_shuffle(spark, codec, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> <unk> a|b",
        generate_text(1, 100_000),
        "twin",
        "twin",
    ]
    result = decode_tokens(
        encode_texts(create_documents_df(spark, texts), codec), codec
    )
    rows = sorted(result.collect())
    assert [row.token_ids for row in rows] == [
        expected_ids(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert_colliding_columns_preserved(rows[0])
    assert "Exchange" not in get_physical_plan(result)
    assert encode_texts(create_documents_df(spark, []), codec).collect() == []


def test_unknown_ids_and_invalid_utf8_map_to_replacement_character(
    spark, codec, expected_ids
):
    tokens_df = create_df(
        spark,
        [(0, None), (1, [64, -1, None, 10**6])],
        "doc_id long, token_ids array<int>",
    )
    assert [
        row.decoded.decode()
        for row in sorted(decode_tokens(tokens_df, codec).collect())
    ] == ["", "a���"]
    # The 0xFF byte is intentionally invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert encode_texts(invalid_utf8_df, codec).select("token_ids").first()[
        0
    ] == expected_ids("a�")


def test_rank_file_must_cover_all_bytes(tmp_path):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a piece"):
        read_ranked_pieces(tmp_path / "short.tiktoken")


@pytest.mark.parametrize(
    ("max_bytes", "computed"), [(1000, ["a", "b", "c"]), (0, ["a", "b", "c", "a"])]
)
def test_memoized_function_computes_only_cache_misses(max_bytes, computed):
    seen = []
    memoized_upper = MemoizedArrayFunction(
        lambda values: seen.extend(values.to_pylist()) or pc.utf8_upper(values),
        max_bytes,
    )
    assert [
        memoized_upper.results(pa.array(list(batch))).to_pylist()
        for batch in ("ab", "ca")
    ] == [["A", "B"], ["C", "A"]]
    assert seen == computed
