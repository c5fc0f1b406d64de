"""Byte-level BPE encoding and decoding with a SentencePiece model built from a rank file.

Both run in a single pass without a shuffle. Each task encodes a distinct word once and caches its token ids.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from priceloom.llm.batches import (
    to_binary_array,
    flatten_binary_array,
    to_valid_utf8,
    with_arrow_column,
)
from priceloom.llm.memo import MemoizedArrayFunction
from priceloom.llm.piece_model import serialize_bpe_model, join_pre_tokens, to_bytes
from priceloom.llm.vocabulary import read_ranked_pieces

# Pre-tokenization pattern for the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible first bytes of a whitespace character. A space followed by any other byte starts a pre-token.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_PRE_TOKENS_PER_CALL = 16


@dataclass(frozen=True)
class BytePairCodec:
    """BPE codec that applies a serialized SentencePiece model to the pre-tokens matched by `SPLIT_PATTERN`."""

    model: bytes

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "BytePairCodec":
        return cls(serialize_bpe_model(read_ranked_pieces(path)))

    def __getstate__(self) -> dict[str, bytes]:
        """Pickle only the model, so cached properties are not sent to executors."""
        return {"model": self.model}

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(data[:-1] == ord(" "))
        is_word_start[
            space_indices[~_MAY_START_WHITESPACE[data[space_indices + 1]]]
        ] = is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._memo.results(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, offsets)), ids.values
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        unk_id = len(self._piece_bytes) - 1
        ids = pc.list_flatten(id_lists).fill_null(unk_id).to_numpy()
        data, offsets = flatten_binary_array(
            self._piece_bytes.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return to_binary_array(data, offsets[np.append(0, np.cumsum(lengths))])

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        pre_tokenize = regex.compile(SPLIT_PATTERN).findall
        pre_tokens = [
            pre_tokenize(word) for word in words.cast(pa.string()).to_pylist()
        ]
        batches = batched(
            map(str.encode, chain.from_iterable(pre_tokens)), _PRE_TOKENS_PER_CALL
        )
        ids = np.fromiter(
            chain.from_iterable(
                self._processor.encode(join_pre_tokens(batch)) for batch in batches
            ),
            np.int32,
        )
        is_separator = ids == self._processor.unk_id()
        pre_token_offsets = np.append(0, np.cumsum(~is_separator)[is_separator])
        word_offsets = pre_token_offsets[np.cumsum([0, *map(len, pre_tokens)])]
        return pa.ListArray.from_arrays(
            pa.array(word_offsets, pa.int32()), pa.array(ids[~is_separator])
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _memo(self) -> MemoizedArrayFunction:
        return MemoizedArrayFunction(self._encode_words)

    @cached_property
    def _piece_bytes(self) -> pa.Array:
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        return pa.array(
            [*map(to_bytes, pieces), "\N{REPLACEMENT CHARACTER}".encode()],
            pa.large_binary(),
        )


def encode_texts(
    docs: DataFrame,
    codec: BytePairCodec,
    *,
    text_col: str = "text",
    output_col: str = "token_ids"
) -> DataFrame:
    """Add or replace `output_col` with the token ids of each row's full text. Null text yields an empty array.

    Special token strings are encoded as ordinary text. All rows and other columns are preserved.
    """
    return with_arrow_column(
        docs, output_col, "array<int>", codec.encode, to_valid_utf8(text_col)
    )


def decode_tokens(
    df: DataFrame,
    codec: BytePairCodec,
    *,
    ids_col: str = "token_ids",
    output_col: str = "decoded"
) -> DataFrame:
    """Add or replace `output_col` with the bytes decoded from each row's token ids.

    A null array decodes to empty bytes, and a null or unknown id to U+FFFD. All rows and other columns are preserved.
    """
    return with_arrow_column(df, output_col, "binary", codec.decode, F.col(ids_col))


def encode_and_decode(
    docs: DataFrame,
    codec: BytePairCodec,
    *,
    text_col: str = "text",
    output_col: str = "tokens"
) -> DataFrame:
    """Add or replace `output_col` with the ids from `encode_texts` and their decoded bytes, using a single UDF."""
    return with_arrow_column(
        docs,
        output_col,
        "ids array<int>, decoded binary",
        codec.round_trip,
        to_valid_utf8(text_col),
    )
