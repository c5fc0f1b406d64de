"""One task's shard of documents for substring deduplication, with words indexed consecutively across documents."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from priceloom.llm.batches import flatten_binary_array

REPEATS_SCHEMA = (
    "n_words long, n_removed long, spans array<struct<start: long, end: long>>"
)

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REPEATS_TYPE = pa.struct(
    {"n_words": pa.int64(), "n_removed": pa.int64(), "spans": pa.list_(_SPAN_TYPE)}
)
_WINDOWS_PER_BATCH = 1 << 15
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordShard:
    """Holds (shard, id, text, others) rows, sorted so that word indices are stable across levels."""

    def __init__(self, table: pa.Table):
        self._rows = table.sort_by([("id", "ascending"), ("text", "ascending")])
        self.number = table["shard"][0].as_py() if table.num_rows else 0
        data, offsets = flatten_binary_array(
            pc.binary_join_element_wise(self._rows["text"].fill_null(b""), b"", b" ")
        )
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self._data = data
        self._in_word = in_word
        self._text_offsets = offsets
        self._begins = boundaries[::2].copy()
        self._ends = boundaries[1::2].copy()
        self._first_words = np.searchsorted(self._begins, offsets)
        self._owners = np.repeat(np.arange(table.num_rows), np.diff(self._first_words))
        self.word_count = len(self._begins)

    def fits(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the windows that do not cross a document boundary."""
        return starts + length <= self._first_words[self._owners[starts] + 1]

    def ids_at(self, starts: np.ndarray) -> np.ndarray:
        return self._rows["id"].to_numpy()[self._owners[starts]]

    def quick_hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Compute a 64-bit hash per window from each word's length and its first and last eight bytes."""
        padded = np.append(self._data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self._data), "<u8", padded, strides=1)
        word_lengths = (self._ends - self._begins).astype(np.uint64)
        excess_bits = 64 - 8 * np.minimum(word_lengths, 8)
        prefixes = uint64_view[self._begins] << excess_bits
        suffixes = uint64_view[np.maximum(self._begins, self._ends - 8)] << excess_bits
        word_hashes = _mix_hash(_mix_hash(prefixes + word_lengths) + suffixes)
        window_hashes = word_hashes[starts]
        for offset in range(1, length):
            window_hashes *= _MULTIPLIER
            window_hashes += word_hashes[offset:][starts]
        return _mix_hash(window_hashes).view(np.uint8).reshape(-1, 8)

    def full_hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Compute a 128-bit hash per window from the full content of its words."""
        keep_mask = self._in_word.copy()
        keep_mask[self._ends] = True
        normalized = np.where(self._in_word, self._data, 0x20)[keep_mask].tobytes()
        offsets = np.append(0, np.cumsum(self._ends - self._begins + 1))
        digests = bytearray()
        for batch in np.split(
            starts, range(_WINDOWS_PER_BATCH, len(starts), _WINDOWS_PER_BATCH)
        ):
            bounds = zip(
                offsets[batch].tolist(), offsets[batch + length].tolist(), strict=True
            )
            digests += b"".join(
                [xxh3_128_digest(normalized[start:end]) for start, end in bounds]
            )
        return np.frombuffer(digests, np.uint8).reshape(-1, 16)

    def without(self, starts: np.ndarray, length: int) -> pa.Table:
        """Return (others, text, repeats) rows with the windows at `starts` removed from the text."""
        starts = np.sort(starts)
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (np.diff(starts) > length) | (
            np.diff(self._owners[starts]) > 0
        )
        spans: list[list[tuple[int, int]]] = [[] for _ in range(self._rows.num_rows)]
        for start, last in zip(
            starts[is_new_span].tolist(),
            starts[np.roll(is_new_span, -1)].tolist(),
            strict=True,
        ):
            spans[self._owners[start]].append((start, last + length))

        texts = self._rows["text"].to_pylist()
        repeats = []
        for row, (doc_start, doc_end) in enumerate(
            pairwise(self._first_words.tolist())
        ):
            if spans[row]:
                texts[row] = self._cut(row, spans[row])
            doc_spans = [
                (start - doc_start, stop - doc_start) for start, stop in spans[row]
            ]
            repeats.append(
                (
                    doc_end - doc_start,
                    sum(stop - start for start, stop in doc_spans),
                    doc_spans,
                )
            )
        columns = [
            self._rows["others"],
            pa.array(texts, pa.binary()),
            pa.array(repeats, _REPEATS_TYPE),
        ]
        return pa.table(columns, ["others", "text", "repeats"]).combine_chunks()

    def _cut(self, row: int, spans: list[tuple[int, int]]) -> bytes:
        """Remove each span and its trailing whitespace, plus its leading whitespace if it ends the text."""
        segments, position = [], self._text_offsets[row]
        for start, end in spans:
            segments.append(self._data[position : self._begins[start]])
            if end == self._first_words[row + 1]:
                return b"".join(segments).rstrip()
            position = self._begins[end]
        return b"".join(
            [*segments, self._data[position : self._text_offsets[row + 1] - 1]]
        )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 32)) * _MULTIPLIER
    return values ^ (values >> 29)
