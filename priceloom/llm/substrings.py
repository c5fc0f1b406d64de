"""Exact substring deduplication by prefix doubling (Karp, Miller and Rosenberg, 1972).

A window can be a duplicate only if both of its halves are. All short windows are compared first, the duplicates are
extended to twice their length, and so on; a region of text is pruned once it has no candidates left. The last level
uses the requested length, since a longer duplicate is a run of such windows and would remove no additional words.

The texts are shuffled once, into size-bounded shards that every level reuses. At each level, a shard sends the hash of
each distinct candidate to its hash bucket, and the bucket returns the duplicate positions. This avoids skew: even a
passage that occurs in a third of the corpus is sent to its bucket only once per shard.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from priceloom.llm.batches import to_binary_array, flatten_binary_array, run_offsets
from priceloom.llm.gaps import pack_runs, unpack_runs
from priceloom.llm.word_shards import REPEATS_SCHEMA, WordShard
from priceloom.operators.joins import KeyList
from priceloom.runtime.scratch import materialize
from priceloom.session import get_core_count

_MIN_WINDOW_WORDS = 5
_LAST_ID = 2**63 - 1

# The leading bytes of a window's hash select its bucket, so they are left out of the shuffled hash.
_BUCKET_BYTES = 4

_PROBE_SCHEMA = "bucket long, sender long, positions binary, hashes binary, ids binary"
_PROBE_RESULT_SCHEMA = "shard long, positions binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    window_words: int = 20,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "repeats",
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every window of words that also occurs in a document with a smaller id or earlier in the same text.

    Words are split on ASCII whitespace, and duplicates are detected on the original input. The remaining text is
    preserved byte for byte. `output_col` is added or replaced, and holds n_words, n_removed and the removed spans as
    zero-based, end-exclusive word indices. Windows are treated as equal if their bucket and 96 more hash bits match.

    A null text has no words and stays null. Null ids sort last, and ties on the integer id are broken in an unspecified
    order, so only one copy of a duplicate row keeps its windows. All rows and other columns are preserved.
    A task processes about `shard_bytes` of text at a time and uses roughly thirty times that in memory.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    shards, shard_count = assign_shards(docs, shard_bytes, id_col, text_col)

    matches_df = None
    for level in _levels(window_words, shard_count, shard_bytes):
        matches_df = level.marked(shards, matches_df)

    def remove_windows(table: pa.Table, matches: pa.Table) -> pa.Table:
        return WordShard(table).without(
            unpack_runs(matches["positions"])[0], window_words
        )

    schema = (
        StructType([shards.schema["others"]])
        .add("text", "binary")
        .add("repeats", StructType.fromDDL(REPEATS_SCHEMA))
    )
    result = (
        shards.groupBy("shard")
        .cogroup(matches_df.groupBy("shard"))
        .applyInArrow(remove_windows, schema)
    )
    columns = {name: F.col("others")[name] for name in docs.columns}
    columns |= {text_col: F.col("text").cast("string"), output_col: F.col("repeats")}
    return result.select([column.alias(name) for name, column in columns.items()])


def assign_shards(
    docs: DataFrame, shard_bytes: int, id_col: str, text_col: str
) -> tuple[DataFrame, int]:
    """Assign documents to shards of about `shard_bytes`; return (shard, id, text, others) rows and the shard count.

    The shard is derived from ``lot``, a hash of the id and text, so the assignment is stable across task retries.
    """
    shard_key = F.xxhash64(id_col, text_col).alias("lot")
    sort_id = F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("id")
    other_cols = F.struct(
        *(f"`{name}`" for name in docs.columns if name != text_col)
    ).alias("others")
    df = docs.select(
        shard_key, sort_id, F.col(text_col).cast("binary").alias("text"), other_cols
    )

    size = F.sum(F.zeroifnull(F.octet_length("text")) + 16).alias("bytes")
    key_stats = df.groupBy("lot").agg(size, F.count("*").alias("twins"))
    is_hot = (F.col("twins") > 1) & (F.col("bytes") > shard_bytes)
    total_bytes, hot_key_count = key_stats.agg(
        F.zeroifnull(F.sum("bytes")), F.count_if(is_hot)
    ).first()
    if hot_key_count:
        df = _salt_duplicate_rows(
            df,
            KeyList(materialize(key_stats.filter(is_hot).select("lot")), hot_key_count),
        )

    shard_count = max(
        math.ceil(total_bytes / shard_bytes), 4 * get_core_count(docs.sparkSession)
    )
    return (
        df.select(
            F.pmod("lot", F.lit(shard_count)).alias("shard"), "id", "text", "others"
        ),
        shard_count,
    )


def _salt_duplicate_rows(df: DataFrame, hot_keys: KeyList) -> DataFrame:
    """Give each row of a hot key its own shard key. The salt is nondeterministic, so the rows are materialized."""
    salted_df = hot_keys.matching(df).withColumn(
        "lot", F.xxhash64(F.monotonically_increasing_id())
    )
    return hot_keys.others(df).unionByName(materialize(salted_df))


def _levels(window_words: int, buckets: int, shard_bytes: int) -> list["_Level"]:
    lengths = [window_words]
    while (half := math.ceil(lengths[0] / 2)) >= _MIN_WINDOW_WORDS:
        lengths.insert(0, half)
    # Before the last level, a hash collision only adds a false-positive candidate, so a short hash is enough.
    hash_bytes = min(shard_bytes.bit_length() // 8 + 1, 4)
    filters = [
        _Level(prev, length, buckets, hash_bytes, False)
        for prev, length in pairwise([0, *lengths[:-1]])
    ]
    return [
        *filters,
        _Level(
            filters[-1].length if filters else 0,
            window_words,
            buckets,
            hash_bytes=12,
            last=True,
        ),
    ]


@dataclass(frozen=True)
class _Level:
    """Finds duplicate windows of one length. Marks every occurrence, except that the last level skips the first."""

    shorter: int
    length: int
    buckets: int
    hash_bytes: int
    last: bool

    def marked(self, shards: DataFrame, prev_matches: DataFrame | None) -> DataFrame:
        """Return the duplicate window positions in each shard, given the previous level's matches, if any."""
        if prev_matches is None:
            probes = shards.groupBy("shard").applyInArrow(
                lambda table: self._probe_all(table), _PROBE_SCHEMA
            )
        else:
            cogrouped = shards.groupBy("shard").cogroup(prev_matches.groupBy("shard"))
            probes = cogrouped.applyInArrow(
                lambda table, matches: self._extend(table, matches), _PROBE_SCHEMA
            )
        return probes.groupBy("bucket").applyInArrow(
            lambda bucket: self._answer(bucket), _PROBE_RESULT_SCHEMA
        )

    def _probe_all(self, table: pa.Table) -> pa.Table:
        shard = WordShard(table)
        return self._probes(shard, np.arange(shard.word_count))

    def _extend(self, table: pa.Table, matches: pa.Table) -> pa.Table:
        """Build probes for the windows whose prefix and suffix were both duplicates at the previous level."""
        positions = np.sort(unpack_runs(matches["positions"])[0])
        positions = positions[run_offsets(positions)[:-1]]
        starts = positions[
            np.isin(
                positions + self.length - self.shorter, positions, assume_unique=True
            )
        ]
        return self._probes(WordShard(table if len(starts) else table[:0]), starts)

    def _answer(self, probes: pa.Table) -> pa.Table:
        """Compare the probes in one bucket and return the duplicate positions for each source shard."""
        resolved = probes.filter(probes["hashes"].is_null()).select(
            ["sender", "positions"]
        )
        probes = probes.filter(probes["hashes"].is_valid()).sort_by("sender")
        positions, lengths = unpack_runs(probes["positions"])
        hashes = flatten_binary_array(probes["hashes"])[0].reshape(-1, self.hash_bytes)
        is_marked, _ = self._compare(
            hashes, *([unpack_runs(probes["ids"])[0]] if self.last else [])
        )
        shard_ids = np.repeat(probes["sender"].to_numpy(), lengths)[is_marked]
        offsets = run_offsets(shard_ids)
        matches = pa.table(
            [shard_ids[offsets[:-1]], pack_runs(positions[is_marked], offsets)],
            schema=resolved.schema,
        )
        return pa.concat_tables([resolved, matches]).rename_columns(
            ["shard", "positions"]
        )

    def _probes(self, shard: WordShard, starts: np.ndarray) -> pa.Table:
        """Build one row of distinct windows per bucket, plus a row with null hashes for shard-local duplicates."""
        starts = starts[shard.fits(starts, self.length)]
        hash_windows = shard.full_hashes if self.last else shard.quick_hashes
        hashes = hash_windows(starts, self.length)[:, : _BUCKET_BYTES + self.hash_bytes]
        is_marked, has_previous = self._compare(hashes)
        local_matches = starts[is_marked]
        starts = starts[~has_previous]
        hashes = hashes[~has_previous]

        buckets = hashes[:, :_BUCKET_BYTES].copy().view("<u4").ravel() % self.buckets
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        starts = starts[order]
        offsets = run_offsets(buckets[order])
        row_count = len(offsets) - 1
        probes = pa.table(
            {
                "bucket": buckets[order[offsets[:-1]]].astype(np.int64),
                "sender": np.full(row_count, shard.number),
                "positions": pack_runs(starts, offsets),
                "hashes": to_binary_array(
                    hashes[order, _BUCKET_BYTES:].ravel(), offsets * self.hash_bytes
                ),
                "ids": (
                    pack_runs(shard.ids_at(starts), offsets)
                    if self.last
                    else pa.nulls(row_count, pa.binary())
                ),
            }
        )
        packed = pack_runs(
            local_matches, run_offsets(np.zeros_like(local_matches))
        ).to_pylist()
        local_rows = [
            {"bucket": shard.number, "sender": shard.number, "positions": positions}
            for positions in packed
        ]
        return pa.concat_tables(
            [probes, pa.Table.from_pylist(local_rows, probes.schema)]
        )

    def _compare(
        self, hashes: np.ndarray, *tie_breakers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the marked windows and of those with an earlier occurrence.

        At the last level, equal windows are ordered by `tie_breakers`, then by input order.
        """
        keys = np.pad(hashes, ((0, 0), (0, -hashes.shape[1] % 8))).view(np.uint64)
        order = (
            np.lexsort((*tie_breakers, *keys.T))
            if self.last
            else np.argsort(keys[:, 0])
        )
        keys = keys[order]
        is_equal = (keys[1:] == keys[:-1]).all(axis=1)
        has_previous, has_next = np.zeros((2, len(keys)), bool)
        has_previous[order[1:][is_equal]] = has_next[order[:-1][is_equal]] = True
        return has_previous if self.last else has_previous | has_next, has_previous
