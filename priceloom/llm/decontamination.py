"""Benchmark decontamination using a prefix-filtered set join (Xiao et al., 2008), implemented in Spark SQL.

Each benchmark window is a set of positional word shingles, and matches wherever a document contains all of them. With
shingles ordered by corpus frequency, full containment only requires a prefix of length one, so only the postings of
the rarest shingle are joined. Each posting yields a candidate span, which must fit within the document. Candidates are
then verified against the window's text, so hash collisions cannot cause false positives.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.llm.batches import row_key, unique_column_name, anti_join_row_keys
from priceloom.operators.joins import KeyList, broadcast_if_small
from priceloom.runtime.scratch import materialize

# Words are delimited by ASCII punctuation, whitespace and control characters. The delimiters are listed individually
# because Java matches single characters with a lookup table, which is ten times faster than testing ranges.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

_BLOOM_FILTER_ROWS = 1 << 20
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class OverlapSettings:
    """Overlap detection settings. A window is `window_words` consecutive words, or the whole item if it is shorter.

    `shingle_words` only affects performance: longer shingles have fewer postings.
    """

    window_words: int = 10
    shingle_words: int = 5


def with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "overlap",
) -> DataFrame:
    """Add or replace `output_col` with the overlap between each row's full text and `benchmark` (item_id, text).

    The struct contains n_words, n_hit (the number of words covered by matching windows), spans (the sorted matches as
    zero-based, end-exclusive word offsets) and the sorted item_ids. Matching ignores ASCII case.

    Null texts have zero words, and items without words never match. Items with a null ID can match but are omitted from
    item_ids. Rows are evaluated independently, even with null or duplicate IDs. Preserves all rows and other columns.
    """
    key_col, n_words_col, match_col = (
        unique_column_name(docs, name) for name in ("row_key", "n_words", "found")
    )
    matches = _find_overlaps(docs, benchmark, settings, id_col, text_col)
    empty_match = F.struct(
        F.array().cast(_SPANS_SCHEMA).alias("spans"),
        F.array().cast(matches.schema["item_ids"].dataType).alias("item_ids"),
    )
    matches = matches.select(
        F.col("row_key").alias(key_col), F.struct("spans", "item_ids").alias(match_col)
    )
    word_count = F.coalesce(
        F.regexp_count(text_col, F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    joined = docs.withColumns(
        {key_col: row_key(id_col, text_col), n_words_col: word_count}
    ).join(matches, key_col, "left")

    match = F.coalesce(match_col, empty_match)
    overlap = F.struct(
        F.col(n_words_col).alias("n_words"),
        _count_covered_words(match["spans"]).alias("n_hit"),
        match["spans"].alias("spans"),
        match["item_ids"].alias("item_ids"),
    )
    return joined.withColumn(output_col, overlap).drop(
        *{key_col, n_words_col, match_col} - {output_col}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that match a benchmark window, as defined by `with_overlap`. Other rows are unchanged."""
    key_col = unique_column_name(docs, "row_key")
    matches = _find_overlaps(docs, benchmark, settings, id_col, text_col).select(
        F.col("row_key").alias(key_col)
    )
    return anti_join_row_keys(
        docs.withColumn(key_col, row_key(id_col, text_col)), matches, key_col
    ).drop(key_col)


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return a materialized DataFrame of (row_key, spans, item_ids) for rows that match at least one window."""
    texts = docs.select(
        row_key(id_col, text_col).alias("row_key"), F.col(text_col).alias("text")
    )
    windows = materialize(_build_benchmark_windows(benchmark, settings))
    summary = windows.agg(
        F.count("*"),
        F.sum("n_words"),
        F.avg(F.octet_length("phrase")),
        F.collect_set("width"),
    )
    window_count, word_count, avg_phrase_bytes, widths = summary.first()
    if not window_count:
        texts = texts.limit(0)
        word_count = 0
        avg_phrase_bytes = 0
        widths = [1]

    phrases = (
        windows.drop("item_id").distinct().withColumn("words", F.split("phrase", " "))
    )
    window_shingles = _hash_shingles(phrases, widths, "phrase", "width").filter(
        F.col("shingle_width") == F.col("width")
    )
    window_shingles = materialize(window_shingles)
    doc_shingles = _hash_shingles(
        texts.withColumn("words", _tokenize_words("text")), widths, "row_key"
    ).drop("shingle_width")
    postings = materialize(
        _semi_join_shingles(
            doc_shingles, KeyList(window_shingles.select("shingle"), word_count)
        )
    )

    candidate_spans = _find_candidate_spans(
        postings,
        broadcast_if_small(
            _select_rarest_shingles(window_shingles, postings), window_count
        ),
    )
    candidates = materialize(
        candidate_spans.groupBy("row_key").agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
    )
    candidate_docs = (
        KeyList.counted(candidates, "row_key")
        .narrow(texts)
        .join(candidates.hint("merge"), "row_key")
    )
    phrase_lookup = broadcast_if_small(
        windows.select("phrase", "item_id"), window_count, 128 + int(avg_phrase_bytes)
    )
    verified = _extract_span_phrases(candidate_docs).join(phrase_lookup, "phrase")
    spans, item_ids = (
        F.sort_array(F.collect_set(column)) for column in ("span", "item_id")
    )
    return materialize(
        verified.groupBy("row_key").agg(
            spans.alias("spans"), item_ids.alias("item_ids")
        )
    )


def _tokenize_words(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.translate(text_col, ascii_uppercase, ascii_lowercase), F.lit(_WORD_PATTERN), 0
    )


def _build_benchmark_windows(
    benchmark: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Return each item's distinct sliding windows as phrases, with their word count and shingle width."""
    items = benchmark.select("item_id", _tokenize_words("text").alias("words")).filter(
        F.size("words") > 0
    )
    length = F.least(F.size("words"), F.lit(settings.window_words))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    phrases = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, length), " ")
    )
    width = F.least(length, F.lit(settings.shingle_words)).alias("width")
    return items.select(
        "item_id", length.alias("n_words"), width, F.explode(phrases).alias("phrase")
    ).distinct()


def _hash_shingles(
    df: DataFrame, widths: list[int], *passthrough_cols: str
) -> DataFrame:
    """Return the hash and position of every shingle of the given widths in the `words` column."""
    shifted = (
        F.slice("words", shift + 1, F.size("words")).alias(f"word{shift}")
        for shift in range(max(widths))
    )
    ngrams = F.posexplode(F.arrays_zip(*shifted)).alias("position", "run")
    exploded = df.select(*passthrough_cols, F.size("words").alias("n_words"), ngrams)
    words = [F.col(f"run.word{shift}") for shift in range(max(widths))]
    stack_args = [
        column
        for width in widths
        for column in (F.lit(width), F.xxhash64(*words[:width]))
    ]
    shingles = F.stack(F.lit(len(widths)), *stack_args).alias(
        "shingle_width", "shingle"
    )
    in_bounds = F.col("position") + F.col("shingle_width") <= F.col("n_words")
    return exploded.select(*passthrough_cols, "n_words", "position", shingles).filter(
        in_bounds
    )


def _semi_join_shingles(shingles: DataFrame, shingle_keys: KeyList) -> DataFrame:
    """Semi-join on `shingle_keys`, prefiltering with a fixed-size Bloom filter if there are too many to broadcast."""
    if not shingle_keys.is_short:
        slot = F.pmod(F.shiftright("shingle", 18), F.lit(_BLOOM_FILTER_ROWS)).alias(
            "slot"
        )
        bitmask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )
        bloom_filter = shingle_keys.keys.groupBy(slot).agg(
            F.bit_or(bitmask).alias("bits")
        )
        joined = shingles.select("*", slot).join(F.broadcast(bloom_filter), "slot")
        shingles = joined.filter(F.col("bits").bitwiseAND(bitmask) == bitmask).drop(
            "slot", "bits"
        )
    return shingle_keys.matching(shingles)


def _select_rarest_shingles(
    window_shingles: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return each window's rarest shingle, its offset and the window length, deduplicated across windows.

    Windows containing a shingle that is absent from the corpus cannot match and are dropped.
    """
    frequencies = window_shingles.join(
        postings.groupBy("shingle").count(), "shingle", "left"
    ).fillna({"count": 0})
    rarest = F.min(
        F.struct(
            "count",
            "shingle",
            F.col("position").alias("offset"),
            F.col("n_words").alias("length"),
        )
    )
    prefixes = (
        frequencies.groupBy("phrase").agg(rarest.alias("rarest")).select("rarest.*")
    )
    return prefixes.filter(F.col("count") > 0).drop("count").distinct()


def _find_candidate_spans(postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    start = F.col("position") - F.col("offset")
    spans = postings.join(prefixes, "shingle").withColumns(
        {"start": start, "end": start + F.col("length")}
    )
    return spans.filter((F.col("start") >= 0) & (F.col("end") <= F.col("n_words")))


def _extract_span_phrases(candidate_docs: DataFrame) -> DataFrame:
    """Extract the normalized phrase at each candidate span, returning one row per span."""

    def extract_phrase(span: Column) -> Column:
        words = F.slice("words", span["start"] + 1, span["end"] - span["start"])
        return F.struct(span.alias("span"), F.array_join(words, " ").alias("phrase"))

    return candidate_docs.withColumn("words", _tokenize_words("text")).select(
        "row_key", F.inline(F.transform("spans", extract_phrase))
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. `spans` must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        added_words = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            (acc["words"] + added_words).alias("words"), max_end.alias("reach")
        )

    initial = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("reach"))
    return F.aggregate(spans, initial, merge_span)["words"]
