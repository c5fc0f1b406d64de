"""Run each operator on a full table in a data directory, returning compact results for comparison and auditing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.llm.batches import unique_column_name
from priceloom.llm.bpe import BytePairCodec, encode_and_decode
from priceloom.llm.chat import format_chats, extract_masked_texts, parse_turns
from priceloom.llm.decontamination import with_overlap
from priceloom.llm.extraction import fit_extraction, with_main_text
from priceloom.llm.language import fit_languages, with_language
from priceloom.llm.licenses import index_licenses, with_licenses
from priceloom.llm.search import quantize, top_k
from priceloom.llm.simhash import cluster_near_duplicates
from priceloom.llm.substrings import remove_duplicate_substrings
from priceloom.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, with_toxicity
from priceloom.llm.vocabulary import read_ranked_pieces, resolve_vocabulary_path
from priceloom.operators.joins import KeyList
from priceloom.runtime.scratch import materialize

ENCODING_VOCABULARY = "byte_bpe_50k.tiktoken"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by quantized inner product for each embedding whose id is a multiple of 100."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, 10)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents, holding out one of five folds for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    scored = with_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted,
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    return tokenize_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize `docs` and return the `token_digests` columns plus token_ids."""
    codec = BytePairCodec.from_rank_file(
        resolve_vocabulary_path(ENCODING_VOCABULARY, tokenizer_dir)
    )
    ids = F.col("tokens.ids")
    return encode_and_decode(docs, codec).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(" ", ids.cast("array<string>"))).alias("ids_sha256"),
        _sha256(F.col("tokens.decoded")).alias("decoded_sha256"),
        ids.alias("token_ids"),
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. One of four folds is excluded from training and flagged as held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    pieces = read_ranked_pieces(
        resolve_vocabulary_path(LANGUAGE_VOCABULARY, tokenizer_dir)
    )
    return with_language(docs, fit_languages(docs.filter(~held_out), pieces)).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.name").alias("lang_pred"),
        F.col("language.probability").alias("score"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("overlap.item_ids").cast("array<string>"))
    return with_overlap(docs, benchmark).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        _sha256(F.array_join(item_ids, ",")).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-masked text parsed back from the output.

    Hashing needs the full text in one row, so the few multi-part conversations are aggregated first. Single-part
    conversations are hashed without another shuffle.
    """
    key = unique_column_name(conversations, "key")
    # Wrap the id in a struct to make the join key null-safe.
    keyed, parts = (
        df.withColumn(key, F.struct("conv_id"))
        for df in (conversations, format_chats(conversations))
    )
    multi_part_keys = KeyList.counted(
        materialize(parts.groupBy(key).count().filter(F.col("count") > 1)), key
    )
    multi_part, single_part = (
        _parse_formatted_chats(df.drop(key))
        for df in (multi_part_keys.matching(keyed), multi_part_keys.others(keyed))
    )

    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "said", "trained")))
    merged = multi_part.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        *(
            F.concat_ws("", sorted_parts[name]).alias(name)
            for name in ("said", "trained")
        ),
    )
    return merged.unionByName(single_part.drop("part")).select(
        "conv_id",
        "n_turns",
        _sha256(F.col("said")).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        _sha256(F.col("trained")).alias("loss_sha256"),
        "formatted_chars",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document mentions a common licence family, along with all licences detected in it."""
    docs = read_table(spark, data_dir, "documents")
    matches = F.col("licenses.matches")
    base_matches = F.filter(matches, lambda match: match["base"])
    return with_licenses(docs, index_licenses(docs)).select(
        "doc_id",
        "licenses.n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        _join_distinct_labels(base_matches["label"]).alias("base_labels"),
        _join_distinct_labels(matches["label"]).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a duplicate of an earlier 20-gram, and hash the remaining words."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "repeats.n_words",
        "repeats.n_removed",
        _sha256(normalized).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    extracted = with_main_text(pages, fit_extraction(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _parse_formatted_chats(conversations: DataFrame) -> DataFrame:
    """Return the turn count, length, full transcript and loss-masked text of each formatted part."""
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return (
        format_chats(conversations)
        .withColumn("turns", parse_turns(F.col("text")))
        .select(
            "conv_id",
            "part",
            F.size("turns").cast("long").alias("n_turns"),
            F.length("text").cast("long").alias("formatted_chars"),
            F.concat_ws("", lines).alias("said"),
            F.concat_ws(
                "", extract_masked_texts(F.col("text"), F.col("loss_spans"))
            ).alias("trained"),
        )
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether doc_id hashes to `fold` out of `of` folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
