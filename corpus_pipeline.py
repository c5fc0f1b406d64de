"""Corpus preprocessing: toxicity filtering, document and substring deduplication, decontamination and tokenization.

Every stage takes (spark, docs, sf_dir) and processes all input rows. All stages except the last preserve the input
columns, whatever their names. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.llm.batches import unique_column_name
from priceloom.llm.decontamination import drop_contaminated
from priceloom.llm.queries import read_table, tokenize_documents, train_toxicity_model
from priceloom.llm.simhash import SimHashSettings, drop_near_duplicates
from priceloom.llm.substrings import remove_duplicate_substrings
from priceloom.llm.toxicity import drop_toxic
from priceloom.runtime.scratch import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the smallest id. Rows with a null id are all kept."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=4, max_distance=4))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 20 or more words, keeping the first occurrence, and update n_chars on changed rows.

    Documents that lose all their words are dropped; documents that had no words to begin with are kept.
    """
    stats_col = unique_column_name(docs, "repeats")
    n_removed = F.col(stats_col)["n_removed"]
    n_words = F.col(stats_col)["n_words"]
    deduped_df = remove_duplicate_substrings(docs, output_col=stats_col).filter(
        (n_removed == 0) | (n_removed < n_words)
    )
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars",
            F.when(n_removed > 0, F.length("text")).otherwise(F.col("n_chars")),
        )
    return deduped_df.drop(stats_col)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning doc_id, token_ids, the token count, and hashes of the ids and decoded text."""
    return tokenize_documents(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
