"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the dataset directory. Every stage but the last preserves the schema of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from wardtally.llm import bpe
from wardtally.llm.frames import store
from wardtally.llm.kneser_ney import train_language_model
from wardtally.llm.line_dedup import deduplicate_lines
from wardtally.llm.minhash_dedup import MinHashConfig, drop_near_duplicates
from wardtally.llm.mixing import plan_mix, explode_copies, round_robin_weights
from wardtally.llm.quality import classify_quality, filter_trusted_documents
from wardtally.llm.queries import SOURCE_WEIGHTS, read_table, load_standard_vocabulary


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those whose perplexity is an outlier for their language."""
    model = train_language_model(
        filter_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    )
    return (
        classify_quality(_with_original_row(docs, "lang"), model)
        .filter("kept")
        .select("original.*")
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left blank as a result."""
    deduped_df = deduplicate_lines(_with_original_row(docs))
    updated_row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", length("text").cast("long"))
    filtered_df = deduped_df.filter("lines_kept > 0 OR lines_removed = 0")
    return filtered_df.select(updated_row.alias("shortened")).select("shortened.*")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, MinHashConfig(threshold=0.8, shingle_words=5))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match each source's target weight."""
    plan_df = plan_mix(
        _with_original_row(docs, "source"), round_robin_weights(docs, SOURCE_WEIGHTS)
    )
    return explode_copies(plan_df).select("original.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and verify the round trip. Null text yields no tokens."""
    encoded_df = bpe.encode(docs, load_standard_vocabulary(), verify=True)
    token_count = size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "lang", "source", "token_ids", token_count, "round_trips"
    )


PIPELINE_STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("mix_sources", mix_sources),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents. Each writes Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _with_original_row(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's inputs, plus the full row as a struct so outputs cannot overwrite it."""
    return docs.select("doc_id", "text", *extra_columns, struct("*").alias("original"))
