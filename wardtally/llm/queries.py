"""Corpus operators with production settings, exposed as functions of ``(spark, data_dir)``.

A dataset directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``embeddings`` (vec_id, embedding, label), each as ``<name>.parquet``. Each
query processes its full table and returns a result for every row; large outputs are hashed.
"""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, length, lit, sha2

from wardtally.llm import bpe
from wardtally.llm.embedding_dedup import find_near_duplicate_vectors
from wardtally.llm.fingerprints import add_fingerprint
from wardtally.llm.frames import text_bytes
from wardtally.llm.kneser_ney import train_language_model
from wardtally.llm.line_dedup import deduplicate_lines
from wardtally.llm.minhash_dedup import MinHashConfig, find_near_duplicates
from wardtally.llm.mixing import plan_mix, round_robin_weights
from wardtally.llm.quality import classify_quality, filter_trusted_documents
from wardtally.llm.sharding import assign_shards
from wardtally.llm.suffix_dedup import remove_repeated_passages
from wardtally.llm.toxicity import score_toxicity, train_toxicity_model

SOURCE_WEIGHTS = (5, 2, 1)
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a dataset directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,000-token vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.read_vocabulary(os.path.join(directory, RANK_FILE))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with round-robin source weights of 5, 2 and 1."""
    documents = read_table(spark, data_dir, "documents")
    mix_plan = plan_mix(documents, round_robin_weights(documents, SOURCE_WEIGHTS))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the documents' labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label embeddings with cosine similarity >= 0.98; return link counts and components."""
    components = find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and ``kept`` flag, using a model of the trusted documents."""
    documents = read_table(spark, data_dir, "documents")
    trusted = filter_trusted_documents(documents, read_table(spark, data_dir, "labels"))
    classified = classify_quality(documents, train_language_model(trusted))
    return classified.select(
        "doc_id", "lang", "perplexity", "min_perplexity", "max_perplexity", "kept"
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines of each text that are within edit distance 2 of an earlier line."""
    cleaned = deduplicate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "lines_kept", "lines_removed")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = load_standard_vocabulary()
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256_of_ids(col("token_ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of roughly equal byte size."""
    return assign_shards(read_table(spark, data_dir, "documents"), 8).select(
        "doc_id",
        "size",
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte window found in an earlier document and return per-document stats."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_length=50
    )
    size = length(text_bytes()).cast("long")
    return cleaned.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - length("remaining")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint for comparison with external texts."""
    return add_fingerprint(read_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by Jaccard similarity >= 0.85 on 5-word shingles."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashConfig(threshold=0.85)
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def _sha256_of_ids(ids: Column) -> Column:
    """Compute the SHA-256 digest of token ids encoded as little-endian unsigned 32-bit integers."""

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<u4")
        offsets = id_lists.offsets.to_pylist()
        hashes = (hashlib.sha256(values[a:b]) for a, b in zip(offsets, offsets[1:]))
        return pa.array([digest.hexdigest() for digest in hashes], pa.string())

    return hash_token_ids(ids)
