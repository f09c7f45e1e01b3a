"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

Large operator outputs are returned as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexwarden.llm.chunked_bpe import encode_documents
from indexwarden.llm.graph_search import build_index, search_with_recall
from indexwarden.llm.importance_resampling import resample
from indexwarden.llm.jaccard_join import cluster_similar_documents
from indexwarden.llm.neighbour_descent import cluster_near_duplicate_vectors
from indexwarden.llm.personal_data import find_personal_data, fit_span_classifier
from indexwarden.llm.personal_data_labelers import BASE_KIND_PATTERNS
from indexwarden.llm.ranking import sample_by_hash
from indexwarden.llm.repeated_passages import remove_duplicate_substrings
from indexwarden.llm.source_mixing import MixConfig, plan_mix
from indexwarden.llm.tables import is_held_out, read_table, read_training_labels
from indexwarden.llm.token_files import read_token_files, write_token_files
from indexwarden.llm.toxicity import fit_toxicity, score_documents
from indexwarden.llm.word_encoder import resolve_tokenizer_path
from indexwarden.storage.scratch import resolve_output_folder

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 1

MIX_CONFIG = MixConfig(weights=(3, 1, 2), total_share=1.5, max_passes=2)


def quality_resampling(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.85,
    max_target_documents: int = 1_000_000,
) -> DataFrame:
    """Sample a fraction of the documents, weighted by similarity to those labelled high quality.

    The target model is fitted on at most `max_target_documents` of the latter, sampled by hash.
    """
    documents = read_table(spark, data_dir, "documents")
    target_ids = (
        read_training_labels(spark, data_dir)
        .where("quality = 1")
        .select("doc_id")
        .distinct()
    )
    target_ids = sample_by_hash(target_ids, "doc_id", max_target_documents)
    return resample(
        documents,
        documents.join(F.broadcast(target_ids), "doc_id", "left_semi"),
        fraction,
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return cluster_similar_documents(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a mix 1.5 times the corpus size."""
    return plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG).drop(
        "row_key"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9 and keep one per cluster."""
    return cluster_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return encode_documents(
        documents, resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir)
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        "decoded_sha256",
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's position and checksum."""
    output_dir = resolve_output_folder(spark, out_dir)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path,
        EOD_TOKEN_ID,
    )
    tokenized = read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts per base kind and a digest of base spans."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    documents = read_table(spark, data_dir, "documents")
    return find_personal_data(documents, fit_span_classifier(documents)).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in BASE_KIND_PATTERNS],
        F.sha2(
            serialize_spans(F.filter("spans", lambda span: span["is_base"])), 256
        ).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, read_training_labels(spark, data_dir))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % 50 == 0)
    return search_with_recall(build_index(embeddings), queries, k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all copies of duplicate substrings of 200+ bytes."""
    documents = read_table(spark, data_dir, "documents")
    return remove_duplicate_substrings(
        documents, min_bytes=200, keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_in_later_copies",
    )
