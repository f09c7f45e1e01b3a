"""Corpus preprocessing pipeline: filter, deduplicate, mask PII, mix sources and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus table directory, and consumes
the full output of the previous stage. All but the last return the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexwarden.llm.chunked_bpe import encode_documents
from indexwarden.llm.documents import materialize_and_clean_shuffles
from indexwarden.llm.jaccard_join import deduplicate_documents
from indexwarden.llm.personal_data import fit_span_classifier, mask_personal_data
from indexwarden.llm.queries import BYTE_TOKENIZER_FILE, MIX_CONFIG
from indexwarden.llm.source_mixing import mix_sources
from indexwarden.llm.tables import read_table, read_training_labels
from indexwarden.llm.toxicity import drop_toxic, fit_toxicity
from indexwarden.llm.word_encoder import resolve_tokenizer_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as an empty string."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ID per cluster and all documents with no words."""
    return deduplicate_documents(docs, width=5, threshold=0.8)


def with_personal_data_masked(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No documents are dropped."""
    masked = mask_personal_data(docs, fit_span_classifier(docs))
    return masked.withColumn("n_chars", F.length("text").cast("bigint"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents produce duplicate rows."""
    return mix_sources(docs, MIX_CONFIG)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, token `ids`, a decoded-text digest and `n_tokens`."""
    tokens = encode_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER_FILE))
    return tokens.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", with_personal_data_masked),
    ("source_mix", mixed),
    ("bpe_encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir), name)
    return docs
