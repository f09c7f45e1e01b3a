"""Readers for the corpus tables, and the train/holdout split of their labels.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic)
and `embeddings` (vec_id, embedding), each stored as `NAME.parquet` in the data directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the 20% of ids reserved for model evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").where(~is_held_out())
