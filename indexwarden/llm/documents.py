"""Column expressions and helpers shared by the document operators.

A documents table has `doc_id` and `text` columns. Both are nullable and duplicate rows are allowed.
Operators select their input columns first, so extra columns cannot cause name collisions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexwarden.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Config key for the size of Arrow batches sent to Python workers, and a limit suited to text data.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def doc_id() -> Column:
    """Return `doc_id` cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return `text` as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def row_key() -> Column:
    """Return a key that distinguishes rows with duplicate or null ids by their text hash."""
    return F.concat_ws(":", "doc_id", F.hex(F.xxhash64("text")))


def seeded_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1), determined by the seed and columns."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (bits + 0.5) / float(1 << 52)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES` unless the session already sets a limit.

    By default a batch holds up to 64 MB of text, and every task keeps several copies off-heap.
    The setting does not affect results. It is not restored, because DataFrames are evaluated lazily.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def materialize_and_clean_shuffles(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and eagerly delete its upstream shuffle files.

    By default Spark keeps a finished job's shuffle files until the JVM garbage-collects its plan.
    Other threads may see the temporary cleanup setting, but it does not affect their results.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
