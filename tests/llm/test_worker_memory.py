"""Tests that Python worker memory does not grow with partition size. Texts are synthetic."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from indexwarden.llm import arrays
from indexwarden.llm.chunked_bpe import encode_documents
from indexwarden.llm.queries import BYTE_TOKENIZER_FILE
from indexwarden.llm.word_encoder import resolve_tokenizer_path
from tests.llm.corpus import create_documents_df

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_encoding_limits_arrow_batch_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    encode_documents(
        create_documents_df(spark, [(1, "one text")]),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
    )
    texts_df = spark.range(2_000, numPartitions=1).select(
        F.repeat(F.lit("word "), 2_000)
    )
    batch_sizes = [
        row.n_bytes
        for row in texts_df.mapInArrow(get_batch_sizes, "n_bytes long").collect()
    ]
    assert sum(batch_sizes) >= 20_000_000 and max(batch_sizes) < 5_000_000


def test_encoding_preserves_configured_arrow_batch_size(spark, configure):
    configure({MAX_BATCH_BYTES_KEY: "1000000"})
    configured_size = spark.conf.get(MAX_BATCH_BYTES_KEY)
    encode_documents(
        create_documents_df(spark, [(1, "one text")]),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
    )
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == configured_size


def test_task_releases_freed_memory_to_os():
    def get_rss_mb() -> float:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            / 1024
        )

    for _ in arrays.iter_text_slices([pa.record_batch({"text": ["one text"]})]):
        retained_arrays = [np.ones(50_000, np.uint8) for _ in range(2_000)][49::50]
        rss_during_task = get_rss_mb()
    assert retained_arrays and get_rss_mb() < rss_during_task - 50
