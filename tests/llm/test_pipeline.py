"""End-to-end tests for the corpus pipeline. The toxic text and email address are synthetic."""

import hashlib

from pyspark.sql import functions as F

import corpus_pipeline
from indexwarden.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    replace_random_words,
    generate_text,
    words,
)


def write_tables(spark, output_dir, rows):
    documents_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    documents_df.write.parquet(f"{output_dir}/documents.parquet")
    labels_df = documents_df.select(
        "doc_id", F.col("text").contains("idiot").cast("int").alias("toxic")
    )
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_each_stage_produces_expected_output(spark, tmp_path):
    rows = [(n, generate_text(n, 80 + n), f"source{n % 3}") for n in range(60)]
    rows += [
        (100 + n, f"{generate_text(100 + n, 80)} stupid idiot", "source0")
        for n in range(8)
    ]
    rows += [
        (200, rows[1][1], "source1"),
        (201, replace_random_words(rows[50][1], 1, 1), "source2"),
    ]
    rows += [
        (300, "please write to someone@example.com today", "source0"),
        *EDGE_CASE_ROWS,
    ]
    stage_df = input_df = write_tables(spark, tmp_path, rows)
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert stage_df.dtypes == input_df.dtypes
        stage_df = materialize(stage(spark, stage_df, str(tmp_path)), name)
        outputs.append(stage_df.collect())
    filtered, deduplicated, masked, mixed, encoded = outputs

    assert to_multiset(filtered) == to_multiset(
        row for row in input_df.collect() if "idiot" not in (row.text or "")
    )
    assert to_multiset(deduplicated) == to_multiset(
        {row for row in filtered if row.doc_id not in (200, 201)}
    )
    [masked_row] = set(masked) - set(deduplicated)
    assert (masked_row.text, masked_row.n_chars) == (
        "please write to [EMAIL] today",
        29,
    )
    assert len(masked) == len(deduplicated) and set(mixed) <= set(masked)
    n_words_before, n_words_after = (
        sum(len(words(row.text)) for row in output) for output in (masked, mixed)
    )
    assert abs(n_words_after - 1.5 * n_words_before) < 0.01 * n_words_before
    assert to_multiset(
        (row.doc_id, row.decoded_sha256) for row in encoded
    ) == to_multiset(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
