"""Store a corpus as a single stream of token ids in Simple-8b encoded binary shards.

The output directory contains `shards/*.s8b` and a Parquet `manifest` listing the shards in stream
order. Each task attempt writes to a unique file name, and Spark commits the manifest rows of only
one attempt, so a lost executor leaves at most an orphaned file.

A shard is a sequence of little-endian 64-bit integers:

    words          the encoded token ids
    blocks         word offset and token offset of each block, plus a final entry for the end
    documents      per document: its id, a validity flag for the id, and its token count
    footer         the word, block and document counts, followed by `MAGIC`
"""

import os
from collections.abc import Iterable, Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexwarden.llm import arrays, simple8b
from indexwarden.llm.documents import doc_id, sanitized_text
from indexwarden.llm.word_encoder import BroadcastTokenizer
from indexwarden.operators.frames import get_shuffle_partitions
from indexwarden.storage import files

MAGIC = int.from_bytes(b"S8BTOK01", "little")

_MANIFEST_SCHEMA = (
    "shard bigint, file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
)
_IDS_PER_READ = 1 << 19


def write_token_files(
    documents: DataFrame, output_dir: str, tokenizer_path: str, eos_id: int
) -> None:
    """Tokenise each document, append `eos_id`, and write shards in id order to a new directory.

    A null or empty text produces only the EOS token. Null ids sort last, ties are broken by text
    hash, and duplicate rows are preserved. Empty input produces an empty manifest. The directory
    must be accessible to executors through `pyarrow.fs`.
    """
    spark = documents.sparkSession
    if files.exists(spark, f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} already holds token files")
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)
    files.make_folder(spark, f"{output_dir}/shards")
    shards_dir = files.qualify_path(spark, f"{output_dir}/shards")

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in arrays.iter_text_slices(batches):
            token_ids, offsets = tokenizer.encoder().encode(
                *arrays.unpack_bytes(batch["text"])
            )
            ids_with_eos = np.insert(token_ids.view(np.uint32), offsets[1:], eos_id)
            yield batch["doc_id"], ids_with_eos, np.diff(offsets) + 1

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = tokenize_batches(batches)
        if first_chunk := next(chunks, None):
            shard_id = TaskContext.get().partitionId()
            file_name = f"{shard_id:06d}-{uuid4().hex[:12]}.s8b"
            stats = _write_shard(
                f"{shards_dir}/{file_name}", chain([first_chunk], chunks)
            )
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_id, "file": file_name, **stats}]
            )

    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    texts = documents.select(
        doc_id(), sanitized_text(), F.xxhash64("text").alias("text_hash")
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: `doc_id`, its `start` offset in the stream, `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers; decode with `numpy.frombuffer(ids, "<u4")`.
    """
    shards_dir = files.qualify_path(spark, f"{input_dir}/shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenShard(f"{shards_dir}/{entry['file']}") as shard:
                yield from shard.documents(entry["start"])

    # The manifest has only one row per shard, so an unpartitioned window is acceptable.
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    entries = manifest.select("file", start_offset.alias("start"))
    entries = entries.repartition(get_shuffle_partitions(entries))
    return entries.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenShard:
    """Random-access reader for a shard file, opened by URI or absolute path."""

    def __init__(self, uri: str) -> None:
        file_system, path = fs.FileSystem.from_uri(uri)
        self._file = file_system.open_input_file(path)
        size = self._file.size() // 8
        n_words, n_blocks, n_documents, magic = (
            self._numbers(size - 4, 4) if size > 4 else [0] * 4
        )
        if magic != MAGIC or size != n_words + 2 * (n_blocks + 1) + 3 * n_documents + 4:
            self._file.close()
            raise ValueError(f"{os.path.basename(path)} is not a whole token shard")
        block_index = self._numbers(n_words, 2 * (n_blocks + 1))
        self._block_words, self._block_ids = block_index.reshape(-1, 2).T.copy()
        doc_index = self._numbers(n_words + len(block_index), 3 * n_documents)
        doc_ids, has_id, self._lengths = doc_index.reshape(-1, 3).T.copy()
        self._doc_ids = pa.array(doc_ids, mask=has_id == 0)

    def __enter__(self) -> "TokenShard":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at shard positions [start, stop), reading only the blocks needed."""
        start_block = np.searchsorted(self._block_ids, start, "right") - 1
        stop_block = np.searchsorted(self._block_ids, min(stop, self._block_ids[-1]))
        start_word, stop_word = self._block_words[[start_block, stop_block]]
        decoded = simple8b.decode(
            self._numbers(start_word, stop_word - start_word).view("<u8")
        )
        return decoded[start - self._block_ids[start_block] :][: stop - start].astype(
            "<u4"
        )

    def documents(self, stream_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches in the `read_token_files` schema, given the shard's stream offset."""
        offsets = arrays.lengths_to_offsets(self._lengths)
        for start, stop in arrays.split_by_size(self._lengths, _IDS_PER_READ):
            id_bytes = self.ids(offsets[start], offsets[stop]).view(np.uint8)
            yield pa.record_batch(
                {
                    "doc_id": self._doc_ids[start:stop],
                    "start": stream_offset + offsets[start:stop],
                    "n_tokens": self._lengths[start:stop],
                    "ids": arrays.pack_bytes(
                        id_bytes, 4 * (offsets[start : stop + 1] - offsets[start])
                    ),
                }
            )

    def _numbers(self, word_offset: int, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(8 * count, 8 * word_offset), "<i8")


def _write_shard(uri: str, chunks: Iterable[tuple]) -> dict[str, int]:
    """Stream (doc ids, token ids, lengths) chunks to a shard, buffering only the two indexes."""
    file_system, path = fs.FileSystem.from_uri(uri)
    block_index = []
    doc_index = []
    n_words = 0
    n_tokens = 0
    with file_system.open_output_stream(path) as out:
        for doc_ids, token_ids, lengths in chunks:
            words, word_offsets = simple8b.encode(token_ids)
            out.write(words.astype("<u8"))
            token_offsets = np.arange(len(word_offsets)) * simple8b.BLOCK_VALUES
            block_index.append(
                np.column_stack([n_words + word_offsets, n_tokens + token_offsets])
            )
            doc_index.append(
                np.column_stack([doc_ids.fill_null(0), doc_ids.is_valid(), lengths])
            )
            n_words, n_tokens = n_words + len(words), n_tokens + len(token_ids)
        n_blocks = sum(map(len, block_index))
        n_documents = sum(map(len, doc_index))
        footer = [n_words, n_blocks, n_documents, MAGIC]
        for section in (*block_index, [n_words, n_tokens], *doc_index, footer):
            out.write(np.asarray(section, "<i8").tobytes())
        return {"n_documents": n_documents, "n_tokens": n_tokens, "n_bytes": out.tell()}
