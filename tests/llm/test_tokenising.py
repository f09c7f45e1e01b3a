"""Tests for chunked BPE and token files: parity with `tokenizers` and lossless round trips."""

import hashlib
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from indexwarden.llm import queries, simple8b
from indexwarden.llm.arrays import pack_lists, unpack_bytes
from indexwarden.llm.chunked_bpe import (
    ChunkingConfig,
    decode_documents,
    encode_documents,
    build_chunk_cache,
)
from indexwarden.llm.token_files import TokenShard, read_token_files, write_token_files
from indexwarden.llm.word_encoder import (
    BroadcastTokenizer,
    WordEncoder,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
    sample_rows,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0   　​́\x00",
    *"ab's7.,!×÷ÿÞΣİßÉ中あ😀—",
    *[
        "  ",
        "\n\n",
        "'ll",
        "'re",
        " the",
        "ing",
        "2024",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
    ],
]


def reference_token_ids(
    tokenizer_file: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 150)))
        for _ in range(400)
    ]
    texts += [
        f"{generate_text(n, n)} {generate_text(0, 400)}{texts[0]}" for n in range(20)
    ]
    texts += [
        generate_text(2, 250_000),
        generate_text(3, 5_000).replace(" ", ""),
        " " * 3_000,
        "中文字" * 2_000,
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "name", [queries.BYTE_TOKENIZER_FILE, queries.WORD_TOKENIZER_FILE]
)
def test_vectorised_bpe_merges_match_reference_tokenizer(rows, name):
    rng = random.Random(4)
    latin1_chars = [chr(code) for code in (*range(32, 127), *range(160, 256))]
    texts = [text or "" for _, text in rows if len(text or "") < 50_000]
    for alphabet in (latin1_chars, "aab", "eeAÉ  \n.,"):
        texts += [
            "".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(3_000)
        ]
    encoder = WordEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    ids = pack_lists(*encoder.encode(*unpack_bytes(pa.array(texts))))
    assert encoder._merges and ids.to_pylist() == reference_token_ids(name, texts)
    assert encoder.encode(*unpack_bytes(pa.array([""])))[1].tolist() == [0, 0]


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(3), ChunkingConfig(24, max_shared=5)]
)
def test_token_ids_match_reference_regardless_of_chunking(spark, rows, chunking):
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE)
    encoded_rows = encode_documents(
        create_documents_df(spark, rows), tokenizer_path, chunking
    ).collect()
    expected = reference_token_ids(
        queries.BYTE_TOKENIZER_FILE, [text for _, text in rows]
    )
    assert to_multiset(
        (row.doc_id, tuple(row.ids), row.decoded_sha256) for row in encoded_rows
    ) == to_multiset(
        (doc_id, tuple(ids), sha256(text or ""))
        for (doc_id, text), ids in zip(rows, expected)
    )


def test_repeated_passage_yields_same_chunks_at_different_offsets(spark):
    passage = generate_text(0, 3_000)
    documents_df = create_documents_df(
        spark, [(n, f"{generate_text(n, 9 * n)} {passage}") for n in (1, 2, 3)]
    )
    tokenizer = BroadcastTokenizer(
        spark, resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE)
    )
    n_cached_tokens = sum(
        map(
            len,
            build_chunk_cache(documents_df, tokenizer, ChunkingConfig())[
                "ids"
            ].to_pylist(),
        )
    )
    assert n_cached_tokens == pytest.approx(
        len(reference_token_ids(queries.BYTE_TOKENIZER_FILE, [passage])[0]), 0.1
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE)
    rng = random.Random(2)
    id_lists = [
        rng.choices(range(300), k=9) + rng.choices(range(50_257), k=9)
        for _ in range(200)
    ]
    id_lists += [[50_256], [], None]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    decode = Tokenizer.from_file(tokenizer_path).decode
    expected = [decode(ids or [], skip_special_tokens=False) for ids in id_lists]
    assert to_multiset(decode_documents(encoded_df, tokenizer_path)) == to_multiset(
        enumerate(expected)
    )


def test_rejects_cross_word_tokenizer_at_construction(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE))
    tokenizer.normalizer = normalizers.Replace("345 times", "often")
    tokenizer.save(f"{tmp_path}/joining.json")
    with pytest.raises(ValueError, match="across words"):
        BroadcastTokenizer(spark, f"{tmp_path}/joining.json")


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="lossless"):
        encode_documents(
            create_documents_df(spark, []),
            resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE),
        )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=6))
def test_simple8b_round_trip_from_any_block(runs):
    rng = random.Random(3)
    values = [rng.getrandbits(width) for width, length in runs for _ in range(length)]
    words, block_starts = simple8b.encode(np.array(values, np.uint64))
    assert simple8b.decode(words).tolist() == values
    for block, start in enumerate(block_starts):
        assert (
            simple8b.decode(words[start:]).tolist()
            == values[block * simple8b.BLOCK_VALUES :]
        )


@pytest.mark.parametrize(
    "values, n_words",
    [
        ([0] * 120, 1),
        ([1] * 60, 1),
        ([2**15 - 1] * 4, 1),
        ([2**15] * 4, 2),
        ([2**60], 2),
    ],
)
def test_simple8b_uses_densest_selector_and_escapes_wide_values(values, n_words):
    assert len(simple8b.encode(np.array(values, np.uint64))[0]) == n_words


def test_token_files_store_all_tokens_in_doc_id_order(spark, rows, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    output_dir = str(tmp_path / "token files")
    tokenizer_path = resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    write_token_files(
        create_documents_df(spark, rows), output_dir, tokenizer_path, 2**32 - 1
    )
    (tmp_path / "token files/shards/000000-left-by-a-lost-task.s8b").write_bytes(
        b"cut off"
    )
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()

    expected = reference_token_ids(
        queries.WORD_TOKENIZER_FILE, [text for _, text in rows]
    )
    assert to_multiset(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ) == to_multiset(
        (doc_id, *ids, 2**32 - 1) for (doc_id, _), ids in zip(rows, expected)
    )
    doc_ids = [doc_id for doc_id, _ in rows if doc_id is not None]
    assert [row.doc_id for row in stored_rows] == [*sorted(doc_ids), None, None]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, rows), output_dir, tokenizer_path, 1
        )


def test_shard_supports_random_access_and_rejects_truncated_file(spark, tmp_path):
    documents_df = create_documents_df(spark, [(1, generate_text(1, 2_000))])
    write_token_files(
        documents_df,
        str(tmp_path),
        resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE),
        1,
    )
    [shard_path] = tmp_path.glob("shards/*.s8b")
    [ids] = reference_token_ids(queries.WORD_TOKENIZER_FILE, [generate_text(1, 2_000)])
    with TokenShard(str(shard_path)) as shard:
        for start, stop in [(0, 1), (511, 513), (512, 1024), (700, 700), (1500, 10**6)]:
            assert shard.ids(start, stop).tolist() == [*ids, 1][start:stop]
    (tmp_path / "cut.s8b").write_bytes(shard_path.read_bytes()[:-8])
    with pytest.raises(ValueError, match="not a whole token shard"):
        TokenShard(str(tmp_path / "cut.s8b"))


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = create_documents_df(spark, [])
    assert (
        encode_documents(
            empty_df, resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE)
        ).collect()
        == []
    )
    write_token_files(
        empty_df, str(tmp_path), resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE), 1
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_round_trip_queries_on_sample_data(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(sample_rows(sample_dir, "documents", "doc_id", "text"))
    )
    assert to_multiset(queries.bpe_round_trip(spark, sample_dir)) == to_multiset(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in zip(
            doc_ids, texts, reference_token_ids(queries.BYTE_TOKENIZER_FILE, texts)
        )
    )
    ids_with_eos = [
        np.array([*ids, 1], "<u4")
        for ids in reference_token_ids(queries.WORD_TOKENIZER_FILE, texts)
    ]
    starts = np.cumsum([0, *map(len, ids_with_eos)]).tolist()
    assert to_multiset(queries.token_file_round_trip(spark, sample_dir)) == to_multiset(
        zip(doc_ids, starts, map(len, ids_with_eos), map(zlib.crc32, ids_with_eos))
    )
