"""Tokenise text exactly like the `tokenizers` library, encoding each distinct word once per batch.

A *plain* word is a short run of Latin-1 letters with at most one leading space. Plain words need no
pre-tokenisation, so a vectorised fast path applies the BPE merges to all of them at once, which is
many times faster than calling the library per word. All other words fall back to the library. The
fast path is disabled for a tokenizer if its output differs from the library's on a probe text.
"""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from indexwarden.llm.arrays import lengths_to_offsets, pack_bytes, unpack_bytes
from indexwarden.llm.hashing import is_space
from indexwarden.llm.merges import UNICODE_TO_BYTE, MergeTable

_MAX_PLAIN_BYTES = 32
_WORDS_PER_CALL = 2_000

# Covers the edge cases that tokenizers commonly have special rules for.
_PROBE_TEXT = (
    "It's  a\ttest:\n\n 12,345 times!\r\nÉté \u00a0中文 'll x.y ?\n end, camelCaseWords THE\n"
    "Straße.\nÀ naïve señor, unbelievably antidisestablishmentarian aaaaaaa "
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of byte positions, end included, where splitting leaves the tokens unchanged.

    Boundaries fall at the start and end of each text, and at ASCII whitespace that follows a known
    non-whitespace character (non-ASCII whitespace has lead byte C2, E1, E2 or E3). They also fall
    between a letter and a comma or full stop, and between a single line feed and a letter.
    """
    space_mask = is_space(data)
    letter_mask = _is_letter(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] & ~space_mask[:-1]
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    is_boundary[1:-1] |= is_boundary[:-2] & (data[:-1] == 0x0A) & letter_mask[1:]
    is_boundary[1:-1] |= letter_mask[:-1] & ((data[1:] == 0x2C) | (data[1:] == 0x2E))
    is_boundary[offsets] = True
    return is_boundary


class WordEncoder:
    """Reproduces `Tokenizer.encode(text, add_special_tokens=False)`, with no truncation or padding."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ignores_case = self._library_ids("THE") == self._library_ids("the")
        self._ignores_spaces = not self._library_ids(" ")

        config = json.loads(definition)
        has_added_words = any(
            token["content"].strip().isalpha() for token in config["added_tokens"]
        )
        is_pure_bpe = config["model"].get("merges") and not config["model"].get(
            "ignore_merges"
        )
        self._merges = (
            MergeTable(config["model"]) if is_pure_bpe and not has_added_words else None
        )
        if not self._agrees_on_probe():
            self._merges = None
        if not self._agrees_on_probe():
            raise ValueError(
                "this tokenizer forms tokens across words, which is not supported"
            )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, given as bytes and offsets, into token ids and per-text offsets."""
        boundaries = np.flatnonzero(find_word_boundaries(data, offsets))
        words = pack_bytes(data, boundaries).dictionary_encode()
        plain_mask = _is_plain(words.dictionary) & (self._merges is not None)
        encoded = self._by_library(words.dictionary.filter(~plain_mask))
        if plain_mask.any():
            encoded.append(self._by_merges(words.dictionary.filter(plain_mask)))
        encoded_indices = (
            np.where(
                plain_mask,
                (~plain_mask).sum() + np.cumsum(plain_mask),
                np.cumsum(~plain_mask),
            )
            - 1
        )
        encoded = (
            pa.chunked_array(encoded, pa.binary())
            .combine_chunks()
            .cast(pa.large_binary())
        )
        id_bytes, word_offsets = unpack_bytes(
            encoded.take(encoded_indices[np.asarray(words.indices)])
        )
        return (
            id_bytes.view(np.int32),
            word_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _by_merges(self, words: pa.BinaryArray) -> pa.BinaryArray:
        words = words.view(pa.string())
        words = pc.utf8_lower(words) if self._ignores_case else words
        words = pc.ascii_ltrim(words, " ") if self._ignores_spaces else words
        return _pack_token_ids(*self._merges.encode(*unpack_bytes(words)))

    def _by_library(self, words: pa.BinaryArray) -> list[pa.BinaryArray]:
        chunks = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            texts = words[start : start + _WORDS_PER_CALL].cast(pa.string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            token_ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(token_ids), np.int32)
            chunks.append(
                _pack_token_ids(flat_ids, lengths_to_offsets(list(map(len, token_ids))))
            )
        return chunks

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _agrees_on_probe(self) -> bool:
        token_ids, _ = self.encode(*unpack_bytes(pa.array([_PROBE_TEXT])))
        return token_ids.tolist() == self._library_ids(_PROBE_TEXT)


class BroadcastTokenizer:
    """A tokenizer definition that is read once, broadcast, and parsed only on the executors.

    A single task validates it eagerly, so an unsupported tokenizer fails before any text is read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self._shared: Broadcast = spark.sparkContext.broadcast(
            {"definition": definition}
        )
        single_row = spark.range(1, numPartitions=1)
        validation = single_row.mapInArrow(
            self._try_out, "problem string, pieces array<binary>"
        ).toArrow()
        if error := validation["problem"][0].as_py():
            raise ValueError(error)
        self._pieces = validation["pieces"][0].values

    def encoder(self) -> WordEncoder:
        """Return the encoder, built lazily once per Python worker and reused across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = WordEncoder(state["definition"])
        return state["encoder"]

    def token_bytes(self) -> pa.BinaryArray:
        """Return the byte sequence for each token id of a byte-level tokenizer."""
        if self._pieces is None:
            raise ValueError(
                "only a byte-level tokenizer without a normalizer is lossless"
            )
        return self._pieces

    def _try_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"problem": pa.string(), "pieces": pa.list_(pa.binary())})
        for _ in batches:
            try:
                self.encoder()
                result = {
                    "pieces": _get_lossless_token_bytes(
                        self._shared.value["definition"]
                    )
                }
            except ValueError as error:
                result = {"problem": str(error)}
            yield pa.RecordBatch.from_pylist([result], schema)


def _get_lossless_token_bytes(definition: str) -> list[bytes] | None:
    """Return the bytes for each token id, or None if the tokenizer is not lossless."""
    config = json.loads(definition)
    if (config["decoder"] or {}).get("type") != "ByteLevel" or config["normalizer"]:
        return None
    bytes_by_id = {
        token_id: token.translate(UNICODE_TO_BYTE).encode("latin-1", "replace")
        for token, token_id in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


def _is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes encoding A-Z, a-z or U+00C0-U+00FF, except U+00D7 and U+00F7."""
    letter_mask = (data | 0x20) - np.uint8(0x61) < 26
    is_accented = (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    letter_mask[:-1] |= is_accented
    letter_mask[1:] |= is_accented
    return letter_mask


def _is_plain(words: pa.BinaryArray) -> np.ndarray:
    data, offsets = unpack_bytes(words)
    is_allowed_byte = _is_letter(data)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    is_allowed_byte[starts] |= (data[starts] == 0x20) & (lengths > 1)
    plain_mask = lengths <= _MAX_PLAIN_BYTES
    plain_mask[
        np.searchsorted(offsets, np.flatnonzero(~is_allowed_byte), "right") - 1
    ] = False
    return plain_mask


def _pack_token_ids(token_ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return pack_bytes(token_ids.view(np.uint8), 4 * offsets)
