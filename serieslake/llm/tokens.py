"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import DataFrame

from serieslake.llm.batches import (
    lengths_to_bounds,
    lists,
    pack_binary,
    concat_ranges,
    split_batches,
)
from serieslake.llm.columns import prepare_texts
from serieslake.llm.words import compute_random_keys

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, draw bigint"
# Larger slices contain more repeated words, which only need to be encoded once.
_SLICE_BYTES = 8 << 20
# The pattern a byte-level tokenizer uses to split text before applying BPE merges.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Latin, Greek and Cyrillic letters, common punctuation and currency signs: characters whose
# classes are the same in every version of Unicode that a tokenizer library may be built with.
_FAST_PATH_PATTERN = r"^[\t\n\r -~\x{A1}-\x{24F}\x{391}-\x{3A1}\x{3A3}-\x{481}\x{2010}-\x{2027}\x{20AC}]*$"
_ENDS_IN_SPACE = r"[\t-\r\x{1C}-\x{20}\x{85}\p{Z}]$"
_MAX_WORD_BYTES = 256
_WORDS_PER_CALL = 4096


@dataclass(frozen=True)
class Vocabulary:
    """A `tokenizers` JSON definition, serialized with each task, and the end-of-text (EOS) id."""

    definition: str
    end_id: int
    # The narrowest little-endian type that holds every id.
    dtype: np.dtype

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 0) -> Vocabulary:
        """Load a local tokenizer file, by default `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        definition = Path(path).read_text(encoding="utf-8")
        ids = tokenizers.Tokenizer.from_str(definition).get_vocab().values()
        return cls(
            definition,
            end_id,
            np.dtype("<u2" if max(end_id, *ids) < 1 << 16 else "<u4"),
        )


class Encoder:
    """Produces the same ids as `tokenizers` with `add_special_tokens=False`, several times faster.

    A plain byte-level BPE never merges across the space before a word, so texts are split at spaces
    and each distinct word is encoded once, using `tiktoken` where it is guaranteed to match. Other
    tokenizer types, and texts that contain an added token, fall back to encoding the whole text.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._definition = vocabulary.definition
        self._dtype = vocabulary.dtype
        config = json.loads(vocabulary.definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._merger = None
        if ranks := _get_merge_ranks(config):
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_PRETOKENIZER_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, or an empty array for a null text."""
        texts = texts.cast(pa.string()).fill_null("")
        if self._merger is None:
            return [self._whole(text) for text in texts.to_pylist()]
        encoded = self._word_by_word(texts)
        for token in self._added:
            for row in np.flatnonzero(pc.match_substring(texts, token)):
                encoded[row] = self._whole(texts[row].as_py())
        return encoded

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _whole(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, self._dtype
        )

    def _word_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        words, bounds = _split_before_spaces(texts)
        words = words.dictionary_encode()
        ids, starts, lengths = self._distinct_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        indices_per_text = (
            word_indices[start:end] for start, end in zip(bounds, bounds[1:])
        )
        return [
            ids[concat_ranges(starts[indices], lengths[indices])]
            for indices in indices_per_text
        ]

    def _distinct_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode words and return the concatenated ids with each word's offset and token count."""
        byte_lengths = pc.binary_length(words).to_numpy()
        is_fast_path = np.asarray(pc.match_substring_regex(words, _FAST_PATH_PATTERN))
        is_fast_path = is_fast_path & (byte_lengths <= _MAX_WORD_BYTES)
        # These words can be concatenated without changing how any of them is tokenized.
        is_batchable = is_fast_path & np.asarray(pc.starts_with(words, " "))
        is_batchable &= ~np.asarray(pc.match_substring_regex(words, _ENDS_IN_SPACE))
        batched_indices = np.flatnonzero(is_batchable)
        other_indices = np.flatnonzero(~is_batchable)

        call_bounds = np.array(
            [
                0,
                *range(_WORDS_PER_CALL, len(batched_indices), _WORDS_PER_CALL),
                len(batched_indices),
            ]
        )
        joined_words = pc.binary_join(
            lists(words.take(batched_indices), call_bounds), ""
        )
        batched_ids = np.concatenate(
            [self._merged(text.as_py()) for text in joined_words]
        )
        word_bounds = np.searchsorted(
            lengths_to_bounds(self._token_bytes[batched_ids]),
            lengths_to_bounds(byte_lengths[batched_indices]),
        )
        other_ids = [
            self._merged(word) if use_fast_path else self._whole(word)
            for word, use_fast_path in zip(
                words.take(other_indices).to_pylist(), is_fast_path[other_indices]
            )
        ]
        starts, lengths = np.empty((2, len(words)), np.int64)
        lengths[batched_indices], lengths[other_indices] = np.diff(word_bounds), [
            len(ids) for ids in other_ids
        ]
        order = np.concatenate([batched_indices, other_indices])
        starts[order] = lengths_to_bounds(lengths[order])[:-1]
        return np.concatenate([batched_ids, *other_ids]), starts, lengths

    def _merged(self, text: str) -> np.ndarray:
        return self._merger.encode_to_numpy(text, disallowed_special=()).astype(
            self._dtype
        )


def tokenize_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, with_ids: bool = True
) -> DataFrame:
    """Tokenize each document, append the EOS id and split it into pieces of at most `capacity` ids.

    Only longer documents are split, with the remainder in the first piece; nothing is truncated.
    Columns: `doc_id`, zero-based `piece`, `start` within the document, `length`, `ids_crc32` of the
    ids as little-endian 32-bit integers, a random key `draw` and, if `with_ids` is set, `ids` as
    bytes of `vocabulary.dtype`. A null or empty text produces only the EOS id. Every row is treated
    as a separate document, even if it is a duplicate or has a null id.
    """

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pieces in tokenize_batches(batches, vocabulary, capacity):
            yield pieces if with_ids else pieces.drop_columns("ids")

    return prepare_texts(docs).mapInArrow(
        tokenize_partition,
        f"{_PIECE_SCHEMA}, ids binary" if with_ids else _PIECE_SCHEMA,
    )


def tokenize_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield the `tokenize_documents` rows for one partition of `prepare_texts` output."""
    encoder = None
    eos = np.array([vocabulary.end_id], vocabulary.dtype)
    for docs in split_batches(batches, _SLICE_BYTES):
        encoder = encoder or Encoder(vocabulary)
        encoded = encoder.encode(docs["text"])
        ids = np.concatenate([part for text_ids in encoded for part in (text_ids, eos)])
        doc_lengths = np.array([len(text_ids) + 1 for text_ids in encoded])
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        bounds = lengths_to_bounds(lengths)
        checksums = np.array(
            [
                zlib.crc32(piece_ids.astype("<u4"))
                for piece_ids in np.split(ids, bounds[1:-1])
            ]
        )
        doc_ids = docs["doc_id"].take(doc_indices)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids_crc32": checksums,
                "draw": compute_random_keys(
                    doc_ids,
                    checksums + (piece_indices << 32),
                    docs["serial"].take(doc_indices),
                ),
                "ids": pack_binary(ids, bounds),
            }
        )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space followed by a visible character; return words and per-text bounds."""
    text_bounds = lengths_to_bounds(pc.binary_length(texts).to_numpy())
    buffer = pa.concat_arrays([texts, pa.array([" "])]).buffers()[2]
    data = np.frombuffer(buffer, np.uint8, text_bounds[-1] + 1)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    # In UTF-8, every whitespace character starts with one of these bytes.
    may_be_space = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
    is_boundary = np.zeros(len(data), bool)
    is_boundary[text_bounds] = True
    is_boundary[spaces[~may_be_space[data[spaces + 1]] & ~is_boundary[spaces + 1]]] = (
        True
    )
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets), buffer]
    )
    return words, np.searchsorted(offsets, text_bounds)


def _get_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel"):
        return None
    if config["normalizer"] or any(model.get(option) for option in unsupported_options):
        return None
    if pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True):
        return None
    # Byte-level vocabularies map printable bytes to themselves and the rest to code points from 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    codepoint_to_byte = {byte: byte for byte in printable} | dict(
        enumerate(non_printable, start=256)
    )
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    tokens = [*map(chr, codepoint_to_byte), *merged]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return dict(
        zip(
            (token.translate(codepoint_to_byte).encode("latin-1") for token in tokens),
            ids,
        )
    )
