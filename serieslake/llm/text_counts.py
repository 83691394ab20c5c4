"""Text statistics used for quality filtering."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from serieslake.llm.batches import segment_sums, make_text_udf
from serieslake.llm.words import (
    Spans,
    TextBlock,
    byte_class,
    mix,
    window_hashes,
    window_starts,
)

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_dup_line_words",
    "n_capitals",
    "n_punctuation",
)

_SYMBOLS = byte_class("#*$%&|<>")
_CAPITALS = byte_class(string.ascii_uppercase)
_PUNCTUATION = byte_class(string.punctuation)
_REPEAT_WIDTH = 3


def text_counts(text: Column) -> Column:
    """Return a struct of `COUNT_FIELDS`, all zero for null text. Words split on ASCII whitespace.

    - `word_chars`: code points in words.
    - `n_symbols`, `n_capitals`, `n_punctuation`: characters in `#*$%&|<>`, A to Z, and ASCII
      punctuation, respectively.
    - `n_dup_lines`, `n_dup_line_words`: non-blank lines that duplicate an earlier line, and the
      words in those lines.
    - `n_repeat_words`: words covered by a repeated trigram, including its first occurrence.
    """
    fields = ", ".join(f"{name}: bigint" for name in COUNT_FIELDS)
    return make_text_udf(_compute_counts, f"struct<{fields}>")(text)


def _compute_counts(texts: pa.Array) -> pa.Array:
    block = TextBlock(texts)
    words, lines = block.words(), block.lines()

    def count_chars(byte_table: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(block.mask(byte_table)), block.bounds)
        )

    whitespace_counts = (
        np.diff(block.bounds)
        - 1
        - segment_sums(words.ends - words.starts, words.bounds)
    )
    words_per_line = np.diff(np.searchsorted(words.starts, lines.ends), prepend=0)
    line_keys = pd.Series(block.hashes(lines) ^ mix(lines.owners))
    is_duplicate = line_keys.duplicated().to_numpy() & (words_per_line > 0)
    counts = {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).fill_null(0).to_numpy() - whitespace_counts,
        "n_symbols": count_chars(_SYMBOLS),
        "n_dup_lines": segment_sums(is_duplicate, lines.bounds),
        "n_repeat_words": segment_sums(_is_repeated(block, words), words.bounds),
        "n_dup_line_words": segment_sums(words_per_line * is_duplicate, lines.bounds),
        "n_capitals": count_chars(_CAPITALS),
        "n_punctuation": count_chars(_PUNCTUATION),
    }
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _is_repeated(block: TextBlock, words: Spans) -> np.ndarray:
    starts = window_starts(words, _REPEAT_WIDTH)
    keys = window_hashes(block.hashes(words), _REPEAT_WIDTH) + words.owners.astype(
        np.uint64
    )
    starts = starts[pd.Series(keys[starts]).duplicated(keep=False).to_numpy()]
    is_covered = np.zeros(len(keys), bool)
    for offset in range(_REPEAT_WIDTH):
        is_covered[starts + offset] = True
    return is_covered
