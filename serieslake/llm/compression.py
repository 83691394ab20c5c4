"""Score text by its difference in compressed size under two per-class Zstandard dictionaries.

On raw bytes, incidental substring matches affect a window's size difference more than a single
insult does. Each word is therefore first encoded as eight bytes, so that only whole words match,
or forms of a stem that is typical of the positive class. Each dictionary is trained on its class's
texts, excluding words that are similarly frequent in both classes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard

from serieslake.llm.leaning import (
    count_independent_occurrences,
    select_discriminative_words,
    select_class_keywords,
)
from serieslake.llm.stems import Stems

WINDOW_WORDS = 64
DICTIONARY_BYTES = 64 << 10

_CODE_BYTES = 8
# Dictionary training fails with fewer samples.
_MIN_SAMPLES = 16
# Compressed sizes can differ by this many bytes from bit rounding alone.
_ROUNDING_BYTES = 2
# Padding makes every window compressible; one that compresses poorly would be stored raw.
_END_PADDING = bytes(64)


@dataclass(frozen=True)
class DictionaryPair:
    """Dictionaries for the positive and negative classes, and the stems used to encode words."""

    positive: bytes
    negative: bytes
    stems: Stems

    @classmethod
    def train(cls, texts: Sequence[np.ndarray], labels: np.ndarray) -> DictionaryPair:
        """Train on tokenized texts. Both dictionaries are empty if either class has no words."""
        positive, negative = (
            [
                text
                for text, label in zip(texts, labels)
                if label == class_label and len(text)
            ]
            for class_label in (True, False)
        )
        stems = Stems.learn(positive, negative)
        if not (positive and negative):
            return cls(b"", b"", stems)
        positive, negative = (
            list(map(stems.encode, corpus)) for corpus in (positive, negative)
        )
        pos_counts = count_independent_occurrences(positive)
        neg_counts = count_independent_occurrences(negative)
        return cls(
            _train_dictionary(
                positive,
                select_class_keywords(positive, pos_counts, neg_counts).union(
                    stems.codes
                ),
            ),
            _train_dictionary(
                negative, select_discriminative_words(neg_counts, pos_counts)
            ),
            stems,
        )

    def savings(self, texts: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the per-window bytes saved by the positive dictionary for each tokenized text."""
        compress_pos = _make_compressor(self.positive)
        compress_neg = _make_compressor(self.negative)
        size = WINDOW_WORDS * _CODE_BYTES

        def compute_window_savings(data: bytes) -> np.ndarray:
            windows = (
                data[i : i + size] + _END_PADDING for i in range(0, len(data), size)
            )
            bytes_saved = np.array(
                [len(compress_neg(w)) - len(compress_pos(w)) for w in windows]
            )
            return bytes_saved * (np.abs(bytes_saved) > _ROUNDING_BYTES)

        return [
            compute_window_savings(self.stems.encode(text).tobytes()) for text in texts
        ]


def _train_dictionary(texts: Sequence[np.ndarray], vocabulary: pd.Index) -> bytes:
    samples = [text[vocabulary.get_indexer(text) >= 0].tobytes() for text in texts]
    samples = [sample for sample in samples if sample]
    if not samples:
        return b""
    samples *= -(-_MIN_SAMPLES // len(samples))
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES,
        samples,
        k=4 * _CODE_BYTES,
        d=_CODE_BYTES,
        split_point=1.0,
        dict_id=1,
    )
    return dictionary.as_bytes()


def _make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    # Load the dictionary as raw content so both compressors encode unmatched data the same way.
    dict_data = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_DFAST,
        min_match=4,
        hash_log=17,
        chain_log=17,
        window_log=17,
    )
    return zstandard.ZstdCompressor(
        dict_data=dict_data, compression_params=params
    ).compress
