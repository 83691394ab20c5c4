"""Learn word stems that distinguish one class of texts from another.

In an inflected language, each form of an insult is too rare to be significant in a small labelled
set, and many forms never appear at all. Grouping forms by byte prefix makes them significant and
also matches unseen forms. No language-specific rules are used.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from serieslake.llm.leaning import (
    count_independent_occurrences,
    is_class_dominant,
    significance_margins,
)
from serieslake.llm.words import PREFIX_BYTES, NOT_SPACE_OR_PUNCTUATION, TextBlock, mix

_WORD_DTYPE = np.dtype([("hash", np.uint64), ("head", np.uint64)])
_MIN_STEM_BYTES = 3
# A stem's support is capped at this many occurrences per text.
_FORMS_PER_TEXT = 4
# A stem's forms are hashed into this many codes, so two different forms usually stay distinct.
_CODES_PER_STEM = 6


def split_words(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's words as `hash` and `head` (prefix), ignoring case and ASCII punctuation."""
    block = TextBlock(pc.utf8_lower(texts))
    spans = block.words(NOT_SPACE_OR_PUNCTUATION)
    words = np.empty(len(spans.starts), _WORD_DTYPE)
    words["hash"], words["head"] = block.hashes(spans), block.heads(spans)
    return np.split(words, spans.bounds[1:])[:-1]


@dataclass(frozen=True)
class Stems:
    """Stems as ranges of word prefixes. `bounds` holds each start and end, in ascending order."""

    bounds: np.ndarray

    @classmethod
    def learn(
        cls, target_texts: Sequence[np.ndarray], other_texts: Sequence[np.ndarray]
    ) -> Stems:
        """Learn stems typical of the tokenized target texts. Of nested stems, keep the most significant."""
        candidates = (
            _find_discriminative_stems(target_texts, other_texts)
            if target_texts and other_texts
            else []
        )
        selected: list[tuple[int, int]] = []
        for _, _, start, end in sorted(candidates, reverse=True):
            if all(end <= low or high <= start for low, high in selected):
                selected.append((start, end))
        return cls(np.array(sorted(selected), np.uint64).ravel())

    @property
    def codes(self) -> np.ndarray:
        """All codes that `encode` can assign to words that match a stem."""
        return mix(np.arange(len(self.bounds) // 2 * _CODES_PER_STEM))

    def encode(self, words: np.ndarray) -> np.ndarray:
        """Map each word to one of its stem's codes, or to its hash if no stem matches."""
        positions = np.searchsorted(self.bounds, words["head"], side="right")
        codes = words["hash"].copy()
        matched_indices = np.flatnonzero(positions & 1)
        stem_ids = positions[matched_indices].astype(np.uint64) // 2
        codes[matched_indices] = mix(
            stem_ids * _CODES_PER_STEM + codes[matched_indices] % _CODES_PER_STEM
        )
        return codes


def _find_discriminative_stems(
    target_texts: Sequence[np.ndarray], other_texts: Sequence[np.ndarray]
) -> Iterator[tuple[float, int, int, int]]:
    """Yield (margin, length, start, end) for stems significantly overrepresented in the target class.

    Each stem's support excludes its most frequent form and one text, so that a single insult or
    outlier text cannot flag every word with the same prefix.
    """
    target_counts = _count_occurrences_by_prefix(target_texts)
    other_counts = _count_occurrences_by_prefix(other_texts)
    target_fraction = target_counts.sum() / (target_counts.sum() + other_counts.sum())
    for length in range(_MIN_STEM_BYTES, PREFIX_BYTES + 1):
        width = 256 ** (PREFIX_BYTES - length)
        forms_by_stem = target_counts.groupby(target_counts.index // width)
        text_stems = np.concatenate(
            [pd.unique(text["head"] // width) for text in target_texts]
        )
        max_support = _FORMS_PER_TEXT * (
            pd.Series(text_stems).value_counts().sort_index() - 1
        )
        support = np.minimum(forms_by_stem.sum() - forms_by_stem.max(), max_support)
        other_stem_counts = other_counts.groupby(other_counts.index // width).sum()
        margins = significance_margins(
            support[support > 0], other_stem_counts, target_fraction
        )
        is_dominant = is_class_dominant(
            forms_by_stem.sum().loc[margins.index], other_stem_counts
        )
        for stem, margin in margins[(margins > 0) & is_dominant].items():
            yield margin, length, stem * width, (stem + 1) * width


def _count_occurrences_by_prefix(texts: Sequence[np.ndarray]) -> pd.Series:
    """Count the independent occurrences of each distinct word, indexed by its prefix."""
    counts = count_independent_occurrences([text["hash"] for text in texts])
    prefixes = np.empty(len(counts), np.uint64)
    for text in texts:
        prefixes[counts.index.get_indexer(text["hash"])] = text["head"]
    return counts.set_axis(prefixes)
