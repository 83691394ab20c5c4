"""Select words that are significantly overrepresented in one class of texts.

Each text is an array with one 64-bit code per word.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from serieslake.llm.words import window_hashes

# Minimum ratio of relative frequencies between classes for a word to count as overrepresented.
_MIN_RATIO = 4
# Expected number of false positives allowed among words at least as frequent as the one tested.
_EXPECTED_FALSE_POSITIVES = 0.2
_FALLBACK_WORDS = 8


def count_independent_occurrences(texts: Sequence[np.ndarray]) -> pd.Series:
    """Return each word's document frequency, capped by its number of distinct contexts.

    A context is the pair of neighbouring words. This prevents both repetition within a text and
    near-duplicate texts from inflating a word's count.
    """
    words = np.concatenate(texts)
    contexts = pd.Series(np.roll(window_hashes(words, 3), 1))
    context_counts = pd.Series(words[~contexts.duplicated().to_numpy()]).value_counts()
    doc_counts = pd.Series(
        np.concatenate([pd.unique(text) for text in texts])
    ).value_counts()
    return doc_counts.clip(upper=context_counts.reindex(doc_counts.index, fill_value=1))


def select_class_keywords(
    texts: Sequence[np.ndarray], class_counts: pd.Series, other_counts: pd.Series
) -> pd.Index:
    """Select discriminative words for the class, then for its texts that contain none of them.

    The second pass finds keywords of small subgroups, such as insults in a rare language. These
    must occur mostly in the target class, or every word of that language would qualify.
    """
    keywords = select_discriminative_words(class_counts, other_counts)
    unmatched_texts = [text for text in texts if (keywords.get_indexer(text) < 0).all()]
    if not unmatched_texts:
        return keywords
    candidates = select_discriminative_words(
        count_independent_occurrences(unmatched_texts), other_counts, fallback=0
    )
    return keywords.union(
        candidates[is_class_dominant(class_counts.loc[candidates], other_counts)]
    )


def select_discriminative_words(
    class_counts: pd.Series, other_counts: pd.Series, fallback: int = _FALLBACK_WORDS
) -> pd.Index:
    """Return significantly overrepresented words, or the top `fallback` if none is significant."""
    margins = significance_margins(
        class_counts,
        other_counts,
        class_counts.sum() / (class_counts.sum() + other_counts.sum()),
    )
    return margins.nlargest((margins > 0).sum() or fallback).index


def is_class_dominant(class_counts: pd.Series, other_counts: pd.Series) -> pd.Series:
    """Flag the words that have more than two thirds of their occurrences in the target class."""
    return class_counts > 2 * other_counts.reindex(class_counts.index, fill_value=0)


def significance_margins(
    class_counts: pd.Series, other_counts: pd.Series, class_prior: float
) -> pd.Series:
    """Return each overrepresented word's log-likelihood ratio minus its significance threshold.

    `class_prior` is the target class's fraction of all word occurrences.
    """
    counts = pd.concat([class_counts, other_counts], axis=1).fillna(0).sort_index()
    n_class, n_other = counts.to_numpy().T
    total = n_class + n_other

    def compute_llr_term(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return observed * np.log(np.maximum(observed, 1) / expected)

    # By the Chernoff bound, a deviation this large occurs by chance with probability < exp(-llr).
    llr = compute_llr_term(n_class, total * class_prior) + compute_llr_term(
        n_other, total * (1 - class_prior)
    )
    _, frequency_index, n_comparisons = np.unique(
        total, return_inverse=True, return_counts=True
    )
    n_comparisons = np.cumsum(n_comparisons[::-1])[::-1][frequency_index]
    is_overrepresented = (
        n_class * (1 - class_prior) >= _MIN_RATIO * n_other * class_prior
    )
    return pd.Series(
        llr - np.log(n_comparisons / _EXPECTED_FALSE_POSITIVES), counts.index
    )[is_overrepresented]
