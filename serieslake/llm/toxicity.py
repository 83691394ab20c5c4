"""Score toxicity by compression distance.

One Zstandard dictionary is trained on toxic documents and one on non-toxic ones. Every window of a
text is compressed with both. The bytes saved by the toxic dictionary, in the most toxic span and
across the whole text, are converted to a probability that is calibrated on labelled documents
using out-of-fold features. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.llm.batches import split_batches, make_text_udf
from serieslake.llm.calibration import fit_logistic, sigmoid
from serieslake.llm.columns import row_struct
from serieslake.llm.compression import DictionaryPair
from serieslake.llm.sampling import sample_values
from serieslake.llm.stems import split_words
from serieslake.operators.ranking import get_first_per_group
from serieslake.operators.staging import staged

_WINDOWS_PER_SPAN = 3
_CALIBRATION_FOLDS = 4
_FEATURE_NAMES = ("constant", "worst_stretch", "whole_text", "windows")


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries and calibration coefficients. Picklable and usable on any corpus.

    A score depends only on the text, which is never truncated. Null and empty texts score like any
    text with no byte savings. Duplicate rows and rows with a null id are each scored. Other columns
    may have any name. Empty input produces an empty result.
    """

    dictionaries: DictionaryPair
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows_per_class: int = 5000,
        max_bytes_per_class: int = 8 << 20,
    ) -> ToxicityModel:
        """Fit the model on the `docs` whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

        Whole texts are randomly sampled within both limits and reweighted to the true class
        proportions. An id with conflicting labels counts as toxic, null labels are ignored, and
        duplicates count once. With no toxic examples, every score is below 0.5.
        """
        labels = labels.filter(F.isnotnull("toxic")).groupBy("doc_id")
        labels = labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        labels = labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        class_counts = dict(labels.groupBy("toxic").count().collect())

        def sample_ids(label: bool) -> DataFrame:
            class_df = labels.filter(F.col("toxic") == label)
            ids_df = sample_values(
                class_df, "doc_id", max_rows_per_class, class_counts.get(label, 0)
            )
            return ids_df.withColumn("toxic", F.lit(label))

        sample = _sample_texts_by_class(
            docs, sample_ids(True).union(sample_ids(False)), max_bytes_per_class
        )
        return cls.fit_sample(sample, class_counts)

    @classmethod
    def fit_sample(
        cls, sample: pa.Table, class_counts: Mapping[bool, int]
    ) -> ToxicityModel:
        """Fit on an in-memory sample of `text` and `toxic`, given the population's `class_counts`."""
        texts = [
            text
            for batch in split_batches(sample.to_batches())
            for text in split_words(batch["text"])
        ]
        is_toxic = np.array(sample["toxic"].to_pylist(), bool)

        folds = np.arange(len(texts)) % _CALIBRATION_FOLDS
        features = np.zeros((len(texts), len(_FEATURE_NAMES)))
        for fold in range(_CALIBRATION_FOLDS):
            train_rows, held_out_rows = np.flatnonzero(folds != fold), np.flatnonzero(
                folds == fold
            )
            fold_dictionaries = DictionaryPair.train(
                [texts[row] for row in train_rows], is_toxic[train_rows]
            )
            features[held_out_rows] = _extract_features(
                fold_dictionaries, [texts[row] for row in held_out_rows]
            )
        priors = np.where(
            is_toxic, class_counts.get(True, 0), class_counts.get(False, 0)
        ) / sum(class_counts.values())
        weights = (
            priors
            * len(is_toxic)
            / np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
        )

        # Add an empty text as a negative example: text without words is non-toxic regardless of labels.
        dictionaries = DictionaryPair.train(texts, is_toxic)
        features = np.vstack(
            [features, _extract_features(dictionaries, split_words(pa.array([""])))]
        )
        return cls(
            dictionaries,
            fit_logistic(features, np.append(is_toxic, 0), np.append(weights, 1)),
        )

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            features = _extract_features(self.dictionaries, split_words(texts))
            return pa.array(sigmoid((features * self.coefficients).sum(axis=1)))

        return make_text_udf(predict_proba, "double")(text)

    def keep_ordinary(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        scored_df = docs.select(row_struct(), self.score(F.col("text")).alias("score"))
        return scored_df.filter(F.col("score") < threshold).select("row.*")


def _sample_texts_by_class(
    docs: DataFrame, ids_df: DataFrame, max_bytes: int
) -> pa.Table:
    """Sample up to `max_bytes` of distinct texts per class for a small `ids_df`, sorted by class and hash."""
    texts_df = docs.select("doc_id", "text").filter(F.octet_length("text") <= max_bytes)
    one_per_id_df = get_first_per_group(
        texts_df.join(F.broadcast(ids_df), "doc_id"), ["doc_id"], [F.col("text")]
    )
    distinct_df = one_per_id_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
    with staged(
        distinct_df.withColumn("draw", F.xxhash64("text")), "labelled-texts"
    ) as hashed_df:
        remaining_bytes = {True: max_bytes, False: max_bytes}
        hash_cutoffs = {}
        sizes_df = hashed_df.select("draw", "toxic", F.octet_length("text"))
        for text_hash, is_toxic, size in sorted(sizes_df.collect()):
            remaining_bytes[is_toxic] -= size
            if remaining_bytes[is_toxic] >= 0:
                hash_cutoffs[is_toxic] = text_hash
        cutoff = F.when(F.col("toxic"), hash_cutoffs.get(True)).otherwise(
            hash_cutoffs.get(False)
        )
        sample = hashed_df.filter(F.col("draw") <= cutoff).toArrow()
    return sample.sort_by([("toxic", "ascending"), ("draw", "ascending")])


def _extract_features(
    dictionaries: DictionaryPair, texts: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the log-scaled features of each tokenized text, in `_FEATURE_NAMES` order."""
    raw_features = np.zeros((len(texts), len(_FEATURE_NAMES) - 1))
    span_kernel = np.ones(_WINDOWS_PER_SPAN)
    for row, savings in enumerate(dictionaries.savings(texts)):
        if savings.max(initial=0) > 0:
            raw_features[row] = (
                np.convolve(savings, span_kernel).max(),
                savings[savings > 0].sum(),
                len(savings),
            )
    return np.column_stack([np.ones(len(texts)), np.log1p(np.maximum(raw_features, 0))])
