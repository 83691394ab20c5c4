"""Quality rules with adaptive thresholds per language and source.

Long words are normal in German and symbols are normal in source code, so each signal gets a
quantile sketch per language and source. A document fails if a signal falls outside its group's
Tukey fences. Unlike percentile cutoffs, fences reject nothing in a group without outliers. Small
groups fall back to language-level fences, and rare languages to corpus-level fences; both are
computed by merging the group sketches.

Fences are always anchored at the quartiles, but the interquartile range (IQR) only sets their
margin when it exceeds the signal's `min_spread`, which is rare in prose. All groups in which a
signal's upper quartile is zero therefore share the same cutoff for it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.llm import sketches
from serieslake.llm.columns import row_struct
from serieslake.llm.text_counts import COUNT_FIELDS, text_counts
from serieslake.operators.joins import lookup_join, salted_join
from serieslake.operators.staging import checkpoint, staging_area


@dataclass(frozen=True)
class Signal:
    """A ratio of two `text_counts` fields. High outliers fail, as do low ones if `two_sided`.

    `min_spread` is a floor on the IQR. It applies, for example, to signals that are zero in most
    documents.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The ratio, or null for a text without words."""
        return F.try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", min_spread=0.5, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", min_spread=0.025),
    Signal("punctuation", "n_punctuation", "word_chars", min_spread=0.025),
    Signal("capitals", "n_capitals", "word_chars", min_spread=0.05),
    Signal("duplicate_lines", "n_dup_line_words", "n_words", min_spread=0.1),
    Signal("repeated_words", "n_repeat_words", "n_words", min_spread=0.1),
)


@dataclass(frozen=True)
class QualityRules:
    """Evaluates the quality of documents with `doc_id`, `text`, `lang` and `source` columns.

    In any group, a document fails the base rule if it has fewer than `min_words` words or more than
    `max_repeat_percent` of them in repeated runs; null and empty texts fail. The remaining
    documents feed the sketches, and pass if every signal is within `reach` IQRs of the quartiles,
    inclusive. Texts are never truncated. A null language or source forms its own group, and null
    ids are kept. Duplicate rows are each counted and get the same result. Other columns may have
    any name. Empty input produces an empty result.
    """

    signals: Sequence[Signal] = SIGNALS
    reach: float = 4.0
    min_group_size: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, text counts, `base_failed`, `kept` and `failed` signals."""
        counts_df = checkpoint(self._counted(docs), "text-counts")
        results_df = self._judged(counts_df, self.fences(self._sketch(counts_df)))
        return results_df.select(
            "doc_id", *COUNT_FIELDS, "base_failed", "kept", "failed"
        )

    def keep(self, docs: DataFrame, fences: DataFrame | None = None) -> DataFrame:
        """Return the passing rows unchanged. Texts are read twice to avoid shuffling them.

        With precomputed `fences`, texts are read once, and groups without fences are checked
        against the base rule only.
        """
        fences = self.fences(self.sketch(docs)) if fences is None else fences
        return (
            self._judged(self._counted(docs, row_struct()), fences)
            .filter("kept")
            .select("row.*")
        )

    def sketch(self, docs: DataFrame) -> DataFrame:
        """Build a sketch per `lang`, `source` and `signal`. Results can be unioned across corpora."""
        return self._sketch(self._counted(docs))

    def fences(self, sketch_df: DataFrame) -> DataFrame:
        """Compute the `<signal>_low` and `<signal>_high` bounds per `lang` and `source`."""
        with staging_area(sketch_df.sparkSession, "sketches") as stage:
            sketch_df = stage(
                sketch_df.withColumn("language", _null_safe_join_key("lang"))
            )
            group_quartiles = stage(
                _compute_quartiles(sketch_df, ["lang", "source", "language"], "own")
            )
            language_quartiles = _compute_quartiles(
                sketch_df, ["language"], "of_language"
            )
            # Safe to broadcast: one row per signal.
            corpus_quartiles = F.broadcast(
                _compute_quartiles(sketch_df, [], "of_corpus")
            )
            joined = salted_join(
                group_quartiles, language_quartiles, ["language", "signal"], ["source"]
            )
            eligible_quartiles = [
                F.when(F.col(f"{level}.count") >= self.min_group_size, F.col(level))
                for level in ("own", "of_language")
            ]
            quartiles = F.coalesce(*eligible_quartiles, F.col("of_corpus"))
            bounds = [
                bound
                for signal in self.signals
                for bound in self._limits(signal, quartiles)
            ]
            fences = (
                joined.join(corpus_quartiles, "signal")
                .groupBy("lang", "source")
                .agg(*bounds)
            )
            return checkpoint(fences, "fences")

    def _limits(self, signal: Signal, quartiles: Column) -> list[Column]:
        lower = quartiles["lower"]
        upper = quartiles["upper"]
        margin = self.reach * F.greatest(upper - lower, F.lit(signal.min_spread))
        bounds = {
            "low": lower - margin if signal.two_sided else F.lit(0.0),
            "high": upper + margin,
        }
        return [
            F.max(F.when(F.col("signal") == signal.name, bound)).alias(
                f"{signal.name}_{side}"
            )
            for side, bound in bounds.items()
        ]

    def _counted(self, docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
        counts = text_counts(F.col("text")).alias("counts")
        counts_df = docs.select(*passthrough_cols, "doc_id", "lang", "source", counts)
        n_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        return (
            counts_df.select("*", "counts.*")
            .drop("counts")
            .withColumn("base_failed", (n_words < self.min_words) | is_repetitive)
        )

    def _sketch(self, counts_df: DataFrame) -> DataFrame:
        signal_cols = [signal.value.alias(signal.name) for signal in self.signals]
        signals_df = counts_df.filter(~F.col("base_failed")).select(
            "lang", "source", *signal_cols
        )
        signals_df = signals_df.unpivot(["lang", "source"], None, "signal", "value")
        return sketches.sketch(signals_df, ["lang", "source", "signal"], F.col("value"))

    def _judged(self, counts_df: DataFrame, fences: DataFrame) -> DataFrame:
        def flag_outlier(signal: Signal) -> Column:
            low = F.col(f"{signal.name}_low")
            high = F.col(f"{signal.name}_high")
            return F.when(~signal.value.between(low, high), signal.name)

        join_key = _null_safe_join_key("lang", "source")
        fences = fences.withColumn("group", join_key).drop("lang", "source")
        return (
            lookup_join(
                counts_df.withColumn("group", join_key),
                fences,
                ["group"],
                salt_by=["doc_id"],
            )
            .withColumn("failed", F.concat_ws(",", *map(flag_outlier, self.signals)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("failed") == ""))
        )


def _compute_quartiles(
    sketch_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    keys = [*keys, "signal"]
    quartiles = sketches.estimate_quantiles(
        sketches.merge(sketch_df, keys), keys, {"lower": 0.25, "upper": 0.75}
    )
    return quartiles.select(
        *keys, F.struct("count", "lower", "upper").alias(output_col)
    )


def _null_safe_join_key(*columns: str) -> Column:
    """Hash the columns into a fixed-width join key that treats null as a distinct value."""
    return F.xxhash64(F.to_json(F.struct(*columns)))
