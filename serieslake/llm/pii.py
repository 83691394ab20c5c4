"""PII detection and redaction using gradient boosting over candidate spans.

High-recall patterns generate overlapping candidate spans. Boosted trees score each span on its
format and context, and a per-kind threshold, calibrated on held-out examples, selects the spans to
redact. Well-formed email and IP addresses, card numbers and international phone numbers are *base*
spans and are redacted regardless of their score. Detection requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from serieslake.llm.batches import make_text_udf
from serieslake.llm.boosting import BoostedTrees
from serieslake.llm.calibration import find_best_threshold
from serieslake.llm.pii_candidates import (
    KINDS,
    RE2_HINT,
    Span,
    find_base_spans,
    find_candidate_spans,
    features,
)
from serieslake.llm.pii_examples import Example, generate_synthetic_examples
from serieslake.llm.sampling import sample_values

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
        }
    )
)
_CALIBRATE_EVERY = 4
_MAX_PROSE_BYTES = 4096
_SCORING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with a threshold per PII kind. Picklable and reusable on any corpus.

    Results depend only on the text, so duplicate rows get the same result and other columns are
    ignored. Texts are scanned in full, regardless of length. Null and empty texts have no spans and
    are left unchanged by redaction. Ties on span length and probability are broken alphabetically
    by kind. A model can also be fitted on an empty table.
    """

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: Sequence[Example], false_negative_cost: float = 3.0
    ) -> PiiModel:
        """Train on fully labelled texts. `false_negative_cost` is relative to a false positive."""
        feature_rows, labels, kinds, example_ids = [], [], [], []
        for example_id, (text, true_spans) in enumerate(examples):
            for span in find_candidate_spans(text):
                # Skip sub-spans of true spans: redacting them is harmless, so they add no signal.
                if span in true_spans or not any(
                    _contains_span(outer, span) for outer in true_spans
                ):
                    feature_rows.append(features(text, span))
                    labels.append(span in true_spans)
                    kinds.append(span.kind)
                    example_ids.append(example_id)
        if not feature_rows:
            raise ValueError("The examples hold nothing that looks like personal data.")
        feature_rows, labels, kinds = (
            np.array(feature_rows, float),
            np.array(labels),
            np.array(kinds),
        )
        is_holdout = (np.array(example_ids) - example_ids[0]) % _CALIBRATE_EVERY == 1
        trees = BoostedTrees.fit(feature_rows[~is_holdout], labels[~is_holdout])
        scores, labels, kinds = (
            trees.probabilities(feature_rows[is_holdout]),
            labels[is_holdout],
            kinds[is_holdout],
        )
        thresholds = {
            kind: find_best_threshold(
                scores[kinds == kind], labels[kinds == kind], false_negative_cost
            )
            for kind in KINDS
        }
        return cls(trees, thresholds)

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        n_examples: int = 12_000,
        max_prose_rows: int = 500,
        seed: int = 0,
    ) -> PiiModel:
        """Train without labels by injecting synthetic PII into a random sample of short texts."""
        short_docs = docs.where(F.octet_length("text") <= _MAX_PROSE_BYTES)
        sampled_texts = sample_values(short_docs, "text", max_prose_rows, docs.count())
        return cls.fit(
            generate_synthetic_examples(
                [text for (text,) in sampled_texts.collect()], n_examples, seed
            )
        )

    def spans(self, text: Column) -> Column:
        """Return an array of (`kind`, `start`, `end`, `base`), sorted by start, then `KINDS` order.

        Offsets are zero-based code points, and ends are exclusive. A model-detected span is never
        fully covered by base spans or longer model-detected spans.
        """

        def detect_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self._find(texts), _SPANS_TYPE)

        return make_text_udf(detect_batch, from_arrow_type(_SPANS_TYPE).simpleString())(
            text
        )

    def redact(self, text: Column) -> Column:
        """Replace each group of overlapping spans with its first span's kind, such as `<EMAIL>`."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            texts_with_spans = zip(texts.to_pylist(), self._find(texts))
            return pa.array(
                [
                    text and _redact_spans(text, spans)
                    for text, spans in texts_with_spans
                ],
                pa.string(),
            )

        return make_text_udf(redact_batch, "string")(text)

    def _find(self, texts: pa.Array) -> list[list[tuple]]:
        passes_prefilter = np.asarray(
            pc.match_substring_regex(texts, RE2_HINT).fill_null(False)
        )
        candidate_texts = {
            int(row): texts[row].as_py() for row in np.flatnonzero(passes_prefilter)
        }
        candidates = [
            (row, span)
            for row, text in candidate_texts.items()
            for span in find_candidate_spans(text)
        ]
        accepted = {row: [] for row in candidate_texts}
        for start in range(0, len(candidates), _SCORING_BATCH_SIZE):
            batch = candidates[start : start + _SCORING_BATCH_SIZE]
            feature_rows = np.array(
                [features(candidate_texts[row], span) for row, span in batch], float
            )
            for (row, span), score in zip(
                batch, self.trees.probabilities(feature_rows)
            ):
                if score >= self.thresholds[span.kind]:
                    accepted[row].append((span.start - span.end, -score, span))
        longest_first = {
            row: [entry[-1] for entry in sorted(spans)]
            for row, spans in accepted.items()
        }
        spans_by_row = {
            row: _select_spans(text, longest_first[row])
            for row, text in candidate_texts.items()
        }
        return [spans_by_row.get(row, []) for row in range(len(texts))]


def _select_spans(text: str, accepted: Sequence[Span]) -> list[tuple]:
    """Select all base spans, then each accepted span that covers a new alphanumeric character."""
    covered, selected = bytearray(len(text)), []
    for is_base, spans in ((True, find_base_spans(text)), (False, accepted)):
        for span in spans:
            uncovered_chars = (
                text[idx] for idx in range(span.start, span.end) if not covered[idx]
            )
            if is_base or any(map(str.isalnum, uncovered_chars)):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                selected.append((*span, is_base))
    return sorted(selected, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _redact_spans(text: str, spans: Sequence[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _contains_span(outer: Span, inner: Span) -> bool:
    return outer.start <= inner.start and inner.end <= outer.end
