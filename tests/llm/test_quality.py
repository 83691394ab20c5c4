"""Test that quality rules compute exact counts and apply per-group thresholds."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from serieslake.llm import sketches
from serieslake.llm.quality import QualityRules
from serieslake.llm.text_counts import COUNT_FIELDS
from serieslake.operators import joins
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents, prose
from tests.support.compare import assert_rows_equal


def with_symbols(seed):
    return prose(seed).replace(" ", " && ")


def test_counts_match_brute_force_on_edge_case_rows(spark):
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        counts = brute_force.quality_counts(text)
        failed = counts[0] < 50 or 2 * counts[4] > counts[0]
        expected.append((doc_id, *counts, failed, not failed))
    results = QualityRules().assess(make_edge_case_documents(spark))
    assert_rows_equal(
        results.select("doc_id", *COUNT_FIELDS[:5], "base_failed", "kept"), expected
    )


def test_thresholds_are_computed_per_group(spark):
    normal = [(doc_id, prose(doc_id), "en", "web") for doc_id in range(120)]
    normal += [(doc_id, with_symbols(doc_id), "en", None) for doc_id in range(200, 230)]
    normal += [
        (doc_id, prose(doc_id, syllables=5), "de", "web") for doc_id in range(300, 330)
    ]
    normal += [
        (400, prose(400, syllables=5), "de", "small"),
        (401, prose(401), "rare", "small"),
    ]
    outliers = [
        (500, with_symbols(500), "en", "web"),
        (501, prose(501, syllables=5), "en", "web"),
        (502, prose(502), "de", "small"),
        (503, prose(503).upper(), "rare", "small"),
    ]
    results = QualityRules(min_group_size=25).assess(
        documents(spark, normal + outliers)
    )
    reasons = ["symbols,punctuation", "word_length", "word_length", "capitals"]
    assert_rows_equal(
        results.filter("not kept").select("doc_id", "failed"), enumerate(reasons, 500)
    )


@pytest.mark.parametrize("max_broadcast_rows", [1000, 0])
def test_passing_rows_are_unchanged(spark, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    docs = make_edge_case_documents(spark)
    filtered = QualityRules().keep(docs)
    assert filtered.columns == docs.columns
    assert_rows_equal(filtered, docs.filter("source = 'b' or doc_id < 0"))


def test_merged_sketches_estimate_quantiles_within_error_bound(spark):
    rng = random.Random(0)
    values = [0.0] * 100 + [rng.lognormvariate(0, 3) for _ in range(900)]
    rows = [(0, i % 3, value) for i, value in enumerate(values)]
    rows = spark.createDataFrame(rows, "k int, part int, v double")
    merged = sketches.merge(sketches.sketch(rows, ["k", "part"], F.col("v")), ["k"])
    assert_rows_equal(merged, sketches.sketch(rows, ["k"], F.col("v")))
    quantiles = {"low": 0.05, "middle": 0.5, "high": 0.99}
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    estimates = sketches.estimate_quantiles(merged, ["k"], quantiles).first()
    assert estimates[1:] == pytest.approx((1000, *exact), rel=sketches.RELATIVE_ERROR)
