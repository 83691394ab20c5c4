"""Test that PII is detected and look-alikes are ignored. All values and credentials are fake."""

import random
import string
import time
from unittest.mock import patch

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from serieslake.llm import pii_candidates
from serieslake.llm.boosting import BoostedTrees
from serieslake.llm.calibration import find_best_threshold
from serieslake.llm.pii import PiiModel
from serieslake.llm.pii_candidates import (
    RE2_HINT,
    find_base_spans,
    find_candidate_spans,
)
from serieslake.llm.pii_examples import generate_synthetic_examples
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support.compare import assert_column_mapping, assert_rows_equal

TEXT_FRAGMENTS = [
    *"a@.-_+ ()\né😀019",
    *("b.c", "x@y.z", "255.", "256", "1.2.3", "4111 1111", "11111111", "+44 "),
]
OBFUSCATED_FRAGMENTS = [
    *"aZé٣７_/.- \n",
    *(
        " at ",
        "[at]",
        "(at]",
        " dot ",
        " [dot] ",
        "(dot)",
        "jane",
        "QR",
        "abcdefghijklmn",
        "٣٣٣",
    ),
]


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.for_corpus(make_edge_case_documents(spark))


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert sorted(find_base_spans(text)) == sorted(
        brute_force.find_base_pii_spans(text)
    )


# The email addresses, key and phone number are fake test data.
@example("jane at example [dot] com")
@example("jane at example (dot) com")
@example("jane at exämple.com")
@example("jane(at]example.com")
@example("ghp_" + "aBCdeFgHIjkL" * 3)
@example("２０２-５５５-０１４３")
@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(OBFUSCATED_FRAGMENTS), max_size=12).map("".join))
def test_prefilters_preserve_all_candidates(text):
    with patch.object(pii_candidates, "_hinted_lines", return_value=[(0, len(text))]):
        unfiltered = find_candidate_spans(text)
    assert find_candidate_spans(text) == unfiltered
    assert not unfiltered or pc.match_substring_regex(text, RE2_HINT).as_py()


def test_redacts_values_without_digits_or_at_signs(spark, model):
    # The email addresses and key are fake test data.
    redacted = {
        "contact jane at example [dot] com today": "contact <EMAIL> today",
        "contact jane at exämple (dot) com today": "contact <EMAIL> today",
        "the token ghp_qWErtYuIOpaSdFGhjKlZXcvBnMQweRTyUioP here": "the token <SECRET> here",
    }
    assert_column_mapping(spark, model.redact, redacted)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1", "a at ", "=", "ab:"])
def test_scans_long_repetitive_input_in_linear_time(unit):
    text = unit * 100_000 + "@1"
    start_time = time.process_time()
    find_base_spans(text), find_candidate_spans(text)
    assert time.process_time() - start_time < 10


def test_redaction_depends_on_format_and_context(spark, model):
    redacted = {
        "mail 😀 jo.doe@mail.example.com, please": "mail 😀 <EMAIL>, please",
        "reach jo [at] example [dot] com today": "reach <EMAIL> today",
        "seen from 203.0.113.9 and 2001:db8::8a2e:370": "seen from <IP> and <IP>",
        "paid with 4111111111111111 then": "paid with <CARD> then",
        "my card number 4111111111111112 was": "my card number <CARD> was",
        "ring +1 (202) 555-0143 or (202) 555-0199 now": "ring <PHONE> or <PHONE> now",
        'set token = "0f3a9c1b7d2e4f6a8b0c1d2e" here': 'set token = "<SECRET>" here',
        "pay to DE89370400440532013000 soon": "pay to <IBAN> soon",
    }
    non_pii = [
        "the order number 4111111111111112 was",
        "see commit 0f3a9c1b7d2e4f6a8b0c1d2e here",
        "on 2024-03-15 at 12:30:05 for 1499.95",
        "Licensed under version 2.0, build 10.0.19041.1",
        "",
        None,
    ]
    assert_column_mapping(
        spark, model.redact, redacted | {text: text for text in non_pii}
    )


@pytest.mark.parametrize("length", [513, 2000, 100_000])
def test_long_secret_is_fully_redacted(spark, model, length):
    # The keys are fake test data.
    key = "".join(
        random.Random(length).choices(string.ascii_letters + string.digits, k=length)
    )
    redacted = {
        f"send Bearer {key} along": "send Bearer <SECRET> along",
        f'set token = "{key}" here': 'set token = "<SECRET>" here',
        f"set token={key}.{key}!end here": "set token=<SECRET> here",
    }
    assert_column_mapping(spark, model.redact, redacted)


def test_long_token_with_only_a_trailing_digit_is_a_candidate():
    assert find_candidate_spans("a" * 600 + "1") == [("secret", 0, 601)]


def test_span_precision_and_recall_are_high_on_unseen_examples(spark, model):
    examples = generate_synthetic_examples(
        [prose(seed, syllables=3) for seed in range(9)], 1500, seed=99
    )
    docs = documents(spark, [(i, text) for i, (text, _) in enumerate(examples)])
    spans = docs.select("doc_id", F.inline(model.spans(F.col("text")))).collect()
    expected = {
        (i, *span) for i, (_, true_spans) in enumerate(examples) for span in true_spans
    }
    model_spans = {span[:4] for span in spans if not span.base}
    assert len(expected & {span[:4] for span in spans}) > 0.95 * len(expected)
    assert len(model_spans & expected) > 0.95 * len(model_spans)


def test_redact_leaves_edge_case_rows_unchanged(spark, model):
    docs = make_edge_case_documents(spark)
    assert_rows_equal(docs.withColumn("text", model.redact(F.col("text"))), docs)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = features[:, 0] * features[:, 1] > 0
    trees = BoostedTrees.fit(features[:2000], labels[:2000], trees=20, depth=3)
    assert ((trees.probabilities(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.93


@pytest.mark.parametrize("miss_cost, threshold", [(1, 0.7), (5, 0.15)])
def test_higher_false_negative_cost_lowers_threshold(miss_cost, threshold):
    scores = np.array([0.1, 0.2, 0.4, 0.5, 0.9])
    labels = np.array([0, 1, 0, 0, 1], bool)
    assert find_best_threshold(scores, labels, miss_cost) == pytest.approx(threshold)
