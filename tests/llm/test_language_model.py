"""Tests for the GRU language model's gradients, probabilities and ability to learn word order."""

import random

import numpy as np
import pytest

from serieslake.llm import gru
from serieslake.llm.gru import END, GruNetwork
from serieslake.llm.language_model import Trainer
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents, prose
from tests.support.compare import assert_rows_equal

NETWORK = GruNetwork(np.array([0, 1, 3, 7]), embedding_size=3, state_size=4)


@pytest.fixture
def parameters():
    return np.random.default_rng(0).normal(
        size=len(NETWORK.initial(np.full(7, 1 / 7), seed=0))
    )


def log_likelihoods(parameters, *sequences):
    bounds = np.cumsum([0, *map(len, sequences)])
    return NETWORK.log_likelihoods(parameters, np.concatenate(sequences), bounds)


def test_backpropagation_matches_finite_differences(parameters):
    sequences = [3, 1, END], [6, 6, END], [2, 5, 4, 1, 3, END]
    targets = np.concatenate(sequences).reshape(2, 6).T
    inputs = np.roll(targets, 1, axis=0)
    gradient, _ = NETWORK.gradient(parameters, inputs, targets, np.ones((4, 2)))

    def loss(perturbed_parameters):
        return -log_likelihoods(perturbed_parameters, *sequences).sum() / targets.size

    steps = 1e-6 * np.eye(len(parameters))
    expected = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6 for step in steps
    ]
    assert gradient == pytest.approx(expected, abs=1e-7)


def test_next_token_probabilities_sum_to_one(parameters):
    extended_scores = log_likelihoods(
        parameters, *([4, 2, token] for token in range(7))
    )
    assert np.exp(
        extended_scores - log_likelihoods(parameters, [4, 2])
    ).sum() == pytest.approx(1)


def test_scores_are_independent_of_windowing_and_batching(parameters, monkeypatch):
    rng = np.random.default_rng(1)
    sequences = [rng.integers(1, 7, length) for length in (1, 300, 17, 17, 64)]
    unbatched_scores = [
        log_likelihoods(parameters, sequence)[0] for sequence in sequences
    ]
    monkeypatch.setattr(gru, "_OUTPUTS_AT_ONCE", 5)
    monkeypatch.setattr(gru, "_TEXTS_AT_ONCE", 3)
    assert log_likelihoods(parameters, *sequences) == pytest.approx(unbatched_scores)


@pytest.mark.parametrize(
    "trainer", [Trainer(passes=1), Trainer(vocabulary=3, max_head=3, passes=1)]
)
def test_token_counts_are_exact_regardless_of_in_memory_vocabulary_size(spark, trainer):
    model = trainer.fit(make_edge_case_documents(spark))
    rows = [*EDGE_CASE_ROWS, (20, f"{prose(20)} unheard-of")]
    expected = brute_force.score_by_token_counts(
        [row[1] for row in EDGE_CASE_ROWS], [row[1] for row in rows]
    )
    scores_df = model.score(documents(spark, rows))
    assert model.counts.total == expected[0][2]
    assert_rows_equal(
        scores_df.drop("score"),
        [(row[0], *stats[:2], stats[3]) for row, stats in zip(rows, expected)],
        1e-6,
    )
    assert all(-np.inf < row.score < 0 for row in scores_df.collect())


def test_averaged_replicas_learn_word_order(spark):
    def make_cyclic_words(start):
        return [f"w{(start + offset) % 23}" for offset in range(40)]

    train_df = documents(
        spark, [(doc_id, " ".join(make_cyclic_words(doc_id))) for doc_id in range(1200)]
    )
    model = Trainer(replica_tokens=1200, passes=2, window=8, steps=64).fit(train_df)
    shuffled = random.Random(0).sample(make_cyclic_words(5), 40)
    test_df = documents(
        spark, [(0, " ".join(make_cyclic_words(5)[:33])), (1, " ".join(shuffled[:33]))]
    )
    ordered_row, shuffled_row = sorted(model.score(test_df).collect())
    assert ordered_row.score > ordered_row.base_score / 3
    assert shuffled_row.score < shuffled_row.base_score
