"""Test best-fit bin packing against a linear scan, and the genetic packer that improves on it."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from serieslake.llm.best_fit import best_fit, best_fit_decreasing
from serieslake.llm.grouping_genetic import Island
from serieslake.llm.packing import GeneticPacker, assemble_sequences
from serieslake.llm.tokens import Vocabulary
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_edge_case_documents
from tests.support.compare import assert_rows_equal


def make_triplet_items(n_bins, seed=0):
    """Return item lengths in triplets that each sum to 1000, a hard case for greedy packing."""
    rng, lengths = random.Random(seed), []
    for _ in range(n_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return np.array(lengths)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 15)), st.integers(15, 17))
def test_best_fit_matches_linear_scan(lengths, capacity):
    free_space = []
    for length, bin_id in zip(lengths, best_fit(np.array(lengths, int), capacity)):
        best = min((space for space in free_space if space >= length), default=capacity)
        free_space += [capacity] * (best == capacity)
        assert free_space[bin_id] == best
        free_space[bin_id] -= length


def test_rejects_item_larger_than_capacity():
    with pytest.raises(ValueError, match="capacity"):
        best_fit_decreasing(np.array([3, 11]), 10)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1), st.integers(0, 99))
def test_crossover_and_mutation_produce_valid_packings(lengths, seed):
    island = Island(np.array(lengths), 20, np.random.default_rng(seed))
    offspring = island.cross(
        best_fit(island.lengths, 20), best_fit_decreasing(island.lengths, 20)
    )
    for child in (offspring, island.mutate(offspring)):
        bin_loads = island.fills(child)
        assert (
            bin_loads.sum() == sum(lengths)
            and 0 < bin_loads.min()
            and bin_loads.max() <= 20
        )


def test_genetic_packer_beats_best_fit_decreasing_and_is_deterministic(spark):
    lengths = make_triplet_items(60)
    pieces = spark.createDataFrame(
        list(enumerate(lengths.tolist())), "draw bigint, length bigint"
    )
    packer = GeneticPacker(capacity=1000, children=200)
    placements = packer.place(pieces).collect()
    assert best_fit_decreasing(lengths, 1000).max() > 63
    assert len(brute_force.sequence_lengths(placements, 1000)) <= 63
    assert_rows_equal(packer.place(pieces.repartition(2)), placements)


def test_packing_preserves_all_token_ids_of_edge_case_rows(spark):
    vocabulary = Vocabulary.load()
    placements = GeneticPacker(capacity=256, shard_size=20).pack(
        make_edge_case_documents(spark), vocabulary
    )
    brute_force.sequence_lengths(placements.collect(), 256)
    actual = Counter()
    for row in assemble_sequences(placements).collect():
        parts = np.split(
            np.frombuffer(row.input_ids, vocabulary.dtype), row.offsets[1:]
        )
        actual.update(
            (doc_id, tuple(ids.tolist())) for doc_id, ids in zip(row.doc_ids, parts)
        )
    expected = brute_force.pieces(EDGE_CASE_ROWS, vocabulary.definition, 256)
    assert actual == Counter((doc_id, ids) for doc_id, _, _, ids in expected)
