"""Tests that the Jaccard join finds the same links and components as an all-pairs comparison."""

import random

import pytest

from serieslake.llm import fragments
from serieslake.llm.jaccard import JaccardJoin
from serieslake.operators import joins
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_edge_case_documents,
    prose,
)
from tests.support.compare import assert_rows_equal


def make_near_duplicate_corpus():
    """Build near-duplicate clusters around the threshold, chains, shared passages and exact ties."""
    rng, texts = random.Random(0), []
    for seed, cluster_size in ((1, 120), (2, 9), (3, 3)):
        for variant in range(cluster_size):
            positions = set(rng.sample(range(90), rng.randint(0, 4)))
            texts.append(
                replace_words(prose(seed, 90, 90), positions, f"w{variant % 40}x")
            )
    chain_words = prose(4, 400, 400).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 200, 4)]
    texts += [" ".join(chain_words[start : start + 60]) for start in (300, 308, 317)]
    texts += [f"{prose(5, 60)} {prose(seed, seed % 15)}" for seed in range(100, 145)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(80)]
    rng.shuffle(texts)
    return list(enumerate(texts, start=100))


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(max_holders=1, tile_rows=16)]
)
def test_components_match_brute_force(spark, monkeypatch, join):
    monkeypatch.setattr(fragments, "_SHINGLES_PER_FRAGMENT", join.tile_rows)
    rows = make_near_duplicate_corpus() + [row[:2] for row in EDGE_CASE_ROWS]
    assert_rows_equal(
        join.components(documents(spark, rows)), brute_force.components(rows)
    )


@pytest.mark.parametrize("count", [2, 200])
def test_components_match_brute_force_with_banded_fragments(spark, monkeypatch, count):
    monkeypatch.setattr(fragments, "_MIN_FRAGMENTS", count)
    monkeypatch.setattr(fragments, "_MAX_FAN_OUT", 1)
    monkeypatch.setattr(fragments, "_TEXT_BYTES_PER_BLOCK", 10_000)
    rows = make_near_duplicate_corpus() + [row[:2] for row in EDGE_CASE_ROWS]
    assert_rows_equal(
        JaccardJoin().components(documents(spark, rows)), brute_force.components(rows)
    )


def test_links_include_all_similar_pairs_of_distinct_sets(spark):
    rows = [*make_near_duplicate_corpus(), (1, ""), (2, None)]
    first_ids = {}
    for doc_id, text in rows:
        first_ids.setdefault(brute_force.shingles(text), doc_id)
    ids = list(first_ids.values())
    pairs = brute_force.find_similar_pairs(list(first_ids))
    sets = [(doc_id, brute_force.shingles(text)) for doc_id, text in rows]

    links = JaccardJoin(tile_rows=32).links(documents(spark, rows))
    assert_rows_equal(
        links.pairs,
        [(ids[a], ids[b], similarity) for (a, b), similarity in pairs.items()],
    )
    assert_rows_equal(
        links.members,
        [
            (n, len(shingles), first_ids[shingles] if shingles else n)
            for n, shingles in sets
        ],
    )
    assert 0.75 in pairs.values()


def test_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(join, pairs, crowded):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs, crowded)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    rows = [
        (n, replace_words(prose(0, 150, 150), {n % 150}, f"w{n}x")) for n in range(600)
    ]
    components_df = JaccardJoin().components(documents(spark, rows))
    assert_rows_equal(components_df.groupBy("component_id").count(), [(0, 600)])
    assert sum(pair_counts) < 5 * 600


@pytest.mark.parametrize("max_broadcast_rows", [1000, 0])
def test_keep_first_retains_one_unmodified_row_per_component(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    docs_df = make_edge_case_documents(spark)
    deduplicated_df = JaccardJoin().keep_first(docs_df)
    expected = docs_df.collect()
    for duplicate in [(5, "ONE"), (8, prose(8)), (None, prose(8))]:
        expected.remove(next(row for row in expected if row[:2] == duplicate))
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df, expected)
