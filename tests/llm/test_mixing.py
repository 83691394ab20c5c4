"""Test that source mixing meets each source's budget using only built-in Spark functions."""

import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from serieslake.llm.mixing import SourceMixer, with_prefix_sums, assign_cyclic_weights
from serieslake.operators import joins
from serieslake.operators.staging import staging_area
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_clashing_columns
from tests.support.compare import assert_rows_equal, get_physical_plan, written_plans

ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, prose(doc_id, doc_id % 70), "en", "hot") for doc_id in range(100, 400)),
    *[(500, prose(500, 31), "en", "repeats")] * 200,
    (600, "", "en", "wordless"),
]


def count_words_by_source(rows):
    totals = Counter()
    for _, text, _, source, *_ in rows:
        totals[source] += len(brute_force.words(text))
    return totals


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(documents(spark, ROWS))


@pytest.fixture(scope="module")
def weights(docs):
    return assign_cyclic_weights(docs, (5, 2, 1))


def test_plan_meets_targets_and_is_independent_of_partitioning(docs, weights):
    sizes = count_words_by_source(ROWS)
    targets = brute_force.mix_targets(sizes)
    sampled = Counter()
    plan = SourceMixer().plan(docs, weights).collect()
    assert_rows_equal(
        [row[:2] for row in plan],
        [(row[0], len(brute_force.words(row[1]))) for row in ROWS],
    )
    for row in plan:
        assert row[2:4] == pytest.approx((sizes[row.source], targets[row.source]))
        assert 0 <= row.taken <= 2 * row.size
        sampled[row.source] += row.taken
    assert all(
        abs(sampled[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert_rows_equal(SourceMixer().plan(docs.repartition(5), weights), plan)


@pytest.mark.parametrize("max_broadcast_rows", [1000, 0])
def test_mix_meets_source_budgets(docs, weights, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    with written_plans() as plans:
        mixed = SourceMixer().mix(docs, weights, "n_chars")
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*plans, get_physical_plan(mixed)])
    )
    assert mixed.dtypes == docs.dtypes

    rows = mixed.collect()
    input_rows = set(docs.collect())
    sampled = count_words_by_source(rows)
    targets = brute_force.mix_targets(count_words_by_source(ROWS))
    assert all(
        abs(sampled[source] - target) <= 0.5 for source, target in targets.items()
    )
    truncated = [row for row in rows if row not in input_rows]
    assert 0 < len(truncated) == len({row.source for row in truncated})
    for row in truncated:
        assert row.n_chars == len(row.text)
        originals = (doc.text or "" for doc in input_rows if doc.doc_id == row.doc_id)
        assert any(text.startswith(row.text) for text in originals)


def test_mix_drops_unweighted_sources_and_repeats_epochs(spark):
    docs = documents(
        spark, [(1, "a b c", "en", "listed"), (2, "d e f g", "en", "unlisted")]
    )
    weights = spark.createDataFrame(
        [("listed", 0.2), ("absent", 0.8)], ["source", "weight"]
    )
    mixed = SourceMixer(volume=2, max_epochs=9).mix(docs, weights)
    assert_rows_equal(mixed.select("text"), [("a b c",)] * 4 + [("a b",)])


def test_prefix_sums_match_window_function(spark):
    df = spark.range(3000).withColumn("group", F.least(F.col("id") % 10, F.lit(2)))
    window = Window.partitionBy("group").orderBy(F.desc("id"))
    expected = df.withColumn("before", F.sum("id").over(window) - F.col("id"))
    with staging_area(spark, "sums") as stage:
        actual = with_prefix_sums(df, "group", [F.desc("id")], F.col("id"), stage)
        assert_rows_equal(actual.select(expected.columns), expected)
