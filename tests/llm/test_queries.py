"""Test the queries and the pipeline against sample and empty tables."""

import hashlib
import inspect
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from serieslake.llm import queries, sql
from serieslake.llm.tokens import Vocabulary
from tests.llm import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.tables import run_sql

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
} | {"pipeline": corpus_pipeline.run}


def run_all(spark, data_dir):
    def run_query(query):
        result = query(spark, str(data_dir))
        return result.dtypes, result.collect()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, query)
            for name, query in reversed(QUERIES.items())
        }


def assign_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.fixture(scope="module")
def data_dir(data_set):
    return Path(data_set("sf0.01"))


@pytest.fixture(scope="module")
def table(data_dir):
    def read_rows(name, *columns):
        arrow_table = pq.read_table(data_dir / f"{name}.parquet", columns=list(columns))
        return list(zip(*arrow_table.to_pydict().values()))

    return read_rows


@pytest.fixture(scope="module")
def docs(table):
    return table("documents", "doc_id", "text")


@pytest.fixture(scope="module")
def outcomes(spark, data_dir):
    return run_all(spark, data_dir)


@pytest.fixture(scope="module")
def rows(outcomes):
    return lambda name: outcomes[name].result()[1]


@pytest.fixture(scope="module")
def empty_outcomes(spark, data_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(pq.read_schema(data_dir / name).empty_table(), empty_dir / name)
    return run_all(spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows_with_same_schema(outcomes, empty_outcomes, name):
    assert empty_outcomes[name].result() == (outcomes[name].result()[0], [])


def test_quality_counts_are_exact_and_verdicts_match_labels(rows, docs, table):
    verdicts = rows("quality_verdicts")
    labels = dict(table("labels", "doc_id", "quality"))
    expected = [(doc_id, *brute_force.quality_counts(text)) for doc_id, text in docs]
    assert_rows_equal([row[:6] for row in verdicts], expected)
    labelled = [row for row in verdicts if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in labelled]) > 0.98


def test_line_dedup_preserves_distinct_lines_and_deduplicates_long_lines(rows, docs):
    def count_docs_per_line(texts):
        return Counter(line for text in texts for line in set(text.split("\n")) if line)

    before = count_docs_per_line(text for _, text in docs)
    after = count_docs_per_line(row.text for row in rows("deduplicated_lines"))
    assert before.keys() == after.keys()
    assert max(before[line] for line in before if len(line) > 40) > 20
    assert max(after[line] for line in after if len(line) > 40) == 1


def test_both_packers_preserve_all_pieces_with_little_padding(rows, docs):
    pieces = brute_force.pieces(docs, Vocabulary.load().definition, 2048)
    expected = [
        (*key, len(ids), zlib.crc32(np.array(ids, "<u4"))) for *key, ids in pieces
    ]
    placements = rows("sequence_placements")
    sequences = rows("packed_token_ids")
    assert_rows_equal([row[:5] for row in placements], expected)
    lengths = brute_force.sequence_lengths(placements, 2048)
    assert lengths.total() == sum(row.n_tokens for row in sequences)
    assert len(lengths) <= len(sequences) < 1.01 * lengths.total() / 2048


def test_toxicity_is_predicted_for_held_out_documents(rows, table):
    scores = rows("toxicity_scores")
    labels = dict(table("labels", "doc_id", "toxic"))
    assert all(row.held_out == (assign_fold(row.doc_id) == 0) for row in scores)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scores if row.held_out
    )
    assert (
        confusion[1, 1] > confusion[1, 0] and confusion[0, 1] < 0.05 * confusion[0, 0]
    )


def test_base_pii_spans_are_exact_and_included_in_output(rows, docs):
    texts = dict(docs)
    for row in rows("personal_data_spans"):
        base = brute_force.find_base_pii_spans(texts.pop(row.doc_id))
        encoded = [":".join(map(str, span)) for span in base]
        counts = Counter(span[0] for span in base)
        assert row[1:5] == (
            counts["email"],
            counts["ip"],
            counts["card"],
            counts["phone"],
        )
        assert row.base_sha256 == hashlib.sha256(",".join(encoded).encode()).hexdigest()
        assert set(encoded) <= set(row.spans.split(","))
    assert not texts


def test_near_duplicate_components_match_sql_and_brute_force(rows, docs, data_dir):
    _, expected = run_sql(data_dir, sql.NEAR_DUPLICATE_COMPONENTS)
    assert_rows_equal(rows("near_duplicate_components"), expected)
    assert_rows_equal(expected, brute_force.components(docs))


def test_source_mix_meets_targets(rows):
    sizes, sampled = Counter(), Counter()
    for row in rows("source_mix"):
        sizes[row.source] += row.size
        sampled[row.source] += row.taken
    assert dict(sampled) == pytest.approx(brute_force.mix_targets(sizes), abs=0.5)


def test_nearest_neighbour_recall_is_at_least_90_percent(rows, table):
    ids, vectors = zip(*sorted(table("embeddings", "vec_id", "embedding")))
    expected = brute_force.find_nearest_neighbours(
        ids, vectors, [i for i in ids if i % 50 == 0]
    )
    actual = {(row.query_id, row.vec_id) for row in rows("nearest_neighbours")}
    assert len(actual) == len(expected)
    assert (
        np.mean([(query_id, vec_id) in actual for query_id, _, vec_id, _ in expected])
        >= 0.9
    )


def test_count_baseline_is_exact_and_neural_model_beats_it_on_held_out_documents(
    rows, docs
):
    train_texts = [text for doc_id, text in docs if assign_fold(doc_id) != 1]
    baseline = brute_force.score_by_token_counts(
        train_texts, [text for _, text in docs]
    )
    expected = [
        (doc_id, assign_fold(doc_id) == 1, *stats)
        for (doc_id, _), stats in zip(docs, baseline)
    ]
    scores = rows("language_model_scores")
    assert_rows_equal([row[:6] for row in scores], expected)
    assert np.mean([row.score > row.base_score for row in scores if row.held_out]) > 0.9


def test_pipeline_packs_each_retained_document_at_most_twice(rows):
    brute_force.sequence_lengths(rows("pipeline"), 2048)
    assert set(
        Counter(row.doc_id for row in rows("pipeline") if row.piece == 0).values()
    ) == {1, 2}
