"""Test that line deduplication drops duplicate blocks and keeps their first occurrence."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from serieslake.llm.line_dedup import LineDedup
from serieslake.llm.line_runs import find_shortest_runs
from serieslake.llm.patience import align, find_common_blocks, find_moved_blocks
from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support.compare import assert_rows_equal


def longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for item in left:
        prev = list(lengths)
        for i, other in enumerate(right):
            lengths[i + 1] = (
                prev[i] + 1 if item == other else max(prev[i + 1], lengths[i])
            )
    return lengths[-1]


def remove_duplicate_blocks(texts):
    seen = set()
    for text in texts:
        lines = text.split("\n")
        spans = [
            range(start, stop)
            for stop in range(len(lines) + 1)
            for start in range(stop)
        ]
        blocks = {span: tuple(lines[span.start : span.stop]) for span in spans}
        removed = {i for span, block in blocks.items() if block in seen for i in span}
        seen |= {block for block in blocks.values() if len("".join(block)) >= 40}
        yield "\n".join(line for i, line in enumerate(lines) if i not in removed)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 6)), st.lists(st.integers(0, 6)))
def test_align_matches_equal_items_in_order(left, right):
    matches = align(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(matches, matches[1:]))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 15), unique=True), st.lists(st.integers(0, 15), unique=True)
)
def test_align_finds_longest_common_subsequence_of_unique_items(left, right):
    assert len(align(left, right)) == longest_common_subsequence(left, right)


@pytest.mark.parametrize(
    "left, right, aligned, moved",
    [
        ("xa}b}y", "a}b}z", ["a}b}"], []),
        ("a}b}", "a}c}b}", ["a}", "b}"], []),
        ("defxab", "abcdef", ["def"], ["ab"]),
        ("xabyabz", "ab", [], ["ab", "ab"]),
        ("abc", "xyz", [], []),
    ],
)
def test_finds_aligned_and_moved_blocks(left, right, aligned, moved):
    blocks = find_common_blocks(left, right)
    assert [left[span.start : span.stop] for span in blocks] == aligned
    assert [
        left[span.start : span.stop] for span in find_moved_blocks(left, right, blocks)
    ] == moved


def test_removes_duplicate_blocks_from_later_documents_at_any_frequency(spark):
    first = prose(1)
    passage = prose(2, 60)
    unique_lines = prose(3, 32).split("\n")
    short_lines = "\n".join(f"item {i}" for i in range(12))
    cases = {
        1: (f"{first}\nThanks.", f"{first}\nThanks."),
        2: (first, ""),
        3: (
            f"{unique_lines[0]}\n  {first}\r\n{unique_lines[1]}",
            "\n".join(unique_lines),
        ),
        4: (f"{prose(4)}\nThanks.", f"{prose(4)}\nThanks."),
        5: (f"{short_lines}\n{prose(5)}\n{prose(5)}",) * 2,
        6: (f"{prose(6)}\n{short_lines}", prose(6)),
        7: (f"{passage}\n{prose(7)}",) * 2,
    }
    cases |= {
        doc_id: (f"{prose(doc_id)}\n{passage}", prose(doc_id))
        for doc_id in range(10, 50)
    }
    rows = [(doc_id, text) for doc_id, (text, _) in reversed(cases.items())]
    report = {
        row.doc_id: row for row in LineDedup().report(documents(spark, rows)).collect()
    }
    assert {doc_id: row.text for doc_id, row in report.items()} == {
        doc_id: expected for doc_id, (_, expected) in cases.items()
    }
    assert (report[3].n_removed_lines, report[3].copied_from) == (5, [1, 2])
    assert (report[49].copied_from, report[4].copied_from) == ([7], [])


@pytest.mark.parametrize("copies, is_rare", [(3, True), (20, False)])
def test_removes_block_of_short_lines_first_seen_in_separate_documents(
    spark, copies, is_rare
):
    lines = ["Share this page", "Print this page", "Back to the top"]
    block = "\n".join(lines)
    rows = [(i, f"{prose(i)}\n{footer}") for i, footer in enumerate([*lines, block])]
    copy_ids = range(10, 10 + copies)
    docs = documents(spark, rows + [(i, f"{prose(i)}\n{block}") for i in copy_ids])
    expected = [(*row, 0, []) for row in rows]
    expected += [
        (i, prose(i), 3, [3, *range(10, i)] if is_rare else [3]) for i in copy_ids
    ]
    assert sorted(map(tuple, LineDedup().report(docs).collect())) == expected


@pytest.mark.parametrize("max_holders", [1, 8, 1000])
def test_matches_brute_force_on_frequent_repeated_and_blank_lines(spark, max_holders):
    rng = random.Random(0)
    lines = [
        "",
        "",
        *(char * size for char, size in zip("abcdefg", (1, 9, 15, 20, 20, 39, 40))),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(150)]
    report = LineDedup(max_holders).report(documents(spark, list(enumerate(texts))))
    assert_rows_equal(
        report.select("doc_id", "text"), enumerate(remove_duplicate_blocks(texts))
    )


def test_total_run_length_stays_linear_with_many_blank_lines():
    lengths = [30, *[0] * 50_000, 30, 30]
    runs = find_shortest_runs(lengths, lengths, 40)
    assert sum(last - first + 1 for _, first, last in runs) < 3 * len(lengths)


def test_drops_only_the_null_id_duplicate_from_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    deduped = LineDedup().deduplicate(docs, "n_chars")
    assert deduped.dtypes == docs.dtypes
    assert_rows_equal(
        deduped, [row for row in docs.collect() if row[:2] != (None, prose(8))]
    )
