"""Test that text splitting and hashing match the equivalent Python string operations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from serieslake.llm.batches import split_batches
from serieslake.llm.fragments import build_shingle_sets
from serieslake.llm.words import TextBlock, compute_random_keys
from tests.llm import brute_force

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\x0b",
    "\x00",
    " ",
    "a",
    "A",
    "é",
    "É",
    "12345678",
    "x" * 31,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    block = TextBlock(pa.array(["skipped", *texts], pa.string())[1:])
    spans = block.words()
    words = [word for text in texts for word in brute_force.words(text)]
    hashes = block.hashes(spans).tolist()
    assert spans.counts.tolist() == [len(brute_force.words(text)) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashed_shingle_overlap_matches_string_shingle_overlap(texts):
    hashes, sizes = build_shingle_sets(pa.array(texts, pa.string()), width=5)
    actual = [
        set(doc_hashes.tolist())
        for doc_hashes in np.split(hashes, np.cumsum(sizes))[:-1]
    ]
    expected = [brute_force.shingles(text) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_split_batches_bounds_size_and_preserves_rows():
    texts = ["a" * 6, None, "b" * 6, "c" * 50, "", "d"]
    batches = [
        batch["text"].to_pylist()
        for batch in split_batches([pa.record_batch({"text": texts})], 10)
    ]
    assert batches == [texts[:3], texts[3:4], texts[4:]]


def test_random_key_depends_on_position_only_for_heavily_duplicated_rows():
    doc_ids = pa.array([1, None] + [7] * 50)
    digests = np.zeros(52, np.int64)
    keys, shifted_keys = (
        compute_random_keys(doc_ids, digests, pa.array(range(i, i + 52)))
        for i in (0, 100)
    )
    assert list(keys[:2]) == list(shifted_keys[:2])
    assert len({*keys, *shifted_keys}) == 2 + 2 * 50 and keys.min() >= 0
