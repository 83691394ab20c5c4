"""Test that token ids match the reference tokenizer and round-trip through packed shards."""

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from serieslake.llm.token_shards import position_ids, read_sequences, write_shards
from serieslake.llm.tokens import Encoder, Vocabulary, tokenize_documents
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents, prose
from tests.support.compare import assert_rows_equal

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{COMBINING ACUTE ACCENT}'sé«中😀½",
    *("  ", "'ll", " word", "12", "<|endoftext|>"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    vocab = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], request.param))
    return Encoder(vocab), tokenizers.Tokenizer.from_str(vocab.definition)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=20
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == expected


def test_splits_only_long_documents_with_remainder_in_first_piece(spark, vocabulary):
    expected = [
        (*key, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for *key, ids in brute_force.pieces(EDGE_CASE_ROWS, vocabulary.definition, 64)
    ]
    pieces = tokenize_documents(
        make_edge_case_documents(spark), vocabulary, capacity=64, with_ids=False
    )
    assert_rows_equal(pieces.drop("draw"), expected)


def test_shards_round_trip_token_ids_of_edge_case_rows(spark, vocabulary, tmp_path):
    manifest = write_shards(
        make_edge_case_documents(spark),
        str(tmp_path),
        vocabulary,
        256,
        shard_tokens=3000,
    )
    assert manifest.count() > 3 and manifest.filter("n_tokens >= 3000 + 256").isEmpty()
    actual = []
    for row in read_sequences(spark, str(tmp_path)).collect():
        ids, bounds = (
            np.frombuffer(row.input_ids, vocabulary.dtype).tolist(),
            row.cu_seqlens,
        )
        assert len(ids) == 256 and not any(ids[row.n_tokens :])
        assert bounds == [*row.position_resets, row.n_tokens] and bounds[0] == 0
        for doc_id, piece, start, end in zip(
            row.doc_ids, row.pieces, bounds, bounds[1:]
        ):
            assert list(position_ids(row.position_resets, 256)[start:end]) == [
                *range(end - start)
            ]
            actual.append((doc_id, piece, tuple(ids[start:end])))
    expected = brute_force.pieces(EDGE_CASE_ROWS, vocabulary.definition, 256)
    assert Counter(actual) == Counter(
        (doc_id, piece, ids) for doc_id, piece, _, ids in expected
    )
    with pytest.raises(FileExistsError):
        write_shards(make_edge_case_documents(spark), str(tmp_path), vocabulary)


def test_task_retries_write_complete_shards_without_orphan_files(
    spark, vocabulary, tmp_path
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    docs = documents(
        spark, [(doc_id, prose(doc_id, doc_id % 90)) for doc_id in range(600)]
    )
    docs = docs.mapInArrow(fail_first_attempt, docs.schema)
    shards = write_shards(
        docs, str(tmp_path), vocabulary, 512, shard_tokens=15_000
    ).collect()
    names = {path.stem for path in tmp_path.iterdir()}
    assert names == {"manifest", *(row.shard for row in shards)}
    for row in shards:
        assert np.load(tmp_path / f"{row.shard}.npy", mmap_mode="r").shape == (
            row.n_sequences,
            512,
        )
        assert row.n_sequences <= row.n_tokens // 512 + 2
