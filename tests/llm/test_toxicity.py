"""Test that the compression-based classifier separates unseen toxic and non-toxic texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from serieslake.llm.compression import DictionaryPair
from serieslake.llm.stems import Stems, split_words
from serieslake.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    documents,
    replace_words,
    insulting,
    make_edge_case_documents,
    prose,
)
from tests.support.compare import assert_rows_equal

LABEL_SCHEMA = "doc_id bigint, toxic int"
TRAINING_ROWS = [
    (n, prose(n, 40 + n) if n % 5 else insulting(n, 40 + n)) for n in range(100, 400)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in TRAINING_ROWS]
    dirty_labels = [(100, 0), (101, None), (None, 1), (999, 1), *labels[:9]]
    docs = documents(
        spark, [*TRAINING_ROWS, *TRAINING_ROWS[:9], (102, None), (None, "text")]
    )
    return ToxicityModel.fit(
        docs, spark.createDataFrame(labels + dirty_labels, LABEL_SCHEMA)
    )


def score_texts(spark, model, texts):
    scored = documents(spark, list(enumerate(texts))).select(
        "doc_id", model.score(F.col("text"))
    )
    return np.array([score for _, score in sorted(scored.collect())])


def test_classifies_unseen_texts(spark, model):
    assert (
        score_texts(spark, model, [insulting(seed) for seed in range(50)]).min() > 0.5
    )
    assert score_texts(spark, model, [prose(seed) for seed in range(50)]).max() < 0.5


def test_detects_insults_regardless_of_text_length_case_or_punctuation(spark, model):
    noisy_text = insulting(1).upper().replace(" ", "!! ")
    scores = score_texts(
        spark, model, [insulting(0, 300_000), noisy_text, prose(0, 300_000)]
    )
    assert list(scores > 0.5) == [True, True, False]


def test_detects_insults_in_text_with_invalid_utf8(spark, model):
    corrupted = F.lit(b"\xff\xc3 " + insulting(2).encode()).cast("string")
    assert spark.range(1).select(model.score(corrupted)).first()[0] > 0.5


def test_edge_case_rows_pass_filter_unchanged(spark, model):
    docs = make_edge_case_documents(spark)
    assert model.keep_ordinary(docs).columns == docs.columns
    assert_rows_equal(model.keep_ordinary(docs), docs)


@pytest.mark.parametrize("labels", [[], [(8, 0)], [(1, 1), (2, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labels):
    fitted_model = ToxicityModel.fit(
        make_edge_case_documents(spark), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    scores = score_texts(spark, fitted_model, [None, "", insulting(0)])
    assert 0 <= scores.min() and scores.max() < 0.5


def test_toxic_near_duplicates_do_not_make_neutral_words_toxic():
    neutral_text = prose(7, syllables=4)
    texts = [text for _, text in TRAINING_ROWS] + [
        f"{replace_words(neutral_text, {i})} dunce" for i in range(40)
    ]
    labels = np.array([doc_id % 5 == 0 for doc_id, _ in TRAINING_ROWS] + [True] * 40)
    pair = DictionaryPair.train(split_words(pa.array(texts)), labels)
    assert not pair.savings(split_words(pa.array([neutral_text])))[0].any()


def make_text_with_stem_variants(stem, seed):
    """Return prose plus three synthetic variants of `stem` that rarely repeat across seeds."""
    return " ".join(
        [prose(seed), *(stem + suffix for suffix in prose(-seed, 3).split())]
    )


def learn_stems(toxic_texts):
    non_toxic_texts = [prose(seed) for seed in range(1000, 1200)]
    return Stems.learn(
        split_words(pa.array(toxic_texts)), split_words(pa.array(non_toxic_texts))
    )


def has_stem(stems, text):
    words = split_words(pa.array([text]))[0]
    return np.isin(stems.encode(words), stems.codes).tolist()


@pytest.mark.parametrize("stem", ["wrex", "жлоб", "nincompoop"])
def test_detects_unseen_insult_variants_from_few_labels(spark, stem):
    texts = [
        prose(seed) if seed % 10 else make_text_with_stem_variants(stem, seed)
        for seed in range(100, 300)
    ]
    sample = pa.table({"text": texts, "toxic": [stem in text for text in texts]})
    fitted_model = ToxicityModel.fit_sample(
        sample.sort_by("toxic"), {True: 20, False: 180}
    )
    unseen = [
        *(make_text_with_stem_variants(stem, seed) for seed in range(20)),
        *map(prose, range(20)),
    ]
    assert (
        list(score_texts(spark, fitted_model, unseen) > 0.5)
        == [True] * 20 + [False] * 20
    )


def test_stem_is_longest_common_prefix_of_variants():
    stems = learn_stems(
        [make_text_with_stem_variants("wrex", seed) for seed in range(20)]
    )
    assert has_stem(stems, "Wrexing wrex wreath wre") == [True, True, False, False]


def test_stems_are_not_learned_from_a_single_word_or_document():
    serial_numbers = " ".join(f"part{number}" for number in range(500))
    stems = learn_stems([serial_numbers, *map(insulting, range(40))])
    assert not any(has_stem(stems, "blockhead blockade nitrogen part7 party"))
