"""Queries that run the corpus operators with production settings on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.folders import make_scratch_path
from serieslake.llm import token_shards
from serieslake.llm.columns import assign_fold
from serieslake.llm.jaccard import JaccardJoin
from serieslake.llm.language_model import Trainer
from serieslake.llm.line_dedup import LineDedup
from serieslake.llm.mixing import SourceMixer, assign_cyclic_weights
from serieslake.llm.neighbours import IndexBuilder
from serieslake.llm.packing import GeneticPacker
from serieslake.llm.pii import PiiModel
from serieslake.llm.quality import QualityRules
from serieslake.llm.tables import read_table
from serieslake.llm.tokens import Vocabulary
from serieslake.llm.toxicity import ToxicityModel

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
# The fold (one fifth of the documents) that each model holds out for testing.
TOXICITY_TEST_FOLD, LANGUAGE_TEST_FOLD = 0, 1
# Vectors whose id is a multiple of this are used as nearest-neighbour queries.
QUERY_STRIDE = 50


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it meets its language and source thresholds."""
    assessed_df = QualityRules().assess(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assessed_df.select("doc_id", *count_cols, "base_failed", "kept", "failed")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that already appear in earlier documents."""
    return LineDedup().report(read_table(spark, data_dir, "documents"))


def packed_token_ids(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all documents as binary shards of token ids, and read every sequence back."""
    out = out or make_scratch_path(spark, "token-shards")
    token_shards.write_shards(
        read_table(spark, data_dir, "documents"), out, Vocabulary.load()
    )
    return token_shards.read_sequences(spark, out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained with one fold held out."""
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(docs, toxicity_training_labels(spark, data_dir))
    held_out = (assign_fold(F.col("doc_id")) == TOXICITY_TEST_FOLD).alias("held_out")
    scored_df = docs.select(
        "doc_id", held_out, model.score(F.col("text")).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity labels, excluding the test fold."""
    return read_table(spark, data_dir, "labels").filter(
        assign_fold(F.col("doc_id")) != TOXICITY_TEST_FOLD
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, plus base span counts and a digest."""
    docs = read_table(spark, data_dir, "documents")
    spans_df = docs.select(
        "doc_id", PiiModel.for_corpus(docs).spans(F.col("text")).alias("found")
    )
    base_spans = F.filter("found", lambda span: span["base"])

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    return spans_df.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate component."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def sequence_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in the packing with the fewest sequences found."""
    docs = read_table(spark, data_dir, "documents")
    return GeneticPacker().pack(docs, Vocabulary.load(), with_ids=False)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document to match `SOURCE_WEIGHTS`."""
    docs = read_table(spark, data_dir, "documents")
    return SourceMixer().plan(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of each query vector."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return IndexBuilder().build(embeddings).search(queries)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained with one fold held out."""
    held_out = assign_fold(F.col("doc_id")) == LANGUAGE_TEST_FOLD
    model, scores = Trainer().fit_and_score(
        read_table(spark, data_dir, "documents"), ~held_out
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.counts.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
