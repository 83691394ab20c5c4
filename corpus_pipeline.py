"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory.
All but the last preserve their input columns and update `n_chars` when the text changes. Stages
accept null values and duplicate rows; empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from serieslake.llm.jaccard import JaccardJoin
from serieslake.llm.line_dedup import LineDedup
from serieslake.llm.mixing import SourceMixer, assign_cyclic_weights
from serieslake.llm.packing import GeneticPacker
from serieslake.llm.queries import SOURCE_WEIGHTS, toxicity_training_labels
from serieslake.llm.tables import read_table
from serieslake.llm.tokens import Vocabulary
from serieslake.llm.toxicity import ToxicityModel
from serieslake.operators.staging import checkpoint, staging_area


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are kept."""
    return ToxicityModel.fit(
        docs, toxicity_training_labels(spark, sf_dir)
    ).keep_ordinary(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove text blocks seen in earlier documents and drop documents that lose all their words."""
    return LineDedup().deduplicate(docs, length_column=_get_length_column(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts without words are never clustered."""
    return JaccardJoin().keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and truncate documents to fit each source's budget. Copies keep their `doc_id`."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return SourceMixer().mix(docs, weights, length_column=_get_length_column(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids`, `sequence_id` and `offset`."""
    return GeneticPacker().pack(docs, Vocabulary.load())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with staging_area(spark, "corpus") as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return checkpoint(packing_stage(spark, docs, sf_dir), "sequences")


def _get_length_column(docs: DataFrame) -> str | None:
    return "n_chars" if "n_chars" in docs.columns else None
