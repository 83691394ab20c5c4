"""Mix sources to target weights with exact word budgets, using only built-in Spark functions.

Each document gets a hash-based random sort key. Each source is range-partitioned and sorted by
that key, then cut off where the cumulative word count reaches its budget. A budget larger than the
source is filled with full epochs first. No step requires a source to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.llm.columns import (
    NOT_SPACE,
    SPACE,
    quoted_columns,
    row_struct,
    replace_text,
    word_count,
)
from serieslake.operators.joins import lookup_join
from serieslake.operators.staging import CheckpointFn, checkpoint, staging_area
from serieslake.operators.tasks import shuffle_task_count


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern` in code point order, nulls last."""
    with staging_area(docs.sparkSession, "sources") as stage:
        sources = docs.select("source").distinct().withColumn("all", F.lit(True))
        order_by = [F.col("source").asc_nulls_last()]
        ranked = with_prefix_sums(sources, "all", order_by, F.lit(1), stage)
        weight = F.lit([float(weight) for weight in pattern])[
            F.col("before") % len(pattern)
        ]
        return checkpoint(ranked.select("source", weight.alias("weight")), "weights")


def with_prefix_sums(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column],
    value: Column,
    stage: CheckpointFn,
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value` per group. `group_col` must be non-null.

    Rows are range-partitioned in sort order. Only partition totals are combined across partitions,
    and each partition adds its local running sum to the resulting offset. The partitioned data is
    checkpointed because range boundaries are sampled and could otherwise differ between the two
    reads or after an executor is lost.
    """
    partitioned = df.repartitionByRange(
        shuffle_task_count(df.sparkSession), group_col, *order_by
    )
    partitioned = stage(partitioned.withColumn("range", F.spark_partition_id()))

    def sum_preceding(
        amount: Column, partition_cols: Sequence[str], sort_cols: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(amount).over(window), F.lit(0))

    range_keys = [group_col, "range"]
    totals = partitioned.groupBy(range_keys).agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *range_keys,
        sum_preceding(F.col("total"), [group_col], ["range"]).alias("offset"),
    )
    prefix_sum = F.col("offset") + sum_preceding(value, range_keys, order_by)
    return (
        partitioned.join(offsets, range_keys)
        .withColumn("before", prefix_sum)
        .drop("range", "offset")
    )


@dataclass(frozen=True)
class SourceMixer:
    """Mixes documents with `doc_id`, `text` and `source` using a table of `source` and `weight`.

    A total of `volume` times the corpus word count is allocated to sources by weight. Each target
    is capped at `max_epochs` times the source size, and the excess is redistributed until no source
    exceeds its cap. A source's budget is its target rounded to a whole number of words.

    A null source is treated like any other. Sources without a positive weight get no budget, and
    weights are summed for sources listed more than once. Null and empty texts have no words and are
    excluded; a text longer than the budget is truncated. Duplicate rows and rows without an id all
    count. The result depends only on the rows and `seed`. Other columns may have any name. Empty
    input gives an empty result.
    """

    volume: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def plan(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, words `taken` and `source` per row."""
        sampled_words = (F.col("epochs") * F.col("size") + F.col("extra")).alias(
            "taken"
        )
        return self._plan(docs, weights).select(
            "doc_id", "size", "source_size", "target", sampled_words, "source"
        )

    def mix(
        self, docs: DataFrame, weights: DataFrame, length_column: str | None = None
    ) -> DataFrame:
        """Return each row once per epoch that includes it, truncating the row at the cutoff.

        If `length_column` is given, it is updated with the truncated length. Only each source's
        cutoff is joined to the documents, which avoids sorting the texts.
        """
        last_epoch_plan = self._plan(docs, weights).withColumn(
            "cut", F.when(F.col("extra") > 0, F.col("draw"))
        )
        cutoffs = last_epoch_plan.groupBy("key", "epochs").agg(
            F.max("cut").alias("cut")
        )
        cutoffs = checkpoint(cutoffs, "mix-cuts")
        rows = docs.select(row_struct(), *self._keys(docs))
        rows = lookup_join(rows, cutoffs, ["key"], salt_by=["draw"])

        n_copies = F.col("epochs") + F.when(F.col("draw") < F.col("cut"), 1).otherwise(
            0
        )
        full_rows = rows.filter(F.col("row.text").rlike(NOT_SPACE)).select(
            "row", F.explode(F.array_repeat(F.lit(0), n_copies.cast("int")))
        )
        # Rows that share the cutoff's sort key are duplicates; the plan distinguishes them.
        cutoff_docs = rows.filter(F.col("draw") == F.col("cut")).dropDuplicates(["key"])
        cutoff_rows = last_epoch_plan.join(
            cutoff_docs.select("key", "cut", "row"), ["key", "cut"]
        )
        truncated = F.when(
            F.col("extra") < F.col("size"),
            _truncate_to_words(F.col("row.text"), "extra"),
        )
        return full_rows.select("row.*").union(
            replace_text(cutoff_rows, truncated, length_column)
        )

    def _keys(self, docs: DataFrame) -> list[Column]:
        metadata_json = F.to_json(F.struct(*quoted_columns(docs.drop("text"))))
        return [
            _source_key(),
            F.xxhash64(F.lit(self.seed), metadata_json, "text").alias("draw"),
        ]

    def _plan(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return each row's number of full `epochs` and its `extra` words in the partial epoch."""
        size = word_count(F.col("text")).alias("size")
        # A unique row id lets duplicate rows fall into different range partitions.
        row_id = F.monotonically_increasing_id().alias("serial")
        with staging_area(docs.sparkSession, "mix") as stage:
            doc_sizes = stage(
                docs.select("doc_id", "source", *self._keys(docs), size, row_id)
            )
            order_by = [F.col("draw"), F.col("serial")]
            prefix_sums = with_prefix_sums(
                doc_sizes, "key", order_by, F.col("size"), stage
            )
            targets = self._targets(doc_sizes, weights, stage)
            rows = lookup_join(prefix_sums, targets, ["key"], salt_by=["serial"])
            budget = F.round("target").cast("long")
            epochs = F.call_function("div", budget, F.greatest("source_size", F.lit(1)))
            remaining_budget = budget - epochs * F.col("source_size") - F.col("before")
            extra = F.least(F.greatest(remaining_budget, F.lit(0)), "size")
            return checkpoint(
                rows.withColumns({"epochs": epochs, "extra": extra}), "mix-plan"
            )

    def _targets(
        self, doc_sizes: DataFrame, weights: DataFrame, stage: CheckpointFn
    ) -> DataFrame:
        weight = F.col("weight")
        cap = self.max_epochs * F.col("source_size")
        weights = weights.filter(weight > 0).groupBy(_source_key())
        sources = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        sources = sources.join(
            weights.agg(F.sum(weight).alias("weight")), "key", "left"
        )
        sources = stage(sources.fillna({"weight": 0}))

        # Words per unit of weight never decreases, so a capped source stays capped.
        words_per_weight, prev_n_capped = 0.0, -1
        while True:
            is_capped = cap < words_per_weight * weight
            n_capped, total_words, capped_words, uncapped_weight = sources.agg(
                F.count_if(is_capped),
                F.sum("source_size"),
                F.sum(F.when(is_capped, cap).otherwise(0)),
                F.sum(F.when(~is_capped, weight.cast("double"))),
            ).first()
            if n_capped == prev_n_capped or not uncapped_weight:
                break
            words_per_weight = max(
                words_per_weight,
                (self.volume * total_words - capped_words) / uncapped_weight,
            )
            prev_n_capped = n_capped
        target = F.least(cap, words_per_weight * weight).cast("double")
        return sources.select("key", "source_size", target.alias("target"))


def _source_key() -> Column:
    return F.xxhash64(F.to_json(F.struct("source"))).alias("key")


def _truncate_to_words(text: Column, count_col: str) -> Column:
    word_chunks = F.split(text, f"(?<={NOT_SPACE})(?={SPACE})")
    return F.array_join(F.slice(word_chunks, 1, F.col(count_col).cast("int")), "")
