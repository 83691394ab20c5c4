"""Sequence packing with an island-model grouping genetic algorithm.

Document chunks are randomly partitioned into shards of a few thousand, so each shard reflects the
corpus's length distribution. Several islands, each a separate Spark group, evolve packings of one
shard to minimize the sequence count. After each epoch, an island's best packing migrates to its
neighbour through the shuffle. The search uses only lengths; the best packing is applied to the
chunks at the end.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.llm.best_fit import offsets_in_bins
from serieslake.llm.grouping_genetic import Island
from serieslake.llm.tokens import Vocabulary, tokenize_documents
from serieslake.operators.staging import checkpoint, staging_area
from serieslake.operators.tasks import shuffle_task_count

_INDIVIDUAL_SCHEMA = "shard bigint, island int, n_bins bigint, evenness bigint, lengths binary, packing binary"


@dataclass(frozen=True)
class GeneticPacker:
    """Packs each shard using `islands` islands of `population` packings each.

    Each island produces `children` offspring per epoch. All randomness derives from `seed`, so
    reruns and task retries are deterministic.
    """

    capacity: int = 2048
    shard_size: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 24
    seed: int = 0

    def pack(
        self, docs: DataFrame, vocabulary: Vocabulary, with_ids: bool = True
    ) -> DataFrame:
        """Return the `tokenize_documents` chunks, packed contiguously by `sequence_id` and `offset`.

        Null and empty texts yield only the end token, and long texts are split without truncation.
        Duplicate rows and rows with a null id are packed normally; a hash breaks ties between
        chunks of equal length. Other columns are ignored. Empty input produces an empty result.
        """
        chunks = checkpoint(
            tokenize_documents(docs, vocabulary, self.capacity, with_ids), "pieces"
        )
        return self.place(chunks).drop("draw")

    def place(self, chunks: DataFrame) -> DataFrame:
        """Add `sequence_id` and `offset` to materialized rows with a `length` and a random `draw`."""
        n_shards = max(1, -(-chunks.count() // self.shard_size))
        sharded = chunks.withColumn(
            "shard", F.pmod("draw", F.lit(n_shards)).cast("long")
        )

        def apply_packing(shard_chunks: pa.Table, best_packing: pa.Table) -> pa.Table:
            shard_chunks = shard_chunks.sort_by(
                [("length", "ascending"), ("draw", "ascending")]
            )
            bins = np.frombuffer(best_packing["packing"][0].as_py(), np.int32).astype(
                np.int64
            )
            offsets = offsets_in_bins(shard_chunks["length"].to_numpy(), bins)
            sequence_ids = bins * n_shards + shard_chunks["shard"].to_numpy()
            shard_chunks = shard_chunks.drop_columns("shard").append_column(
                "sequence_id", pa.array(sequence_ids)
            )
            return shard_chunks.append_column("offset", pa.array(offsets))

        cogrouped = sharded.groupBy("shard").cogroup(
            self._winners(sharded).groupBy("shard")
        )
        schema = f"{chunks.schema.toDDL()}, sequence_id bigint, offset bigint"
        return cogrouped.applyInArrow(apply_packing, schema)

    def _winners(self, sharded: DataFrame) -> DataFrame:
        """Return the best `packing` per `shard`, with chunks ordered by ascending length."""
        spark = sharded.sparkSession
        lengths = F.sort_array(F.collect_list(F.col("length").cast("int"))).alias(
            "lengths"
        )
        island_id = F.explode(F.sequence(F.lit(0), F.lit(self.islands - 1)))
        individuals = (
            sharded.groupBy("shard").agg(lengths).withColumn("island", island_id)
        )
        with staging_area(spark, "islands") as stage:
            for epoch in range(self.epochs):
                # Islands are small but CPU-heavy, so Spark must not coalesce their partitions.
                repartitioned = individuals.repartition(
                    shuffle_task_count(spark), "shard", "island"
                )
                islands = repartitioned.groupBy("shard", "island")
                individuals = stage(
                    islands.applyInArrow(self._epoch(epoch), _INDIVIDUAL_SCHEMA)
                )
            best_packing = F.min(F.struct("n_bins", "evenness", "packing"))["packing"]
            return checkpoint(
                individuals.groupBy("shard").agg(best_packing.alias("packing")),
                "packings",
            )

    def _epoch(self, epoch: int) -> Callable[[pa.Table], pa.Table]:
        def evolve_island(individuals: pa.Table) -> pa.Table:
            shard_id = individuals["shard"][0].as_py()
            island_id = individuals["island"][0].as_py()
            lengths = individuals["lengths"][0].as_py()
            lengths = (
                np.frombuffer(lengths, np.int32)
                if epoch
                else np.array(lengths, np.int32)
            )
            rng = np.random.default_rng([self.seed, shard_id, island_id, epoch])
            island = Island(lengths, self.capacity, rng)
            if epoch:
                serialized = sorted(individuals["packing"].to_pylist())
                packings = [np.frombuffer(packing, np.int32) for packing in serialized]
            else:
                packings = island.founders(self.population)
            packings = island.evolve(packings, self.population, self.children)
            target_islands = [island_id] * len(packings) + [
                (island_id + 1) % self.islands
            ]
            packings.append(packings[0])
            n_bins, evenness = zip(*map(island.cost, packings))
            return pa.table(
                {
                    "shard": [shard_id] * len(target_islands),
                    "island": pa.array(target_islands, pa.int32()),
                    "n_bins": n_bins,
                    "evenness": evenness,
                    "lengths": [lengths.tobytes()] * len(target_islands),
                    "packing": [packing.tobytes() for packing in packings],
                }
            )

        return evolve_island


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Build `input_ids`, `offsets` and `doc_ids` per `sequence_id` from chunks with token ids."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.reduce(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("input_ids"),
            F.col("parts.offset").alias("offsets"),
            F.col("parts.doc_id").alias("doc_ids"),
        )
    )
