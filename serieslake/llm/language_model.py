"""Score whole documents with a GRU language model trained on the corpus.

The network predicts the end-of-text token, one of the most frequent words, or a catch-all symbol
for any other word. That symbol's probability is split using exact counts over the full vocabulary,
so the model covers every word it was trained on. Training is data-parallel and reads every token:
in each pass, replicas start from the same parameters, train on their own shard of the documents,
and have their parameters averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.llm.batches import (
    lists,
    pack_binary,
    split_batches,
    segment_sums,
    unpack_binary,
)
from serieslake.llm.columns import prepare_texts
from serieslake.llm.gru import END, GruNetwork
from serieslake.llm.word_counts import END_TOKEN, WordCounts, hash_tokens
from serieslake.llm.words import compute_random_keys
from serieslake.operators.staging import checkpoint, staged
from serieslake.operators.tasks import shuffle_task_count

_OTHER_WORD, _FIRST_WORD = 1, 2
# Additive smoothing pseudocount, also used as the combined count of all unseen words.
_SMOOTHING = 0.5
_AVERAGING_FAN_IN = 16
_ENCODED_SCHEMA = (
    "doc_id bigint, serial bigint, learn boolean, draw bigint, n_tokens bigint, symbols binary,"
    " head_known bigint, head_score double, tail array<bigint>"
)
_REPLICA_SCHEMA = "replica bigint, tokens bigint, parameters binary"


@dataclass(frozen=True)
class LanguageModel:
    """Word counts and a trained network.

    Tokens are words with ASCII letters lowercased, followed by one end-of-text token.
    """

    counts: WordCounts
    network: GruNetwork
    symbol_shares: np.ndarray
    parameters: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

        `n_known` counts tokens seen in training. Both scores are log10 probabilities of the whole
        text: `base_score` from unigram counts with add-0.5 smoothing, and `score` from the network.
        A null or empty text has only the end-of-text token. Every row is scored regardless of
        length, including duplicates and rows without an id. Other columns are ignored, and empty
        input gives an empty result.
        """
        with staged(self.encode(docs, F.lit(False)), "encoded-texts") as encoded:
            return self.score_encoded(encoded)

    def encode(self, docs: DataFrame, is_train: Column) -> DataFrame:
        """Return each row's symbols, head-vocabulary count and score, and tail tokens."""
        tokens = np.append(END_TOKEN, self.counts.head)
        counts = np.concatenate([[self.counts.texts], self.counts.head_counts, [0]])
        log_counts = np.log10(counts + _SMOOTHING)
        symbols = np.full(len(counts), _OTHER_WORD, np.uint16)
        symbols[: len(self.symbol_shares) - 1] = [
            END,
            *range(_FIRST_WORD, len(self.symbol_shares)),
        ]

        def encode_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            head_index = pd.Index(tokens)
            for batch in split_batches(batches):
                hashes, bounds = hash_tokens(batch["text"])
                # Tokens not in the head get index -1, which selects the trailing zero count.
                indices = head_index.get_indexer(hashes)
                tail_positions = np.flatnonzero(indices < 0)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "serial": batch["serial"],
                        "learn": batch["learn"],
                        "draw": compute_random_keys(
                            batch["doc_id"],
                            segment_sums(hashes, bounds),
                            batch["serial"],
                        ),
                        "n_tokens": np.diff(bounds),
                        "symbols": pack_binary(symbols[indices], bounds),
                        "head_known": segment_sums(counts[indices] > 0, bounds),
                        "head_score": np.add.reduceat(log_counts[indices], bounds[:-1]),
                        "tail": lists(
                            hashes[tail_positions],
                            np.searchsorted(tail_positions, bounds),
                        ),
                    }
                )

        return prepare_texts(docs, is_train.alias("learn")).mapInArrow(
            encode_partition, _ENCODED_SCHEMA
        )

    def score_encoded(self, encoded: DataFrame) -> DataFrame:
        """Compute the same result as `score` from the materialized output of `encode`."""
        network = self.network
        parameters = self.parameters
        log_probs = np.log(self.symbol_shares)

        def compute_log_likelihood_ratio(texts: pa.Array) -> pa.Array:
            symbols, bounds = unpack_binary(texts, np.uint16)
            unigram_scores = np.add.reduceat(log_probs[symbols], bounds[:-1])
            network_scores = network.log_likelihoods(parameters, symbols, bounds)
            return pa.array((network_scores - unigram_scores) / math.log(10))

        tail_tokens = encoded.select("serial", F.explode("tail").alias("token"))
        known_tail_tokens = tail_tokens.join(self.counts.tail, "token")
        tail_scores = known_tail_tokens.groupBy("serial").agg(
            F.count("*").alias("tail_known"),
            F.sum(F.log10(1 + F.col("count") / _SMOOTHING)).alias("tail_score"),
        )
        with_gain = encoded.withColumn(
            "gain", F.arrow_udf(compute_log_likelihood_ratio, "double")("symbols")
        )
        rows = with_gain.join(tail_scores, "serial", "left").fillna(
            0, ["tail_known", "tail_score"]
        )
        log_total = math.log10(_smoothed_total(self.counts))
        base_score = (
            F.col("head_score") + F.col("tail_score") - F.col("n_tokens") * log_total
        )
        scores = rows.select(
            "doc_id",
            "n_tokens",
            (F.col("head_known") + F.col("tail_known")).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.col("gain")).alias("score"),
        )
        return checkpoint(scores, "text-scores")


@dataclass(frozen=True)
class Trainer:
    """Trains a `LanguageModel` with the given architecture and hyperparameters.

    The network models up to `vocabulary` words, grouped into `classes` classes. Documents are split
    into `passes` passes, and each pass is sharded across replicas of about `replica_tokens` tokens.
    Each replica takes `steps` steps over windows of `window` tokens. An epoch therefore sees every
    token once, and task size does not grow with the corpus. `max_head` limits how many counts are
    held in memory and never changes their values. With no training documents, every token is
    unknown and has a unigram probability of one.
    """

    vocabulary: int = 4096
    classes: int = 48
    embedding_size: int = 12
    state_size: int = 24
    window: int = 16
    steps: int = 96
    replica_tokens: int = 1 << 20
    passes: int = 4
    epochs: int = 1
    learning_rate: float = 0.02
    max_head: int = 1 << 19
    seed: int = 0

    def fit(self, docs: DataFrame) -> LanguageModel:
        """Train a model on all documents."""
        untrained = self._untrained(docs)
        with staged(untrained.encode(docs, F.lit(True)), "encoded-texts") as encoded:
            return self._trained(untrained, encoded)

    def fit_and_score(
        self, docs: DataFrame, is_train: Column
    ) -> tuple[LanguageModel, DataFrame]:
        """Train on the rows where `is_train` is true and score all rows, encoding only once."""
        untrained = self._untrained(docs.where(is_train))
        with staged(untrained.encode(docs, is_train), "encoded-texts") as encoded:
            model = self._trained(untrained, encoded.where("learn"))
            return model, model.score_encoded(encoded)

    def _untrained(self, docs: DataFrame) -> LanguageModel:
        counts = WordCounts.of(docs, max(self.max_head, self.vocabulary))
        # Exclude words seen only once so the network learns to expect out-of-vocabulary words.
        vocab_counts = counts.head_counts[counts.head_counts > 1][: self.vocabulary]
        probs = np.concatenate([[counts.texts, 0], vocab_counts]) + _SMOOTHING
        probs[_OTHER_WORD] += max(_smoothed_total(counts) - probs.sum(), 0)
        probs /= probs.sum()
        # Balance classes by total sqrt(probability), so frequent words fall into small classes.
        cumulative = np.cumsum(np.sqrt(probs))
        splits = (
            np.searchsorted(
                cumulative, np.arange(1, self.classes) * cumulative[-1] / self.classes
            )
            + 1
        )
        bounds = np.unique([END, _OTHER_WORD, _FIRST_WORD, *splits, len(probs)])
        network = GruNetwork(bounds, self.embedding_size, self.state_size)
        return LanguageModel(counts, network, probs, network.initial(probs, self.seed))

    def _trained(self, model: LanguageModel, encoded: DataFrame) -> LanguageModel:
        replicas = max(1, -(-model.counts.total // (self.passes * self.replica_tokens)))
        shard_id = F.col("draw") % (self.passes * replicas)
        learning_rates = np.linspace(
            self.learning_rate, 0, self.epochs * self.passes * self.steps, False
        )
        parameters = model.parameters
        for pass_index, pass_rates in enumerate(learning_rates.reshape(-1, self.steps)):
            texts = encoded.where(
                F.floor(shard_id / replicas) == pass_index % self.passes
            )
            texts = texts.select(
                (shard_id % replicas).alias("replica"), "draw", "symbols"
            )
            parameters = self._pass(
                model.network, parameters, pass_rates, texts, replicas
            )
        return replace(model, parameters=parameters)

    def _pass(
        self,
        network: GruNetwork,
        initial_parameters: np.ndarray,
        learning_rates: np.ndarray,
        texts: DataFrame,
        replicas: int,
    ) -> np.ndarray:
        def train_replica(shard: pa.Table) -> pa.Table:
            symbols = unpack_binary(shard.sort_by("draw")["symbols"], np.uint16)[0]
            parameters = network.train(
                initial_parameters, symbols, self.window, learning_rates
            )
            return _make_replica_row(shard, len(symbols), parameters)

        # Shards are small but compute-heavy, so Spark must not coalesce their partitions.
        n_partitions = min(replicas, shuffle_task_count(texts.sparkSession))
        texts = texts.withColumn("replica", F.col("replica").cast("int"))
        partitioned = texts.repartitionById(n_partitions, "replica")
        trained = partitioned.groupBy("replica").applyInArrow(
            train_replica, _REPLICA_SCHEMA
        )
        while replicas > 1:
            trained = trained.groupBy("replica").applyInArrow(
                _average_replicas, _REPLICA_SCHEMA
            )
            replicas = -(-replicas // _AVERAGING_FAN_IN)
        rows = trained.collect()
        return (
            np.frombuffer(rows[0].parameters, np.float32)
            if rows
            else initial_parameters
        )


def _average_replicas(replicas: pa.Table) -> pa.Table:
    replicas = replicas.sort_by("parameters")
    stacked = unpack_binary(replicas["parameters"], np.float32)[0].reshape(
        len(replicas), -1
    )
    n_tokens = replicas["tokens"].to_numpy()
    return _make_replica_row(
        replicas, n_tokens.sum(), np.average(stacked, axis=0, weights=n_tokens)
    )


def _make_replica_row(
    group: pa.Table, n_tokens: int, parameters: np.ndarray
) -> pa.Table:
    """Build a group's result row, keyed by its parent group in the tree aggregation."""
    return pa.table(
        {
            "replica": [group["replica"][0].as_py() // _AVERAGING_FAN_IN],
            "tokens": [n_tokens],
            "parameters": [parameters.astype(np.float32).tobytes()],
        }
    )


def _smoothed_total(counts: WordCounts) -> float:
    return counts.total + _SMOOTHING * (counts.distinct + 1)
