"""Exact word counts for a corpus, with only the most frequent words held in memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.llm.batches import split_batches
from serieslake.llm.columns import prepare_texts
from serieslake.llm.words import TextBlock
from serieslake.operators.staging import checkpoint

# Sentinel used in place of a word hash for the end-of-text token.
END_TOKEN = 0

_TEXT_BYTES_PER_COUNT = 32 << 20
_BANDS_PER_DOUBLING = 8


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes and the offsets of each text within them.

    Words are ASCII-lowercased before hashing, and `END_TOKEN` is appended to each text.
    """
    block = TextBlock(pc.ascii_lower(texts))
    words = block.words()
    hashes = np.insert(block.hashes(words).view(np.int64), words.bounds[1:], END_TOKEN)
    return hashes, words.bounds + np.arange(len(words.bounds))


@dataclass(frozen=True)
class WordCounts:
    """Token counts, split into an in-memory head and a distributed long tail.

    `head` and `head_counts` are sorted by descending frequency. `tail` has the columns `token` and
    `count`. It contains no frequent tokens, so it can be joined without skew.
    """

    head: np.ndarray
    head_counts: np.ndarray
    tail: DataFrame
    texts: int
    total: int
    distinct: int

    @classmethod
    def of(cls, docs: DataFrame, max_head_size: int) -> WordCounts:
        """Count all tokens. The head has at most `max_head_size` words and excludes `END_TOKEN`."""

        def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in split_batches(batches, _TEXT_BYTES_PER_COUNT):
                hashes = np.concatenate(
                    [hash_tokens(batch["text"])[0] for batch in split_batches([block])]
                )
                tokens, counts = np.unique(hashes, return_counts=True)
                yield pa.record_batch({"token": tokens, "count": counts})

        partial_counts = (
            prepare_texts(docs)
            .select("text")
            .mapInArrow(count_tokens, "token bigint, count bigint")
        )
        counts = checkpoint(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
            "word-counts",
        )

        is_word = F.col("token") != END_TOKEN
        band = F.when(is_word, F.floor(_BANDS_PER_DOUBLING * F.log2("count")))
        band_stats = (
            counts.groupBy(band.alias("band"))
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )
        band_sizes = {
            band_id: size for band_id, size, _ in band_stats if band_id is not None
        }
        min_head_band = max(band_sizes, default=0) + 1
        cumulative_size = 0
        for band_id in sorted(band_sizes, reverse=True):
            cumulative_size += band_sizes[band_id]
            min_head_band = (
                band_id if cumulative_size <= max_head_size else min_head_band
            )
        head = counts.filter(band >= min_head_band).toArrow()
        head = head.sort_by([("count", "descending"), ("token", "ascending")])
        return cls(
            head=head["token"].to_numpy(),
            head_counts=head["count"].to_numpy(),
            tail=counts.filter(band < min_head_band),
            texts=sum(total for band_id, _, total in band_stats if band_id is None),
            total=sum(total for _, _, total in band_stats),
            distinct=sum(size for _, size, _ in band_stats),
        )
