"""Count partial overlaps between shingle sets, range-partitioned by shingle hash.

This is the vertical partitioning of Rong et al., "Fast and Scalable Distributed Set Similarity
Joins for Big Data Analytics" (2017). The shingle hash space is split into ranges called fragments,
and every set sends each of its shingles to exactly one fragment. A set's id is a hash of its
shingles, so exact duplicates share one set from the start.

A *posting* pairs a shingle with a *holder*, the id of a set that contains it. Each fragment emits
pairs of holders for its *rare* shingles, those in at most `max_holders` sets. *Common* shingles are
grouped by set instead, and together form the final fragment. A shingle known to be common before
the shuffle is sent to its fragment as a single marker in `marks`.

Each block of texts sends one packed row to each fragment. When there are so many fragments that a
row would contain only a few shingles, the hash space is first split into coarser *bands*, and each
band is then repartitioned into fragments. This costs a second shuffle, but keeps hundreds of
shingles per row at any scale.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from serieslake.llm.batches import (
    lengths_to_bounds,
    lists,
    pack_binary,
    concat_ranges,
    split_batches,
    unpack_binary,
)
from serieslake.llm.words import TextBlock, mix, window_hashes, window_starts
from serieslake.operators.tasks import shuffle_task_count

_MIN_FRAGMENTS = 128
_SHINGLES_PER_FRAGMENT = 1 << 20
_TEXT_BYTES_PER_FRAGMENT = 6 * _SHINGLES_PER_FRAGMENT
_TEXT_BYTES_PER_BLOCK = 8 << 20
# A higher fan-out would leave fewer than about 40 of a block's shingles per fragment.
_MAX_FAN_OUT = 1 << 15

# Three record types share the output schema, each leaving the other columns null:
# a document (set, size, doc_id, digest), a partial overlap (set, other, overlap) and a partial
# list of common shingles (set, common).
_FINDING = pa.schema(
    [
        (name, pa.int64())
        for name in ("set", "size", "doc_id", "digest", "other", "overlap")
    ]
    + [("common", pa.list_(pa.int64()))]
)
_SEGMENT = ("shingles", "holders", "marks")
# Output records produced before the shuffle pass through it alongside the segments.
_MESSAGE = pa.schema(
    [*_FINDING, ("fragment", pa.int64()), *((name, pa.binary()) for name in _SEGMENT)]
)


def compute_fragment_overlaps(
    docs_df: DataFrame, width: int, max_holders: int
) -> DataFrame:
    """Return all `_FINDING` records for the `width`-word shingle sets. In a pair, set < other."""
    text_bytes = docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_fragments = max(_MIN_FRAGMENTS, text_bytes // _TEXT_BYTES_PER_FRAGMENT)
    num_bands = (
        num_fragments
        if num_fragments <= _MAX_FAN_OUT
        else math.isqrt(num_fragments) + 1
    )

    def emit_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, _TEXT_BYTES_PER_BLOCK):
            yield from _emit_fragment_messages(block, width, max_holders, num_bands)

    def count_overlaps(messages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _count_fragment(messages, max_holders)

    texts_df = docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("digest"),
        F.col("text").alias("text"),
    )
    # Markers depend on which texts share a block, so a retried task must see the same row order.
    texts_df = texts_df.sortWithinPartitions("digest", "doc_id")
    messages_df = texts_df.mapInArrow(emit_messages, from_arrow_schema(_MESSAGE))
    if num_bands < num_fragments:
        messages_df = _route_to_fragments(messages_df, num_bands)
        num_fragments = num_bands * num_bands
    # Fragments are few and equally sized, so assign them round-robin; hashing would cause skew.
    messages_df = messages_df.withColumn("fragment", F.col("fragment").cast("int"))
    num_partitions = min(num_fragments, shuffle_task_count(docs_df.sparkSession))
    partitioned_df = messages_df.repartitionById(num_partitions, "fragment")
    return partitioned_df.groupBy("fragment").applyInArrow(
        count_overlaps, from_arrow_schema(_FINDING)
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the count per text.

    ASCII letters are lowercased. A text with fewer than `width` words yields one shingle, and a
    text with no words yields none.
    """
    block = TextBlock(pc.ascii_lower(texts))
    words = block.words()
    hashes = block.hashes(words)
    shingles = window_hashes(hashes, width)
    is_shingle = np.zeros(len(hashes), bool)
    is_shingle[window_starts(words, width)] = True
    for count in range(1, width):
        starts = words.bounds[:-1][words.counts == count]
        short_text_hashes = hashes[concat_ranges(starts, np.full(len(starts), count))]
        shingles[starts], is_shingle[starts] = (
            window_hashes(short_text_hashes, count)[::count],
            True,
        )
    shingles = shingles[is_shingle].view(np.int64)
    text_indices = words.owners[is_shingle]

    bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
    for start, end in zip(bounds, bounds[1:]):
        shingles[start:end].sort()
    is_distinct = _is_run_start(shingles) | _is_run_start(text_indices)
    return shingles[is_distinct], np.bincount(
        text_indices[is_distinct], minlength=len(texts)
    )


def _emit_fragment_messages(
    docs: pa.RecordBatch, width: int, max_holders: int, num_fragments: int
) -> Iterator[pa.RecordBatch]:
    batch_results = [
        build_shingle_sets(batch["text"], width) for batch in split_batches([docs])
    ]
    shingles, sizes = map(np.concatenate, zip(*batch_results))
    set_ids = mix(np.diff(lengths_to_bounds(shingles)[lengths_to_bounds(sizes)])).view(
        np.int64
    )

    def make_passthrough_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        fragment_ids = (
            int(set_ids.sum()) % num_fragments + np.arange(len(columns["set"]))
        ) % num_fragments
        return _make_record_batch(_MESSAGE, fragment=fragment_ids, **columns)

    yield make_passthrough_batch(
        set=set_ids, size=sizes, doc_id=docs["doc_id"], digest=docs["digest"]
    )

    is_first_occurrence = np.zeros(len(set_ids), bool)
    is_first_occurrence[np.unique(set_ids, return_index=True)[1]] = True
    shingles = shingles[np.repeat(is_first_occurrence, sizes)]
    holders = np.repeat(set_ids, sizes * is_first_occurrence)

    ordered = np.sort(shingles)
    marks = np.unique(
        ordered[max_holders:][ordered[max_holders:] == ordered[:-max_holders]]
    )
    is_common = _is_in(shingles, marks)
    yield make_passthrough_batch(
        **_group_by_set(shingles[is_common], holders[is_common])
    )
    yield _partition_postings(
        shingles[~is_common], holders[~is_common], marks, num_fragments
    )


def _route_to_fragments(messages_df: DataFrame, num_bands: int) -> DataFrame:
    """Route each band's messages to the `num_bands` fragments within that band.

    Routing is stateless, so a band can be split across any number of tasks.
    """

    def split_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_segment = batch["shingles"].is_valid()
            yield batch.filter(pc.invert(is_segment)).cast(_MESSAGE)
            # `num_bands` rows contain about as many shingles as one block of texts.
            for chunk in pa.table(batch.filter(is_segment)).to_batches(num_bands):
                shingles, holders, marks = (
                    unpack_binary(chunk[name], np.int64)[0] for name in _SEGMENT
                )
                yield _partition_postings(
                    shingles, holders, np.unique(marks), num_bands * num_bands
                )

    num_partitions = shuffle_task_count(messages_df.sparkSession)
    salt = F.pmod(F.xxhash64("set", "doc_id", "shingles"), F.lit(num_bands))
    salted_df = messages_df.withColumn("fragment", F.col("fragment") * num_bands + salt)
    partition_id = (F.col("fragment") * num_partitions / num_bands**2).cast("int")
    partitioned_df = salted_df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("fragment")
    return partitioned_df.mapInArrow(split_bands, messages_df.schema)


def _partition_postings(
    shingles: np.ndarray, holders: np.ndarray, marks: np.ndarray, num_fragments: int
) -> pa.RecordBatch:
    """Pack postings and markers into one row per fragment. `marks` must be sorted ascending."""
    fragment_ids = _assign_fragments(shingles, num_fragments)
    order = np.argsort(fragment_ids, kind="stable")
    fragment_ids = fragment_ids[order]
    mark_fragment_ids = _assign_fragments(marks, num_fragments)
    used_ids = np.union1d(fragment_ids[_is_run_start(fragment_ids)], mark_fragment_ids)
    bounds = np.append(np.searchsorted(fragment_ids, used_ids), len(fragment_ids))
    return _make_record_batch(
        _MESSAGE,
        fragment=used_ids.astype(np.int64),
        shingles=pack_binary(shingles[order], bounds),
        holders=pack_binary(holders[order], bounds),
        marks=pack_binary(
            marks, np.append(np.searchsorted(mark_fragment_ids, used_ids), len(marks))
        ),
    )


def _count_fragment(
    messages: Iterable[pa.RecordBatch], max_holders: int
) -> Iterator[pa.RecordBatch]:
    """Count overlaps, deduplicating and flushing common shingles whenever the buffer doubles."""
    shingles, holders, marks = np.empty((3, 0), np.int64)
    buffer_limit = 2 * _SHINGLES_PER_FRAGMENT
    for batch in messages:
        is_segment = batch["shingles"].is_valid()
        yield batch.select(_FINDING.names).filter(pc.invert(is_segment)).cast(_FINDING)
        shingles, holders, marks = (
            np.append(buffer, unpack_binary(batch[name].drop_null(), np.int64)[0])
            for name, buffer in zip(_SEGMENT, (shingles, holders, marks))
        )
        if len(shingles) + len(marks) > buffer_limit:
            shingles, holders, is_common = _classify_postings(
                shingles, holders, marks, max_holders
            )
            yield _make_record_batch(
                _FINDING, **_group_by_set(shingles[is_common], holders[is_common])
            )
            marks = np.union1d(marks, shingles[is_common])
            shingles, holders = shingles[~is_common], holders[~is_common]
            buffer_limit = max(buffer_limit, 2 * (len(shingles) + len(marks)))

    ordered = np.sort(shingles)
    is_shared = _is_in(
        shingles, np.concatenate([ordered[~_is_run_start(ordered)], marks])
    )
    shingles, holders = shingles[is_shared], holders[is_shared]
    shingles, holders, is_common = _classify_postings(
        shingles, holders, marks, max_holders
    )
    yield _make_record_batch(
        _FINDING, **_group_by_set(shingles[is_common], holders[is_common])
    )
    yield _count_partial_overlaps(
        shingles[~is_common], holders[~is_common], max_holders
    )


def _classify_postings(
    shingles: np.ndarray, holders: np.ndarray, marks: np.ndarray, max_holders: int
) -> tuple[np.ndarray, ...]:
    """Return the sorted, deduplicated postings and a mask of those with a common shingle."""
    shingles, holders, _ = _count_pairs(shingles, holders)
    run_ids = np.cumsum(_is_run_start(shingles)) - 1
    return (
        shingles,
        holders,
        (np.bincount(run_ids)[run_ids] > max_holders) | _is_in(shingles, marks),
    )


def _count_partial_overlaps(
    shingles: np.ndarray, holders: np.ndarray, max_holders: int
) -> pa.RecordBatch:
    left_ids, right_ids = [holders[:0]], [holders[:0]]
    for offset in range(1, max_holders):
        is_same_shingle = shingles[offset:] == shingles[:-offset]
        left_ids.append(holders[:-offset][is_same_shingle])
        right_ids.append(holders[offset:][is_same_shingle])
    set_ids, other_ids, counts = _count_pairs(
        np.concatenate(left_ids), np.concatenate(right_ids)
    )
    return _make_record_batch(_FINDING, set=set_ids, other=other_ids, overlap=counts)


def _assign_fragments(shingles: np.ndarray, num_fragments: int) -> np.ndarray:
    """Assign each shingle to one of `num_fragments` equal ranges of the hash space."""
    high_bits = (shingles >> 32) + (1 << 31)
    return ((high_bits * num_fragments) >> 32).astype(np.min_scalar_type(num_fragments))


def _group_by_set(
    shingles: np.ndarray, holders: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    order = np.argsort(holders)
    starts = np.flatnonzero(_is_run_start(holders[order]))
    common_shingles = lists(shingles[order], np.append(starts, len(order)))
    return {"set": holders[order[starts]], "common": common_shingles}


def _count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the left values, right values and counts of the distinct pairs, sorted ascending."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    starts = np.flatnonzero(_is_run_start(left) | _is_run_start(right))
    return left[starts], right[starts], np.diff(starts, append=len(order))


def _is_run_start(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return np.asarray(pc.is_in(pa.array(values), value_set=pa.array(value_set)))


def _make_record_batch(
    schema: pa.Schema, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a record batch from `columns`, filling the schema's remaining fields with nulls."""
    num_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)
