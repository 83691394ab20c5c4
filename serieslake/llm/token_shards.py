"""Binary shards of packed token ids that a trainer can memory-map.

Each task tokenizes its own documents, packs the pieces by best-fit decreasing and writes them out,
so neither texts nor ids are shuffled. A shard consists of two files:

- `<shard>.npy`: the token id matrix, one sequence per row, right-padded with the EOS id.
- `<shard>.npz`: one entry per segment, in row order. `cu_seqlens` holds cumulative lengths from 0,
  `resets` the columns where position ids restart, and `doc_id`, `has_doc_id` and `piece` the
  source. The segments of row `r` are those from `row_bounds[r]` to `row_bounds[r + 1]`.

The Parquet table `manifest` lists the shards and is committed last. Shards are named by content
hash and written atomically, so task retries are idempotent and readers never see partial files.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from serieslake.folders import Folder
from serieslake.llm.batches import lengths_to_bounds, lists, pack_binary
from serieslake.llm.best_fit import best_fit_decreasing, offsets_in_bins
from serieslake.llm.columns import prepare_texts
from serieslake.llm.tokens import Vocabulary, tokenize_batches
from serieslake.operators.staging import checkpoint_to
from serieslake.operators.tasks import repartition_evenly, shuffle_task_count
from serieslake.sources.files import open_folder, write_atomic

_MANIFEST_SCHEMA = (
    "shard string, n_sequences bigint, n_segments bigint, n_tokens bigint"
)
_SEQUENCE_SCHEMA = (
    "shard string, row int, n_tokens int, input_ids binary, cu_seqlens array<int>,"
    " position_resets array<int>, doc_ids array<bigint>, pieces array<int>"
)


def write_shards(
    docs: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    shard_tokens: int = 8 << 20,
) -> DataFrame:
    """Write documents to `output_dir` in shards of about `shard_tokens` and return the manifest.

    Long documents are split, never truncated. Null and empty texts produce only the EOS id.
    Duplicate rows and rows with a null id are packed like any other; equal-length pieces are packed
    in input order. Other columns are ignored. Empty input produces an empty manifest. Raises
    `FileExistsError` if the directory already contains a manifest.
    """
    folder = Folder(docs.sparkSession, output_dir)
    if (folder / "manifest").is_complete():
        raise FileExistsError(f"{output_dir} already holds shards.")
    uri, dtype = folder.uri, vocabulary.dtype

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_folder(uri)
        for pieces in _rebatch_by_tokens(
            tokenize_batches(batches, vocabulary, capacity), shard_tokens
        ):
            ids, index = _pack_shard(
                pieces, capacity, np.array(vocabulary.end_id, dtype)
            )
            ids_file, index_file = io.BytesIO(), io.BytesIO()
            np.save(ids_file, ids)
            np.savez(index_file, **index)
            shard = _content_hash(ids, *index.values())
            write_atomic(fs, f"{path}/{shard}.npy", ids_file.getbuffer(), drafts=path)
            write_atomic(fs, f"{path}/{shard}.npz", index_file.getbuffer(), drafts=path)
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "n_sequences": [len(ids)],
                    "n_segments": [len(pieces)],
                    "n_tokens": index["cu_seqlens"][-1:],
                }
            )

    return checkpoint_to(
        prepare_texts(docs).mapInArrow(write_partition, _MANIFEST_SCHEMA),
        folder / "manifest",
    )


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards as one row per sequence, with padded `input_ids` as little-endian bytes.

    `cu_seqlens` starts at 0 in every row, as variable-length attention expects.
    """
    uri = Folder(spark, folder).uri

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_folder(uri)
        for shard in (name for batch in batches for name in batch["shard"].to_pylist()):
            with fs.open_input_file(f"{path}/{shard}.npy") as ids_file:
                ids = np.load(ids_file)
            with fs.open_input_file(f"{path}/{shard}.npz") as index_file:
                index = dict(np.load(index_file))
            yield _build_sequence_batch(shard, ids, index)

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{uri}/manifest")
    return repartition_evenly(
        manifest, ["shard"], shuffle_task_count(spark)
    ).mapInArrow(read_partition, _SEQUENCE_SCHEMA)


def position_ids(position_resets: Iterable[int], capacity: int) -> np.ndarray:
    """Return the position ids of a sequence, restarting from 0 at each segment."""
    columns = np.arange(capacity)
    resets = np.asarray(position_resets)
    return columns - resets[np.searchsorted(resets, columns, side="right") - 1]


def _rebatch_by_tokens(
    batches: Iterable[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.Table]:
    """Yield a table of pieces as soon as `target_tokens` is reached. The last may be smaller."""
    buffered, remaining = [], target_tokens
    for batch in batches:
        while batch.num_rows:
            cumulative_tokens = np.cumsum(batch["length"])
            n_rows = min(
                int(np.searchsorted(cumulative_tokens, remaining)) + 1, batch.num_rows
            )
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining = remaining - cumulative_tokens[n_rows - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining = [], target_tokens
    if buffered:
        yield pa.Table.from_batches(buffered)


def _pack_shard(
    pieces: pa.Table, capacity: int, pad_id: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    lengths = pieces["length"].to_numpy()
    rows = best_fit_decreasing(lengths, capacity)
    offsets = offsets_in_bins(lengths, rows)
    ids = np.full((rows.max() + 1, capacity), pad_id)
    for row, offset, length, piece_ids in zip(rows, offsets, lengths, pieces["ids"]):
        ids[row, offset : offset + length] = np.frombuffer(
            piece_ids.as_buffer(), ids.dtype
        )
    order = np.argsort(rows, kind="stable")
    return ids, {
        "row_bounds": lengths_to_bounds(np.bincount(rows)),
        "cu_seqlens": lengths_to_bounds(lengths[order]),
        "resets": offsets[order].astype(np.int32),
        "doc_id": pieces["doc_id"].fill_null(0).to_numpy()[order],
        "has_doc_id": pieces["doc_id"].is_valid().to_numpy()[order],
        "piece": pieces["piece"].to_numpy()[order],
    }


def _content_hash(*arrays: np.ndarray) -> str:
    digest = xxhash.xxh3_128()
    for array in arrays:
        digest.update(array)
    return digest.hexdigest()


def _build_sequence_batch(
    shard: str, ids: np.ndarray, index: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    bounds = index["row_bounds"]
    resets = index["resets"]
    row_indices = np.arange(len(bounds))
    ends = (resets + np.diff(index["cu_seqlens"])).astype(np.int32)
    return pa.record_batch(
        {
            "shard": pa.repeat(shard, len(ids)),
            "row": row_indices[:-1].astype(np.int32),
            "n_tokens": ends[bounds[1:] - 1],
            "input_ids": pack_binary(ids.ravel(), row_indices * ids.shape[1]),
            "cu_seqlens": lists(np.insert(ends, bounds[:-1], 0), bounds + row_indices),
            "position_resets": lists(resets, bounds),
            "doc_ids": lists(
                pa.array(index["doc_id"], mask=~index["has_doc_id"]), bounds
            ),
            "pieces": lists(index["piece"], bounds),
        }
    )
