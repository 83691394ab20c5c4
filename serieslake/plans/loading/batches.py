"""Incremental, resumable loading of a backlog in batches."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A batch name contains its end ID and a checksum of all IDs up to and including that ID.
_BATCH_NAME = re.compile(r"up_to_(-?\d+)_-?\d+")
# Number of most recent batches whose checksums are verified against the input.
_MAX_BATCHES_TO_VERIFY = 24


class MergeTarget(Protocol):
    """Stored tables that support idempotent merges."""

    def merge(self, df: DataFrame, batch_name: str | None = None) -> object:
        """Merge the rows and record the batch name, if given."""

    def batches(self) -> set[str]:
        """Return the names of the fully merged batches."""


def merge_backlog(
    df: DataFrame, id_col: str, target: MergeTarget, num_batches: int = 3
) -> None:
    """Merge all rows that may be missing from the target, in batches of consecutive IDs.

    The load resumes after the latest batch whose checksum confirms that the IDs up to its end are
    exactly those already merged. If a late-arriving row has a lower ID, the load falls back to an
    earlier batch whose checksum still matches, or to the start. Verification reads only the ID
    column. When IDs follow arrival order, Parquet statistics let each batch skip unrelated files.
    """
    merged_batches = target.batches()
    end_ids = sorted(
        {int(match[1]) for match in map(_BATCH_NAME.fullmatch, merged_batches) if match}
    )
    expected_names = _build_batch_names(df, id_col, end_ids[-_MAX_BATCHES_TO_VERIFY:])
    verified_end_ids = [
        end for end, name in expected_names.items() if name in merged_batches
    ]
    backlog = (
        df.filter(F.col(id_col) > max(verified_end_ids)) if verified_end_ids else df
    )
    min_id, max_id = backlog.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return
    start_ids = range(min_id, max_id + 1, (max_id - min_id) // num_batches + 1)
    batch_names = _build_batch_names(
        df, id_col, [min(start + start_ids.step - 1, max_id) for start in start_ids]
    )
    for start, (end, name) in zip(start_ids, batch_names.items()):
        target.merge(df.filter(F.col(id_col).between(start, end)), name)


def _build_batch_names(
    df: DataFrame, id_col: str, end_ids: Sequence[int]
) -> dict[int, str]:
    if not end_ids:
        return {}
    id_hash = F.xxhash64(id_col).cast("decimal(28, 0)")
    checksums = df.agg(
        *(F.sum(F.when(F.col(id_col) <= end, id_hash)) for end in end_ids)
    ).first()
    return {
        end: f"up_to_{end}_{checksum or 0}" for end, checksum in zip(end_ids, checksums)
    }
