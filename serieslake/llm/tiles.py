"""Partition a per-key cross join into tiles of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.operators.joins import salted_join
from serieslake.operators.staging import CheckpointFn

TILE_COLUMNS = ("left_block", "right_block")


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    id_cols: tuple[str, str],
    block_size: int,
    checkpoint: CheckpointFn,
) -> tuple[DataFrame, DataFrame]:
    """Add `TILE_COLUMNS` so that any left and right row with the same key share exactly one tile.

    Within a key, each side is hashed by id into blocks of about `block_size` rows, and each block
    is replicated once per block of the other side. Small keys get a single tile. Keys present on
    only one side are dropped.
    """

    def count_blocks(df: DataFrame, block_col: str) -> DataFrame:
        return df.groupBy(key).agg(
            F.ceil(F.count("*") / block_size).alias(f"{block_col}s")
        )

    block_counts_df = checkpoint(
        count_blocks(left, TILE_COLUMNS[0]).join(
            count_blocks(right, TILE_COLUMNS[1]), key
        )
    )

    def add_tile_columns(
        df: DataFrame, id_col: str, block_col: str, other_block_col: str
    ) -> DataFrame:
        return salted_join(df, block_counts_df, [key], [id_col]).select(
            *df.columns,
            F.pmod(F.xxhash64(id_col), F.col(f"{block_col}s")).alias(block_col),
            F.explode(
                F.sequence(F.lit(0).cast("long"), F.col(f"{other_block_col}s") - 1)
            ).alias(other_block_col),
        )

    return add_tile_columns(left, id_cols[0], *TILE_COLUMNS), add_tile_columns(
        right, id_cols[1], *reversed(TILE_COLUMNS)
    )
