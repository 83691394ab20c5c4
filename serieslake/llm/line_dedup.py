"""Deduplicate blocks of lines across documents using pairwise alignment.

Documents that share a rare line are paired and aligned by patience diff on their line hashes.
Matching blocks, including moved ones, are removed from the later document. A frequent line would
generate too many pairs, so documents containing it are paired only with the earliest of them. This
covers every line long enough to be a block on its own. Shorter lines are matched as runs of lines
against the earliest document containing each run. A line is therefore removed if and only if it is
part of a sufficiently long block found in an earlier document, however many documents share it.
The earliest document always keeps its copy.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.llm.batches import lengths_to_bounds, lists
from serieslake.llm.columns import NOT_SPACE, document_key, row_struct, replace_text
from serieslake.llm.line_runs import find_shortest_runs
from serieslake.llm.patience import find_common_blocks, find_moved_blocks
from serieslake.operators.joins import salted_join
from serieslake.operators.staging import CheckpointFn, checkpoint, staging_area


@dataclass(frozen=True)
class LineDedup:
    """Removes duplicate blocks of at least `min_block_chars` from rows with `doc_id` and `text`.

    Lines are split on line feeds and trimmed of whitespace before being compared or measured.
    A line is rare if it appears in at most `max_holders` documents. Blank lines never generate
    candidate pairs but may be part of a block. Repetition within a single document is out of scope.
    `max_holders` affects which documents are listed in `copied_from`, but not what is removed.

    Documents are ordered by id with nulls last, and ties are broken by a hash of the text. Rows
    with the same id and text count as one document and each receives its result. Null and empty
    texts are unchanged, and long texts are aligned without truncation. Other columns may have any
    name. Empty input gives an empty result.
    """

    max_holders: int = 8
    min_block_chars: int = 40

    def report(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, deduplicated `text`, `n_removed_lines` and `copied_from` ids per row."""
        return self._edited(docs.select("doc_id", "text")).select(
            "row.doc_id",
            F.coalesce("shortened", "row.text").alias("text"),
            F.coalesce(F.array_size("removed"), F.lit(0)).alias("n_removed_lines"),
            F.coalesce("copied_from", F.array()).alias("copied_from"),
        )

    def deduplicate(
        self, docs: DataFrame, length_column: str | None = None
    ) -> DataFrame:
        """Remove duplicate blocks from each text and drop rows that lose all their words.

        If `length_column` is given, it is updated with the new length of each modified text.
        """
        deduped_text = F.col("shortened")
        retained = self._edited(docs).filter(
            deduped_text.isNull() | deduped_text.rlike(NOT_SPACE)
        )
        return replace_text(retained, deduped_text, length_column)

    def deletions(self, docs: DataFrame) -> DataFrame:
        """Return the `removed` line numbers and `copied_from` ids for each modified `document`."""
        with staging_area(docs.sparkSession, "lines") as stage:
            fingerprints = stage(_compute_line_fingerprints(docs))
            pairs = stage(self._overlapping_pairs(fingerprints, stage))
            earlier_docs = fingerprints.select("document", "hashes").toDF(
                "earlier", "theirs"
            )
            pairs = salted_join(pairs, earlier_docs, ["earlier"], ["document"])
            aligned = F.explode(self._aligned_lines()).alias("line")
            lines = pairs.join(fingerprints, "document").select(
                "document", "earlier", aligned
            )
            lines = lines.union(self._lines_of_shared_runs(fingerprints, stage))
            deletions = lines.groupBy("document").agg(
                F.sort_array(F.collect_set("line")).alias("removed"),
                F.sort_array(F.collect_set("earlier.doc_id")).alias("copied_from"),
            )
            return checkpoint(deletions, "line-deletions")

    def _overlapping_pairs(
        self, fingerprints: DataFrame, stage: CheckpointFn
    ) -> DataFrame:
        """Return the candidate (`document`, `earlier`) pairs to align."""
        hashes = F.array_except("hashes", F.array(F.xxhash64(F.lit(""))))
        postings = fingerprints.select("document", F.explode(hashes).alias("line"))
        line_stats = postings.groupBy("line").agg(
            F.count("*").alias("holders"), F.min("document").alias("earlier")
        )
        postings = stage(
            salted_join(
                postings, line_stats.filter("holders > 1"), ["line"], ["document"]
            )
        )
        rare_lines = postings.filter(F.col("holders") <= self.max_holders).select(
            "line", "document"
        )
        pairs = rare_lines.join(rare_lines.toDF("line", "earlier"), "line").select(
            "document", "earlier"
        )
        earliest_pairs = postings.select("document", "earlier")
        return pairs.union(earliest_pairs).filter("earlier < document").distinct()

    def _aligned_lines(self) -> Column:
        def find_duplicate_lines(
            hashes: list[int], lengths: list[int], earlier_hashes: list[int]
        ) -> list[int]:
            blocks = find_common_blocks(hashes, earlier_hashes)
            blocks += find_moved_blocks(hashes, earlier_hashes, blocks)
            sizes = (sum(lengths[block.start : block.stop]) for block in blocks)
            long_blocks = (
                block
                for block, size in zip(blocks, sizes)
                if size >= self.min_block_chars
            )
            return [line for block in long_blocks for line in block]

        def align_pairs(
            hashes: pa.Array, lengths: pa.Array, earlier_hashes: pa.Array
        ) -> pa.Array:
            lines = list(
                map(
                    find_duplicate_lines,
                    *map(_as_lists, (hashes, lengths, earlier_hashes)),
                )
            )
            return pa.array(lines, pa.list_(pa.int32()))

        return F.arrow_udf(align_pairs, "array<int>")("hashes", "lengths", "theirs")

    def _lines_of_shared_runs(
        self, fingerprints: DataFrame, stage: CheckpointFn
    ) -> DataFrame:
        """Return each `line` of a duplicate run with its `document` and the run's earliest document.

        Runs are matched without alignment, which could split a block at a repeated line.
        """
        doc_runs = stage(fingerprints.select("document", F.inline(self._runs())))
        run_stats = doc_runs.groupBy("run").agg(
            F.count("*").alias("copies"), F.min("document").alias("earlier")
        )
        shared_runs = salted_join(
            doc_runs, run_stats.filter("copies > 1"), ["run"], ["document"]
        )
        line = F.explode(F.sequence("first", "last")).alias("line")
        return shared_runs.filter("earlier < document").select(
            "document", "earlier", line
        )

    def _runs(self) -> Column:
        def find_document_runs(hashes: list[int], lengths: list[int]) -> np.ndarray:
            runs = find_shortest_runs(hashes, lengths, self.min_block_chars)
            return np.array(runs, np.int64).reshape(-1, 3)

        def find_batch_runs(hashes: pa.Array, lengths: pa.Array) -> pa.Array:
            runs_per_doc = list(
                map(find_document_runs, _as_lists(hashes), _as_lists(lengths))
            )
            run_hashes, first, last = np.concatenate(
                [np.empty((0, 3), np.int64), *runs_per_doc]
            ).T
            fields = run_hashes, first.astype(np.int32), last.astype(np.int32)
            runs = pa.StructArray.from_arrays(fields, ["run", "first", "last"])
            return lists(
                runs, lengths_to_bounds([len(doc_runs) for doc_runs in runs_per_doc])
            )

        return_type = "array<struct<run: bigint, first: int, last: int>>"
        return F.arrow_udf(find_batch_runs, return_type)("hashes", "lengths")

    def _edited(self, docs: DataFrame) -> DataFrame:
        rows = docs.select(row_struct(), document_key())
        rows = rows.join(self.deletions(docs), "document", "left")
        # Send only texts with deletions to Python; asNondeterministic prevents repeated evaluation.
        remove_lines_udf = F.arrow_udf(_remove_lines, "string").asNondeterministic()
        text_to_edit = F.when(F.isnotnull("removed"), F.make_valid_utf8("row.text"))
        return rows.withColumn("shortened", remove_lines_udf(text_to_edit, "removed"))


def _compute_line_fingerprints(docs: DataFrame) -> DataFrame:
    """Return the line `hashes` and `lengths` for each `document`."""
    lines = F.transform(F.split("text", "\n"), _trim_whitespace).alias("lines")
    return (
        docs.filter(F.isnotnull("text"))
        .select(document_key(), lines)
        .select(
            "document",
            F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
            F.transform("lines", lambda line: F.length(line)).alias("lengths"),
        )
        .distinct()
    )


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(string.whitespace))


def _as_lists(column: pa.Array) -> Iterator[list[int]]:
    return (cell.values.to_numpy().tolist() for cell in column)


def _remove_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def drop_lines(text: str, line_numbers: set[int]) -> str:
        return "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in line_numbers
        )

    deduped_texts = [
        drop_lines(text.as_py(), set(line_numbers.as_py())) if text.is_valid else None
        for text, line_numbers in zip(texts, removed)
    ]
    return pa.array(deduped_texts, pa.string())
