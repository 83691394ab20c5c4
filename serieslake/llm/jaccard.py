"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

The overlap of two sets is the sum of their partial overlaps in the rare-shingle fragments (see
`fragments`) and their overlap in the last fragment, which holds the common shingles.

Two sets can also match without sharing a rare shingle if both consist mostly of common shingles,
as in a large cluster of near-duplicates. These *crowded* sets are paired by prefix and positional
filtering on the last fragment (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). To find connected components, each set is first compared with one pivot per
prefix shingle, and then only with sets it is not yet connected to. This keeps the cost of a
near-duplicate cluster linear in its size without splitting any component.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.llm.columns import document_key, row_struct
from serieslake.llm.fragments import compute_fragment_overlaps
from serieslake.llm.tiles import TILE_COLUMNS, assign_tiles
from serieslake.operators.graphs import connected_components
from serieslake.operators.joins import fits_broadcast, salted_join, with_group_aggregate
from serieslake.operators.staging import CheckpointFn, checkpoint, staging_area


class SimilarityGraph(NamedTuple):
    """Similarity graph over equivalence classes of documents with identical shingle sets.

    Each class is represented by its minimum `doc_id`. `members` has `doc_id`, `n_shingles` and
    `representative` for every input row. `pairs` has `representative`, `other` and `similarity`
    for every matching pair of classes.
    """

    members: DataFrame
    pairs: DataFrame


class _Overlaps(NamedTuple):
    documents: DataFrame
    rare_links: DataFrame
    crowded: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose `width`-word shingle sets have Jaccard similarity >= `percent`%.

    ASCII letters are lowercased. A text with fewer than `width` words is a single shingle; a null
    text or one without words has no shingles and matches nothing. Texts are never truncated. Every
    row is a document, even if its id is null or duplicated. The threshold is inclusive. Other
    columns may have any name, and empty input gives an empty result. `max_holders` and `tile_rows`
    only tune performance and never change the result.
    """

    width: int = 5
    percent: int = 75
    max_holders: int = 6
    tile_rows: int = 1024

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` (the component's minimum id) per row."""
        component_id = F.col("first.doc_id").alias("component_id")
        n_shingles = F.col("size").alias("n_shingles")
        return self._grouped(docs).select("document.doc_id", n_shingles, component_id)

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one unchanged row per component, keeping the lowest id (nulls last)."""
        is_first = (F.col("document") == F.col("first")).alias("is_first")
        doc_counts = (
            self._grouped(docs).filter("size > 0").groupBy("document", is_first).count()
        )
        duplicates = checkpoint(
            doc_counts.filter("not is_first or count > 1"), "surplus-documents"
        )
        lookup = F.broadcast(duplicates) if fits_broadcast(duplicates) else duplicates
        rows = docs.select(row_struct(), document_key())
        deduplicated = rows.join(lookup, "document", "left_anti")
        if not duplicates.filter("is_first").isEmpty():
            tied_rows = rows.join(lookup.filter("is_first"), "document", "left_semi")
            deduplicated = deduplicated.union(tied_rows.dropDuplicates(["document"]))
        return deduplicated.select("row.*")

    def links(self, docs: DataFrame) -> SimilarityGraph:
        """Return all matching pairs of distinct sets, about n * n / 2 for n near-duplicates."""
        with staging_area(docs.sparkSession, "jaccard") as stage:
            overlaps = self._overlaps(docs, stage)
            prefixes = self._prefixes(overlaps.crowded).withColumn(
                "component", F.col("set")
            )
            candidates = self._candidates(prefixes, prefixes, stage)
            edges = overlaps.rare_links.union(
                self._verified(candidates, overlaps.crowded)
            )
            edges = edges.groupBy("set", "other").agg(
                F.max("similarity").alias("similarity")
            )

            classes = overlaps.documents.filter("size > 0").groupBy("set")
            classes = stage(classes.agg(F.min("document.doc_id").alias("id")))
            members = salted_join(
                overlaps.documents, classes, ["set"], ["document"], "left"
            ).select(
                "document.doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("id", "document.doc_id").alias("representative"),
            )
            pairs = _join_pair_sets(stage(edges), classes).select(
                F.least("id", "other_id").alias("representative"),
                F.greatest("id", "other_id").alias("other"),
                "similarity",
            )
            return SimilarityGraph(
                checkpoint(members, "class-members"), checkpoint(pairs, "class-links")
            )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return each row's `document` key, set `size` and its component's `first` document."""
        with staging_area(docs.sparkSession, "jaccard") as stage:
            overlaps = self._overlaps(docs, stage)
            documents = stage(
                _assign_components(
                    overlaps.documents, self._connect(overlaps, stage), "document"
                )
            )
            first_docs = documents.filter("size > 0").groupBy("component")
            first_docs = first_docs.agg(F.min("document").alias("first"))
            grouped = salted_join(
                documents, first_docs, ["component"], ["document"], "left"
            )
            first_doc = F.coalesce("first", "document").alias("first")
            return checkpoint(
                grouped.select("document", "size", first_doc), "components"
            )

    def _overlaps(self, docs: DataFrame, stage: CheckpointFn) -> _Overlaps:
        fragment_results = stage(
            compute_fragment_overlaps(docs, self.width, self.max_holders)
        )
        documents = fragment_results.filter("size is not null")
        documents = documents.select(document_key(F.col("digest")), "set", "size")

        shingles = fragment_results.filter("other is null").withColumn(
            "common", F.explode_outer("common")
        )
        sets = shingles.groupBy("set").agg(
            F.max("size").alias("size"), F.collect_set("common").alias("common")
        )
        sets = stage(sets.withColumn("n_common", F.size("common")))

        partial_overlaps = fragment_results.filter("other is not null").groupBy(
            "set", "other"
        )
        pairs = partial_overlaps.agg(F.sum("overlap").alias("overlap"))
        is_candidate = self._covers(F.col("overlap") + F.col("n_common"))
        pairs = (
            pairs.join(sets, "set")
            .filter(is_candidate)
            .join(_prefix_other_columns(sets), "other")
        )
        crowded_sets = self._crowded(
            sets.filter("size > 0").filter(self._covers(F.col("n_common")))
        )
        return _Overlaps(
            documents, self._linked(pairs, F.col("overlap")), stage(crowded_sets)
        )

    def _crowded(self, sets: DataFrame) -> DataFrame:
        """Filter `common` to shingles shared with another crowded set, sorted rarest first."""
        postings = sets.select("set", "size", F.explode("common").alias("shingle"))
        postings = with_group_aggregate(
            postings, ["shingle"], "holders", F.sum, F.lit(1)
        ).filter("holders > 1")
        sorted_shingles = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
            "shingle"
        ]
        crowded_sets = postings.groupBy("set", "size").agg(
            sorted_shingles.alias("common")
        )
        return crowded_sets.filter(self._covers(F.size("common").cast("long")))

    def _connect(self, overlaps: _Overlaps, stage: CheckpointFn) -> DataFrame:
        """Return the `component` of each `set` that is not the root of its component."""
        prefixes = self._prefixes(overlaps.crowded)
        pivot_set = F.max(F.struct(F.col("rest") / F.col("size"), "set"))["set"]
        pivots = prefixes.groupBy("shingle").agg(pivot_set.alias("other"))
        pivot_pairs = salted_join(prefixes, pivots, ["shingle"], ["set"]).filter(
            "set != other"
        )
        pivot_pairs = stage(pivot_pairs.select("set", "other").distinct())
        components = _find_components(
            overlaps.rare_links, self._verified(pivot_pairs, overlaps.crowded)
        )

        prefixes = stage(_assign_components(prefixes, components, "shingle"))
        sizes = prefixes.groupBy("shingle", "component").count()
        largest = sizes.groupBy("shingle").agg(
            F.max(F.struct("count", "component")).alias("top")
        )
        probes = salted_join(prefixes, largest, ["shingle"], ["set"])
        probes = stage(probes.filter("component != top.component").drop("top"))
        missed_edges = stage(
            self._verified(self._candidates(probes, prefixes, stage), overlaps.crowded)
        )
        if missed_edges.isEmpty():
            return components
        return _find_components(
            components.withColumnRenamed("component", "other"), missed_edges
        )

    def _prefixes(self, crowded_sets: DataFrame) -> DataFrame:
        """Return prefix shingles, those that could be the first one a matching pair shares.

        `rest` is the number of shingles from that position onward.
        """
        positions = crowded_sets.select(
            "set", "size", F.size("common").alias("n"), F.posexplode("common")
        )
        n_remaining = (F.col("n") - F.col("pos")).cast("long").alias("rest")
        prefixes = positions.select(
            "set", "size", F.col("col").alias("shingle"), n_remaining
        )
        return prefixes.filter(self._covers(F.col("rest")))

    def _candidates(
        self, probes: DataFrame, prefixes: DataFrame, stage: CheckpointFn
    ) -> DataFrame:
        """Return cross-component pairs that pass the prefix and positional filters."""
        others = _prefix_other_columns(prefixes).withColumnRenamed(
            "other_shingle", "shingle"
        )
        probes, others = assign_tiles(
            probes, others, "shingle", ("set", "other"), self.tile_rows, stage
        )
        pairs = (
            probes.join(others, ["shingle", *TILE_COLUMNS])
            .filter("component != other_component")
            .filter(self._suffices(F.least("rest", "other_rest")))
        )
        canonical_pair = F.least("set", "other").alias("set"), F.greatest(
            "set", "other"
        ).alias("other")
        return stage(pairs.select(*canonical_pair).distinct())

    def _verified(self, pairs: DataFrame, crowded_sets: DataFrame) -> DataFrame:
        return self._linked(_join_pair_sets(pairs, crowded_sets), F.lit(0).cast("long"))

    def _linked(self, pairs: DataFrame, rare_overlap: Column) -> DataFrame:
        """Add the common-shingle overlap and keep the pairs that meet the similarity threshold."""
        overlap = rare_overlap + F.size(F.array_intersect("common", "other_common"))
        similarity = overlap / (F.col("size") + F.col("other_size") - overlap)
        edges = pairs.filter(self._suffices(overlap))
        return edges.select("set", "other", similarity.alias("similarity"))

    def _covers(self, overlap: Column) -> Column:
        """Check whether sharing `overlap` shingles could be enough for a set to match any other."""
        return 100 * overlap.cast("long") >= self.percent * F.col("size")

    def _suffices(self, overlap: Column) -> Column:
        """Check the Jaccard threshold, where the union is `size + other_size - overlap`."""
        total_size = F.col("size") + F.col("other_size")
        return (100 + self.percent) * overlap >= self.percent * total_size


def _prefix_other_columns(sets: DataFrame) -> DataFrame:
    return sets.toDF(
        *("other" if name == "set" else f"other_{name}" for name in sets.columns)
    )


def _join_pair_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    with_left_set = salted_join(pairs, sets, ["set"], ["other"])
    return salted_join(with_left_set, _prefix_other_columns(sets), ["other"], ["set"])


def _find_components(edges: DataFrame, extra_edges: DataFrame) -> DataFrame:
    all_edges = edges.select("set", "other").union(extra_edges.select("set", "other"))
    return connected_components(
        all_edges.toDF("source", "target"), []
    ).withColumnRenamed("node", "set")


def _assign_components(df: DataFrame, components: DataFrame, salt_by: str) -> DataFrame:
    labelled = salted_join(df, components, ["set"], [salt_by], "left")
    return labelled.withColumn("component", F.coalesce("component", "set"))
