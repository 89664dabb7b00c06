"""Near-duplicate clustering: connected components of the document pairs whose shingle similarity meets a threshold.

1. Documents with identical shingle bags are deduplicated to one representative, regardless of the number of copies.
2. BagMinHash signatures are split into LSH bands, and documents with a matching band share a bucket.
3. Buckets are merged into candidate groups keyed by their most central member, the pivot. A pair that shares thirty
   buckets is therefore compared once or twice instead of thirty times.
4. Groups are split into bounded-size blocks that each include the pivot. Each block compares its bags exactly and
   emits one edge per document rather than per pair. This resolves all documents linked to the pivot in linear time.
5. In a multi-block group, unresolved documents may still match a document in another block. Those with too many
   unshared shingles provably cannot and are pruned. The rest are compared against every block, so no link is missed.

Per-bag, per-bucket and per-group statistics are aggregated map-side, materialized, and joined back. Both sides of these
joins are plain tables, so adaptive query execution can split skewed join keys.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc_nulls_last,
    every,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from repomart.llm.arrays import parent_indices
from repomart.llm.bag_minhash import ShingleBags, compute_band_keys
from repomart.llm.batches import Columns, map_groups, map_texts, sanitize_text
from repomart.operators.components import connected_components
from repomart.operators.joins import join_shuffle_hash
from repomart.operators.ranking import first_per_group
from repomart.sources.storage import Scratch, materialize

_SIGNATURES_SCHEMA = "doc_id long, fingerprint binary, size long, buckets array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    With the default bands, the false negative rate is 1 in 200,000 at the threshold and 1 in 10^8 at similarity 0.85.
    A block holds about ``block_documents`` short documents or ``block_shingles`` shingles; neither affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_width: int = 6
    block_documents: int = 512
    block_shingles: int = 2**19


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) with its ``class_id``, the smallest id in its cluster.

    ``is_duplicate`` flags all other documents in the cluster. Words are lowercased for comparison. A text shorter than
    one shingle only matches texts with the same words. Null or blank text matches nothing, and rows with a null id
    are excluded from matching and get a null ``class_id``. Duplicate rows are preserved, other columns are ignored,
    and empty input returns no rows.
    """
    texts = documents.select("doc_id", sanitize_text())
    is_eligible = expr("size > 0 AND doc_id IS NOT NULL")
    with Scratch() as scratch:
        signatures = scratch.materialize(
            map_texts(
                texts,
                lambda batch: _compute_signatures(batch, config),
                _SIGNATURES_SCHEMA,
            )
        )
        agg_exprs = (
            "min(doc_id) AS doc_id",
            "first(size) AS size",
            "first(buckets) AS buckets",
        )
        bags = scratch.materialize(
            signatures.filter(is_eligible)
            .groupBy("fingerprint")
            .agg(*map(expr, agg_exprs))
        )
        edges = _CandidateVerifier(
            texts, _build_candidate_groups(bags, scratch), config, scratch
        ).links()
        clusters = bags.join(
            connected_components(edges), col("doc_id") == col("node"), "left"
        ).select("fingerprint", coalesce("component", "doc_id").alias("class_id"))
        clustered = signatures.filter(is_eligible).join(
            scratch.materialize(clusters), "fingerprint"
        )
        assignments = clustered.select("doc_id", "class_id").union(
            signatures.filter(~is_eligible).select("doc_id", "doc_id")
        )
        return materialize(
            assignments.withColumn("is_duplicate", expr("NOT doc_id <=> class_id"))
        )


def remove_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the original row with the smallest id in each cluster. Rows sharing an id are deduplicated to one."""
    by_id = (
        cluster_near_duplicates(documents, config)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    id_stats = by_id.agg(
        every("is_duplicate").alias("goes"), count("*").alias("n_rows")
    )
    affected_ids = materialize(id_stats.filter("goes OR n_rows > 1"))
    deduplicated = join_shuffle_hash(
        documents, affected_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids = affected_ids.filter("NOT goes").select("doc_id")
    if not repeated_ids.isEmpty():
        rows = join_shuffle_hash(documents, repeated_ids, ["doc_id"], "left_semi")
        rows = rows.select("doc_id", "text", struct("*").alias("row"))
        deduplicated = deduplicated.union(
            first_per_group(rows, ["doc_id"], [desc_nulls_last("text")]).select("row.*")
        )
    return deduplicated.to(documents.schema)


def _compute_signatures(batch: pa.RecordBatch, config: SimilarityConfig) -> Columns:
    bags = ShingleBags.of(batch["text"], config.shingle_words)
    band_keys = compute_band_keys(
        bags.signatures(config.bands * config.band_width), config.bands
    )
    buckets = pa.FixedSizeListArray.from_arrays(band_keys.ravel(), config.bands)
    return {
        "doc_id": batch["doc_id"],
        "fingerprint": bags.fingerprints(),
        "size": bags.sizes,
        "buckets": buckets,
    }


def _build_candidate_groups(bags: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (``pivot``, ``doc_id``, ``size``) rows such that any two documents in the same bucket share a pivot."""
    entries = bags.select("doc_id", "size", explode("buckets").alias("bucket"))
    shared_buckets = scratch.materialize(
        entries.groupBy("bucket").agg(count("*").alias("n")).filter("n > 1")
    )
    # Each window partition has at most one row per band.
    centrality = F.sum("n").over(Window.partitionBy("doc_id")).alias("centrality")
    entries = scratch.materialize(
        entries.join(shared_buckets.hint("shuffle_hash"), "bucket").select(
            "*", centrality
        )
    )
    pivots = entries.groupBy("bucket").agg(
        F.max(struct("centrality", "doc_id"))["doc_id"].alias("pivot")
    )
    candidates = entries.join(scratch.materialize(pivots), "bucket")
    return scratch.materialize(candidates.select("pivot", "doc_id", "size").distinct())


class _CandidateVerifier:
    """Finds edges that yield the same connected components as all similar pairs within the candidate groups."""

    def __init__(
        self,
        texts: DataFrame,
        members: DataFrame,
        config: SimilarityConfig,
        scratch: Scratch,
    ) -> None:
        self._members = members
        self._similarity = config
        self._store = scratch.materialize
        self._texts = self._store(
            join_shuffle_hash(texts, members.select("doc_id"), ["doc_id"], "left_semi")
        )
        self._load = col("size") / config.block_shingles + 1 / config.block_documents

    def links(self) -> DataFrame:
        block_counts = self._members.groupBy("pivot").agg(
            ceil(F.sum(self._load)).alias("blocks")
        )
        members = self._store(self._members.join(self._store(block_counts), "pivot"))
        all_blocks = sequence(lit(0), col("blocks") - 1)
        assigned_block = array(_assign_block(col("blocks")))
        block = explode(
            when(col("doc_id") == col("pivot"), all_blocks).otherwise(assigned_block)
        )
        edges = self._compared(members.withColumn("tile", block))
        multi_block_members = members.filter("blocks > 1")
        if not multi_block_members.isEmpty():
            resolved = (
                edges.filter("settled").select("pivot", "doc_id", "settled").distinct()
            )
            multi_block_members = self._store(
                multi_block_members.join(resolved, ["pivot", "doc_id"], "left").fillna(
                    {"settled": False}
                )
            )
            edges = edges.union(self._across_blocks(multi_block_members))
        return edges.filter("doc_id <> linked").select("doc_id", "linked")

    def _across_blocks(self, members: DataFrame) -> DataFrame:
        """Compare each block of unresolved documents against every block in its candidate group."""
        group_stats = members.groupBy("pivot").agg(
            every("settled").alias("finished"), F.min("size").alias("smallest")
        )
        unresolved_groups = self._store(group_stats.filter("NOT finished"))
        members = self._store(
            self._with_enough_in_common(members.join(unresolved_groups, "pivot"))
        )
        block_counts = members.groupBy("pivot").agg(
            ceil(F.sum(when(~col("settled"), self._load))).alias("open"),
            ceil(F.sum(when(col("settled"), self._load).otherwise(0))).alias("closed"),
        )
        n_unresolved = col("open")
        n_resolved = col("closed")
        is_resolved = col("settled")
        tiled = (
            members.join(self._store(block_counts.filter("open > 0")), "pivot")
            .withColumn(
                "block",
                when(is_resolved, n_unresolved + _assign_block(n_resolved)).otherwise(
                    _assign_block(n_unresolved)
                ),
            )
            .withColumn(
                "other",
                explode(
                    sequence(
                        lit(0),
                        n_unresolved - 1 + when(is_resolved, 0).otherwise(n_resolved),
                    )
                ),
            )
            .withColumn(
                "tile",
                greatest("block", "other") * n_unresolved + least("block", "other"),
            )
        )
        return self._compared(tiled)

    def _with_enough_in_common(self, members: DataFrame) -> DataFrame:
        """Prune documents with too many unshared shingles to reach the similarity threshold with any group member."""
        shingle_words = self._similarity.shingle_words

        def extract_shingles(batch: pa.RecordBatch) -> Columns:
            bags = ShingleBags.of(batch["text"], shingle_words)
            return {
                "shingle": bags.shingles.view(np.int64),
                "doc_id": batch["doc_id"].take(parent_indices(bags.bounds)),
            }

        texts = self._texts.join(members.hint("shuffle_hash"), "doc_id", "left_semi")
        by_shingle = map_texts(
            texts, extract_shingles, "shingle long, doc_id long"
        ).groupBy("shingle")
        unshared = by_shingle.agg(
            *map(
                expr, ("min(doc_id) AS doc_id", "max(doc_id) AS last", "count(*) AS n")
            )
        )
        unshared = (
            unshared.filter("doc_id = last")
            .groupBy("doc_id")
            .agg(F.sum("n").alias("private"))
        )
        # Unshared shingles never appear in an intersection, and they enlarge the union even with the smallest member.
        similarity_upper_bound = expr(
            "(size - private) / greatest(size, smallest + private)"
        )
        with_counts = members.join(unshared, "doc_id", "left").fillna({"private": 0})
        return with_counts.filter(similarity_upper_bound >= self._similarity.threshold)

    def _compared(self, members: DataFrame) -> DataFrame:
        """Cluster each tile. ``linked`` is the cluster's smallest id, and ``settled`` flags the pivot's cluster."""
        config = self._similarity

        def cluster_tile(tile: pa.Table) -> Columns:
            tile = tile.sort_by("doc_id")
            pivots = tile["pivot"].to_numpy()
            ids = tile["doc_id"].to_numpy()
            cluster_ids = ids[
                ShingleBags.of(
                    tile["text"].combine_chunks(), config.shingle_words
                ).classes(config.threshold)
            ]
            return {
                "pivot": pivots,
                "doc_id": ids,
                "linked": cluster_ids,
                "settled": np.isin(cluster_ids, cluster_ids[ids == pivots]),
            }

        tiles = join_shuffle_hash(
            self._texts, members.select("pivot", "tile", "doc_id"), ["doc_id"]
        )
        schema = "pivot long, doc_id long, linked long, settled boolean"
        return self._store(map_groups(tiles, ["pivot", "tile"], cluster_tile, schema))


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)
