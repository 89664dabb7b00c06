"""Sequence packing: bin-pack documents into fixed-capacity training sequences, splitting only oversized documents.

Chunks that fill a sequence need no packing. The rest are distributed into shards of a few thousand. Each shard is
packed by an island-model genetic algorithm whose islands run as separate Spark groups and migrate their best packing
along a ring between epochs. The search uses only sizes and bin indices; tokens are shuffled once, at the end.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from repomart.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from repomart.llm.batches import Columns, map_groups, map_texts, sanitize_text
from repomart.llm.encoding import Vocabulary, serialize_token_ids
from repomart.llm.grouping_ga import BIN_DTYPE, Island
from repomart.llm.text import TextBatch
from repomart.operators.joins import join_shuffle_hash
from repomart.sources.storage import Scratch, materialize

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_ISLANDS_SCHEMA = "shard long, island int, keys array<long>, sizes array<long>, packings array<binary>"
_STORED_COLUMNS = ("key", "length", "piece")
_PLACEMENTS_SCHEMA = "key long, sequence_id long, offset long"

# Adjacent chunks form a bucket (``deck``), which is spread over one pool's shards. Small buckets keep pools balanced.
_SHARDS_PER_POOL = 16
_BUCKETS_PER_SHARD = 8


@dataclass(frozen=True)
class EvolutionConfig:
    """Per-shard search budget for the genetic algorithm. Total work scales linearly with the number of chunks."""

    pieces_per_shard: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children_per_epoch: int = 50
    seed: int = 0


def tokenize_and_chunk(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document (``doc_id``, ``text``), append ``end_id``, and split it if it exceeds ``capacity``.

    Only a document's first chunk can be partial. Each row has the chunk index (``piece``), its ``start`` token offset,
    its ``length``, and its ``ids`` as little-endian unsigned 32-bit integers. Null or empty text yields only
    ``end_id``. Duplicate rows and null ids pass through, and other columns are ignored.
    """

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, doc_offsets = vocabulary.ids(TextBatch.of(batch["text"]), end_id)
        n_chunks = -(-np.diff(doc_offsets) // capacity)
        doc_indices = parent_indices(lengths_to_offsets(n_chunks))
        chunk_indices = concat_ranges(0, n_chunks)
        chunk_offsets = np.append(
            0,
            doc_offsets[1:][doc_indices]
            - (n_chunks[doc_indices] - 1 - chunk_indices) * capacity,
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": chunk_indices,
            "start": chunk_offsets[:-1] - doc_offsets[doc_indices],
            "length": np.diff(chunk_offsets),
            "ids": serialize_token_ids(ids, chunk_offsets),
        }

    return map_texts(
        documents.select("doc_id", sanitize_text()), chunk_batch, _CHUNKS_SCHEMA
    )


def pack(
    chunks: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, heuristically minimizing the number of sequences.

    ``length`` must be between 1 and ``capacity``. Input columns are preserved, except that the two output columns are
    overwritten. Duplicate rows are placed separately, and empty input returns no rows. The result is deterministic
    for the same input files.
    """
    chunks = chunks.drop("sequence_id", "offset")
    keyed_chunks = materialize(
        chunks.select(monotonically_increasing_id(), "length", struct("*")).toDF(
            *_STORED_COLUMNS
        )
    )
    if not keyed_chunks.filter(
        f"length IS NULL OR length NOT BETWEEN 1 AND {capacity}"
    ).isEmpty():
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    partial_chunks = keyed_chunks.filter(col("length") < capacity)
    placements = _optimize_placements(
        partial_chunks.select("key", "length"), capacity, config
    )
    full_chunks = keyed_chunks.filter(col("length") == capacity).selectExpr(
        "piece.*", "key AS sequence_id", "0L AS offset"
    )
    return (
        join_shuffle_hash(partial_chunks, placements, ["key"])
        .select("piece.*", "sequence_id", "offset")
        .unionByName(full_chunks)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus the ``doc_ids`` and ``offsets`` for an attention mask."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, token_ids: concat(acc, token_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            expr("pieces.doc_id AS doc_ids"),
            expr("pieces.offset AS offsets"),
        )
    )


def _optimize_placements(
    items: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run the search, materializing each epoch so that executor loss only reruns that executor's current-epoch work."""
    with Scratch() as scratch:
        islands = _assign_shards(items, config.pieces_per_shard).selectExpr(
            "*",
            f"explode(sequence(0, {config.islands - 1})) AS island",
            "CAST(array() AS array<binary>) AS packings",
        )
        for epoch in range(config.epochs):
            if epoch:
                next_island = (col("island") + 1) % config.islands
                elites = islands.withColumns(
                    {"island": next_island, "packings": F.slice("packings", 1, 1)}
                )
                islands = islands.unionByName(elites)
            islands = scratch.materialize(
                _evolve_islands(islands, capacity, config, epoch)
            )
            scratch.keep_only(islands)
        return materialize(
            map_groups(
                islands,
                ["shard"],
                lambda shard: _select_best_placements(shard, capacity),
                _PLACEMENTS_SCHEMA,
            )
        )


def _assign_shards(items: DataFrame, chunks_per_shard: int) -> DataFrame:
    """Assign each bucket's chunks to shards round-robin in length order, so shards get similar length distributions."""
    n_items = max(items.count(), 1)
    n_pools = -(-n_items // (chunks_per_shard * _SHARDS_PER_POOL))
    shards_per_pool = -(-n_items // (chunks_per_shard * n_pools))
    round_robin_index = row_number().over(
        Window.partitionBy("deck").orderBy("length", "key")
    ) + F.hash("deck").cast("long")
    return (
        items.withColumn(
            "deck", expr(f"key div {chunks_per_shard // _BUCKETS_PER_SHARD + 1}")
        )
        .withColumn("pool", pmod(xxhash64("deck"), lit(n_pools)))
        .withColumn(
            "shard",
            col("pool") * shards_per_pool
            + pmod(round_robin_index, lit(shards_per_pool)),
        )
        .groupBy("shard")
        .agg(sort_array(collect_list(struct("key", "length"))).alias("items"))
        .selectExpr(
            "shard", "items.key AS keys", "CAST(items.length AS array<long>) AS sizes"
        )
    )


def _evolve_islands(
    islands: DataFrame, capacity: int, config: EvolutionConfig, epoch: int
) -> DataFrame:
    def evolve_island(rows: pa.Table) -> Columns:
        [row] = rows.slice(0, 1).to_pylist()
        rng = np.random.default_rng([config.seed, row["shard"], row["island"], epoch])
        island = Island(np.array(row["sizes"]), capacity, rng)
        packings = _deserialize_packings(rows) or island.found(config.population)
        fittest = island.evolve(packings, config.population, config.children_per_epoch)
        return {
            name: [value]
            for name, value in (
                row | {"packings": [p.tobytes() for p in fittest]}
            ).items()
        }

    # Islands are small but compute-heavy. An explicit partition count stops Spark from coalescing partitions by size.
    n_partitions = int(islands.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_groups(
        islands.repartition(n_partitions, "shard", "island"),
        ["shard", "island"],
        evolve_island,
        _ISLANDS_SCHEMA,
    )


def _select_best_placements(shard: pa.Table, capacity: int) -> Columns:
    """Return placements from the lowest-cost packing across islands. A sequence's id is the key of its first chunk."""
    keys, sizes = (shard[column][0].values.to_numpy() for column in ("keys", "sizes"))
    best_packing = min(
        _deserialize_packings(shard),
        key=Island(sizes, capacity, np.random.default_rng(0)).cost,
    )
    order = np.argsort(best_packing, kind="stable")
    bin_offsets = run_offsets(best_packing[order])
    bin_starts = bin_offsets[parent_indices(bin_offsets)]
    token_offsets = lengths_to_offsets(sizes[order])
    return {
        "key": keys[order],
        "sequence_id": keys[order][bin_starts],
        "offset": token_offsets[:-1] - token_offsets[bin_starts],
    }


def _deserialize_packings(rows: pa.Table) -> list[np.ndarray]:
    # Sort for determinism, since a retried task may receive its rows in a different order.
    return [
        np.frombuffer(packing, BIN_DTYPE)
        for packing in sorted(rows["packings"].combine_chunks().flatten().to_pylist())
    ]
