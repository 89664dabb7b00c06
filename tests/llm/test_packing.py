"""Test chunking and packing: token preservation, sequence capacity and genetic algorithm gains over best fit."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from repomart.llm.grouping_ga import Island
from repomart.llm.packing import (
    EvolutionConfig,
    tokenize_and_chunk,
    pack,
    assemble_sequences,
)
from repomart.llm.queries import packed_pieces
from repomart.sources.literals import literal_table
from tests.compare import sorted_rows
from tests.llm.corpus import (
    documents_frame,
    make_documents,
    odd_documents,
    plain_encoding,
    prose,
    load_vocabulary,
)

# Best-fit decreasing needs 11 bins of capacity 100 for these items; the optimum is 9.
HARD_SIZES = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12


def assert_gapless(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_evolution_improves_on_best_fit_and_keeps_packings_valid():
    island = Island(np.array(HARD_SIZES), 100, np.random.default_rng(1))
    initial_population = island.found(4)
    evolved_population = island.evolve(initial_population, population=4, children=1000)
    assert (
        island.cost(initial_population[0])[0] == 11
        and island.cost(evolved_population[0])[0] < 11
    )
    for packing in evolved_population:
        bin_loads = np.bincount(packing, HARD_SIZES)
        assert 0 < bin_loads.min() and bin_loads.max() <= 100


def test_multi_shard_packing_is_deterministic(spark):
    rows = [(key, size, 0) for key, size in enumerate(HARD_SIZES * 20)]
    chunks_df = literal_table(spark, rows, "key long, length long, offset long")
    config = EvolutionConfig(
        pieces_per_shard=30, islands=2, epochs=2, children_per_epoch=150
    )
    packed_df = pack(chunks_df, 100, config)
    assert packed_df.columns == ["key", "length", "sequence_id", "offset"]
    assert sorted_rows(packed_df.select("key", "length")) == sorted_rows(
        chunks_df.drop("offset")
    )
    assert assert_gapless(packed_df.collect(), 100) < 11 * 20
    assert sorted_rows(packed_df) == sorted_rows(pack(chunks_df, 100, config))


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark):
    boundary_texts = [" a" * length for length in (62, 63, 64, 127)]
    rows = [
        *odd_documents(),
        *make_documents(boundary_texts + [prose(n, n) for n in range(40)]),
    ]
    packed_df = pack(
        tokenize_and_chunk(
            documents_frame(spark, rows), load_vocabulary(), 64, end_id=2
        ),
        64,
    )
    chunks = packed_df.drop("ids").collect()
    ids = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for row in rows:
        tokens = [*plain_encoding(row["text"]).ids, 2]
        spans = pairwise([0, *range(len(tokens), 0, -64)[::-1]])
        expected.update(
            (row["doc_id"], i, start, *tokens[start:end])
            for i, (start, end) in enumerate(spans)
        )
    actual = (
        (
            row.doc_id,
            row.piece,
            row.start,
            *ids[row.sequence_id][row.offset :][: row.length],
        )
        for row in chunks
    )
    assert Counter(actual) == expected
    assert_gapless(chunks, 64)


def test_sample_corpus_packs_with_minimal_padding(spark, sample_dir):
    chunks = packed_pieces(spark, sample_dir).collect()
    assert (
        assert_gapless(chunks, 1024)
        <= 1.005 * sum(chunk.length for chunk in chunks) / 1024
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert pack(
        tokenize_and_chunk(documents_frame(spark, []), load_vocabulary(), 64, 2), 64
    ).isEmpty()
    with pytest.raises(ValueError, match="length"):
        pack(literal_table(spark, [(65,)], "length long"), 64)
