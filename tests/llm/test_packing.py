from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    collect_tuples,
    with_conflicting_columns,
)
from wattshed.errors import DataQualityError
from wattshed.llm import packing
from wattshed.llm.bin_evolution import Island
from wattshed.llm.bpe import Encoder, get_tokenizer_path
from wattshed.llm.queries import BPE_FILE

CAPACITY = 128
ROWS = [
    *((n, generate_prose(n, 1 + n % 90), "aa") for n in range(150)),
    *((200 + n, " a" * n, "aa") for n in (CAPACITY - 1, CAPACITY, 2 * CAPACITY - 1)),
    *EDGE_CASE_ROWS,
]
SMALL_POOLS = packing.EvolutionConfig(pool_size=90, n_epochs=2, offspring_per_epoch=20)
FRAGMENTS = [*"ab1.,!')é漢😀  \n\n\t\r\x1c\x85  　", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[BPE_FILE, "word_bpe_49k.json"])
def tokenizers(request) -> tuple[Encoder, Tokenizer]:
    path = get_tokenizer_path(request.param)
    return Encoder(path), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=500)
@example(["\n\n<|endoftext|>"])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_splitting_at_word_boundaries_preserves_token_ids(tokenizers, texts):
    encoder, reference_tokenizer = tokenizers
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


@pytest.fixture(scope="module")
def pieces(spark):
    return packing.tokenize_into_pieces(
        create_documents_df(spark, ROWS), get_tokenizer_path(BPE_FILE), CAPACITY
    ).cache()


@pytest.fixture(scope="module")
def packed(pieces):
    return packing.pack_pieces(
        with_conflicting_columns(pieces), CAPACITY, SMALL_POOLS
    ).cache()


def test_pieces_are_full_except_first_and_match_document_tokens(packed):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BPE_FILE))
    expected = Counter()
    for doc_id, content, _ in ROWS:
        ids = np.array(
            [*tokenizer.encode(content or "", add_special_tokens=False).ids, 2], "<u4"
        )
        bounds = [0, *range(len(ids), 0, -CAPACITY)[::-1]]
        for piece, (start, end) in enumerate(pairwise(bounds)):
            expected[doc_id, piece, start, end - start, ids[start:end].tobytes()] += 1
    assert (
        Counter(collect_tuples(packed, "doc_id", "piece", "start", "length", "ids"))
        == expected
    )


def test_sequences_are_contiguous_nearly_full_and_assembled_in_order(packed):
    pieces_by_sequence = defaultdict(list)
    for sequence_id, *piece in sorted(
        collect_tuples(packed, "sequence_id", "offset", "length", "ids")
    ):
        pieces_by_sequence[sequence_id].append(piece)
    assembled = dict(
        collect_tuples(packing.assemble_sequences(packed), "sequence_id", "ids")
    )
    for sequence_id, sequence_pieces in pieces_by_sequence.items():
        offsets, lengths, ids = zip(*sequence_pieces)
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)]
        assert sum(lengths) <= CAPACITY
        assert assembled[sequence_id] == b"".join(ids)
    assert len(assembled) < 1.02 * sum(map(len, assembled.values())) / 4 / CAPACITY


def test_packing_is_independent_of_partitioning(pieces, packed):
    repacked_df = packing.pack_pieces(
        with_conflicting_columns(pieces.repartition(5)), CAPACITY, SMALL_POOLS
    )
    assert Counter(collect_tuples(repacked_df)) == Counter(collect_tuples(packed))


def test_evolution_beats_best_fit_decreasing_on_triplets():
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, 40)
    second = rng.integers(250, (1000 - first) // 2)
    island = Island(np.concatenate([first, second, 1000 - first - second]), 1000, rng)
    initial_population = island.first_population(8)
    population = island.evolve(initial_population, 8, 600)
    assert all(
        solution.min() == 0 and island.loads(solution).max() <= 1000
        for solution in population
    )
    assert (
        40
        <= island.cost(population[0])[0]
        < min(island.cost(solution)[0] for solution in initial_population)
    )


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum number of bins, found by exhaustive search."""
    states = {()}
    for length in sorted(lengths, reverse=True):
        states = {
            tuple(sorted([*loads[:n], load + length, *loads[n + 1 :]]))
            for loads in states
            for n, load in enumerate([*loads, 0])
            if load + length <= capacity
        }
    return min(map(len, states))


@pytest.mark.parametrize(
    "lengths", [[40, 40, 30, 30, 30, 30, 100], [51, 51, 27, 27, 26, 26, 23, 23, 23, 23]]
)
def test_evolution_finds_optimum_missed_by_best_fit(spark, lengths):
    def count_sequences(config: packing.EvolutionConfig) -> int:
        pieces_df = spark.createDataFrame(
            list(enumerate(lengths)), "doc_id long, length int"
        )
        return len(
            set(
                collect_tuples(
                    packing.pack_pieces(pieces_df, 100, config), "sequence_id"
                )
            )
        )

    best_fit_config = packing.EvolutionConfig(
        population=1, n_epochs=1, offspring_per_epoch=0
    )
    assert (
        count_sequences(packing.EvolutionConfig())
        == optimal_bin_count(lengths, 100)
        < count_sequences(best_fit_config)
    )


def test_best_packing_migrates_to_next_island_and_ranks_first():
    config = packing.EvolutionConfig(offspring_per_epoch=0)
    lengths = [30, 30, 30, 30, 40, 40]
    best = [0, 0, 1, 1, 0, 1]
    suboptimal = [0, 0, 0, 1, 2, 2]

    def run_epoch(island: int, solutions: list[list[int]]) -> list[tuple]:
        state = {"pool": 0, "island": island, "epoch": 1, "lengths": lengths}
        table = pa.Table.from_pylist(
            [{**state, "packing": solution} for solution in solutions]
        )
        evolved_rows = packing._evolve_island(100, config, table).to_pylist()
        return [(row["island"], row["packing"]) for row in evolved_rows]

    migrants = [
        solution for island, solution in run_epoch(2, [suboptimal, best]) if island == 0
    ]
    assert run_epoch(0, [suboptimal, *migrants]) == [
        (0, best),
        (0, suboptimal),
        (1, best),
    ]


def test_duplicate_full_pieces_get_separate_sequences(spark):
    pieces_df = spark.createDataFrame(
        [(1, 8), (1, 8), (2, 8), (3, 5)], "doc_id long, length int"
    )
    placements = collect_tuples(
        packing.pack_pieces(pieces_df, 8, SMALL_POOLS), "sequence_id", "offset"
    )
    assert len(set(placements)) == 4 and {offset for _, offset in placements} == {0}


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    empty_df = packing.tokenize_into_pieces(
        create_documents_df(spark, []), get_tokenizer_path(BPE_FILE)
    )
    assert packing.assemble_sequences(packing.pack_pieces(empty_df)).isEmpty()
    with pytest.raises(DataQualityError, match="2 pieces"):
        packing.pack_pieces(
            spark.createDataFrame([(5,), (None,), (1025,)], "length int")
        )
