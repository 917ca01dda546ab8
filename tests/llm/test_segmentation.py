import math
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    collect_tuples,
)
from wattshed.llm.bpe import get_tokenizer_path
from wattshed.llm.lattice import WORD_BOUNDARY_MARKER, Lattice, Vocabulary
from wattshed.llm.queries import SENTENCEPIECE_FILE
from wattshed.llm.segmentation import decode_segmentations, sample_segmentations

ROWS = [
    (1, generate_prose(1, lang="bb"), "bb"),
    (2, "  two  spaces ", "aa"),
    (3, "7", "aa"),
    *EDGE_CASE_ROWS,
]
SHORT, SHARPNESS, N_DRAWS = "hat on", 0.15, 3000


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(SENTENCEPIECE_FILE)


@pytest.fixture(scope="module")
def chances(path) -> dict[tuple, float]:
    """Return the probability of every segmentation of SHORT, enumerated by brute force."""
    model = SentencePieceProcessor(model_file=path)
    scores = Vocabulary.load(path).log_probabilities

    def enumerate_segmentations(text: str) -> list[tuple]:
        splits = (
            (model.piece_to_id(text[:n]), text[n:]) for n in range(1, len(text) + 1)
        )
        results = [
            (id_, *tail)
            for id_, suffix in splits
            if id_
            for tail in enumerate_segmentations(suffix)
        ]
        return results if text else [()]

    segmentations = enumerate_segmentations(
        f" {SHORT}".replace(" ", WORD_BOUNDARY_MARKER)
    )
    weights = {
        ids: math.exp(SHARPNESS * scores[list(ids)].sum()) for ids in segmentations
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


@pytest.fixture(scope="module")
def sampled(spark, path):
    return sample_segmentations(
        create_documents_df(spark, ROWS), path, n_samples=3
    ).cache()


def test_samples_are_distinct_and_decode_to_original_text(sampled, path):
    model = SentencePieceProcessor(model_file=path)
    samples_by_doc = defaultdict(set)
    decoded = collect_tuples(
        decode_segmentations(sampled, path), "doc_id", "ids", "text", "is_lossless"
    )
    for doc_id, ids, content, is_lossless in decoded:
        assert is_lossless and model.decode(ids) == content
        samples_by_doc[doc_id, content].add(tuple(ids))
    unambiguous_texts = ("", "7")
    expected = {
        (doc_id, text or ""): 1 if (text or "") in unambiguous_texts else 3
        for doc_id, text, _ in ROWS
    }
    assert {key: len(samples) for key, samples in samples_by_doc.items()} == {
        **expected,
        ROWS[5][:2]: 2,
    }


def test_samples_depend_on_id_and_seed_but_not_partitioning(spark, sampled, path):
    def collect_row_counts(df) -> Counter:
        return Counter(map(str, collect_tuples(df)))

    docs_df = create_documents_df(spark, ROWS[::-1]).repartition(2)
    assert collect_row_counts(
        sample_segmentations(docs_df, path, n_samples=3)
    ) == collect_row_counts(sampled)
    assert collect_row_counts(
        sample_segmentations(docs_df, path, n_samples=3, seed=1)
    ) != collect_row_counts(sampled)


def test_returns_every_segmentation_once_when_n_samples_exceeds_total(
    spark, path, chances
):
    docs_df = create_documents_df(spark, [(1, SHORT, "aa")])
    actual = collect_tuples(
        sample_segmentations(docs_df, path, len(chances) + 5, SHARPNESS)
    )
    assert len(actual) == len(chances) > 20
    assert {tuple(row[2]): math.exp(row[3]) for row in actual} == pytest.approx(chances)
    assert {row[4] for row in actual} == {0}


def test_draws_follow_sampling_without_replacement_and_weights_are_unbiased(
    spark, path, chances
):
    docs_df = create_documents_df(spark, [(n, SHORT, "aa") for n in range(N_DRAWS)])
    frequencies, estimates = Counter(), Counter()
    for _, sample_index, ids, log_p, log_inclusion, _ in collect_tuples(
        sample_segmentations(docs_df, path, 4, SHARPNESS)
    ):
        frequencies[sample_index, tuple(ids)] += 1 / N_DRAWS
        estimates[tuple(ids)] += math.exp(log_p - log_inclusion) / N_DRAWS
    for ids, p_first in chances.items():
        p_second = sum(
            p * p_first / (1 - p)
            for other_ids, p in chances.items()
            if other_ids != ids
        )
        tolerance = 4 * math.sqrt(max(p_first, p_second) / N_DRAWS)
        actual = frequencies[0, ids], frequencies[1, ids], estimates[ids]
        assert actual == pytest.approx((p_first, p_second, p_first), abs=tolerance)
    assert sum(estimates.values()) == pytest.approx(1, abs=0.04)


def test_sequential_and_vectorized_sampling_match_for_long_chunks(path, monkeypatch):
    vocabulary = Vocabulary.load(path)
    texts = pa.array(["-" * 200, "ab" * 90 + " " + "=" * 150])

    def sample_paths():
        lattice = Lattice(vocabulary, texts, 0.5)
        return lattice.sample(np.random.default_rng(0).random(lattice.bounds[-1]))[0]

    vectorized_paths = sample_paths()
    monkeypatch.setattr("wattshed.llm.lattice._LONG_CHUNK", 3)
    assert sample_paths().ids.tolist() == vectorized_paths.ids.tolist()
    assert sample_paths().log_chances == pytest.approx(vectorized_paths.log_chances)


def test_encodes_megabyte_without_whitespace_losslessly_within_time_limit(spark, path):
    docs_df = create_documents_df(spark, [(1, "-" * 10**6, None)])
    start_time = time.monotonic()
    assert collect_tuples(sample_segmentations(docs_df, path), "is_lossless") == [
        (True,),
        (True,),
    ]
    assert time.monotonic() - start_time < 60


def test_decoding_handles_invalid_ids_and_empty_input(spark, path):
    # The last row holds a single byte token that is not valid UTF-8 on its own.
    rows = [(None,), ([],), ([1, 272, None, -5, 99_999, 2],), ([200],)]
    decoded_df = decode_segmentations(
        spark.createDataFrame(rows, "ids array<int>"), path
    )
    assert collect_tuples(decoded_df, "text") == [(None,), ("",), ("the",), ("�",)]
    assert decode_segmentations(
        sample_segmentations(create_documents_df(spark, []), path), path
    ).isEmpty()
