import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_junk_text,
    generate_prose,
    collect_tuples,
)
from wattshed.llm import quality_classifier as quality
from wattshed.llm import text
from wattshed.llm.training import (
    SampleLimits,
    fit_calibration,
    sample_labelled_texts,
    sigmoid,
)

ROWS = [
    (n, generate_prose(n) if n % 4 else generate_junk_text(n), "aa") for n in range(300)
]
LABELS = [
    *((n, int(n % 4 > 0)) for n in range(200)),
    (0, 0),
    (201, None),
    (None, 1),
    (9000, 0),
]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(spark, ROWS + EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def model(spark, docs):
    return quality.fit_quality_model(docs, create_labels_df(spark, LABELS))


def test_classifies_unseen_texts_and_scores_all_edge_case_rows(docs, model):
    scored = collect_tuples(
        quality.score_quality(docs, model), "doc_id", "score", "predicted", "label"
    )
    assert Counter(row[0] for row in scored) == Counter(
        row[0] for row in ROWS + EDGE_CASE_ROWS
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted, _ in scored
    )
    predictions = {doc_id: predicted for doc_id, _, predicted, _ in scored}
    assert [predictions[n] for n in range(200, 300)] == [
        int(n % 4 > 0) for n in range(200, 300)
    ]
    assert predictions[9009] == 1


def test_score_uses_full_text_and_is_independent_of_batch(model):
    prefix = "the of and " * 50_000
    texts = [prefix, prefix + generate_junk_text(2, 400), generate_prose(1)]
    batch_scores = model.score(pa.array(texts))
    assert batch_scores[1] < batch_scores[0]
    assert batch_scores.tolist() == [
        model.score(pa.array([content]))[0] for content in texts
    ]


def plain_ngrams(content: str) -> set[tuple]:
    tokens = re.findall(r"[a-zA-Z]+|[^a-zA-Z\s]+", content)
    words = [token.lower() for token in tokens]
    shapes = [
        (
            shape,
            *(index >= lag and words[index - lag] == words[index] for lag in (1, 2)),
        )
        for index, shape in enumerate(text.word_shapes(pa.array(tokens, pa.string())))
    ]
    return {
        tuple(sequence[start : start + length])
        for sequence, lengths in ((words, (1, 2)), (shapes, (1, 2, 3)))
        for length in lengths
        for start in range(len(sequence) - length + 1)
    }


def test_feature_overlap_and_scores_match_reference_ngrams():
    texts = [
        generate_prose(1, 25),
        generate_prose(1, 12),
        generate_junk_text(3, 9),
        generate_junk_text(4, 9),
        "Go go GO, go on on.",
        "go",
        "",
    ]
    features, bounds = quality.extract_ngram_features(pa.array(texts))
    reference_ngrams = list(map(plain_ngrams, texts))
    for text_features, ngrams in zip(
        np.split(features, bounds[1:-1]), reference_ngrams
    ):
        weights = np.zeros(quality.N_FEATURES)
        weights[text_features] = 0.01
        expected = [
            1 / (1 + np.exp(1 - 0.01 * len(ngrams & other)))
            for other in reference_ngrams
        ]
        assert quality.QualityModel(weights, -1).score(
            pa.array(texts)
        ) == pytest.approx(expected)


def test_log_count_ratios_match_known_values():
    rows = [np.array([0, 1]), np.array([0]), np.array([1, 2, 3])]
    ratios = quality.log_count_ratios(rows, np.array([True, True, False]), smoothing=1)
    assert np.exp(ratios[:5]) == pytest.approx([3, 1, 1 / 2, 1 / 2, 1])


def test_coordinate_descent_matches_projected_gradient_ascent():
    rng = np.random.default_rng(0)
    has_feature = rng.random((40, 8)) < 0.4
    scales = rng.normal(size=8)
    is_positive = has_feature[:, 0] ^ (rng.random(40) < 0.2)
    signed_features = np.where(is_positive, 1, -1)[:, None] * np.column_stack(
        [has_feature * scales, np.ones(40)]
    )
    gram = signed_features @ signed_features.T
    duals = np.zeros(40)
    for _ in range(50_000):
        duals = np.clip(duals + (1 - gram @ duals) / np.trace(gram), 0, 0.5)
    rows = list(map(np.flatnonzero, has_feature))
    weights, bias = quality.dual_coordinate_descent(
        rows, scales, is_positive, 0.5, 1e-7, 10**5
    )
    assert [*weights / scales, bias] == pytest.approx(duals @ signed_features, abs=1e-3)
    with pytest.warns(UserWarning, match="did not settle"):
        quality.dual_coordinate_descent(rows, scales, is_positive, 0.5, max_epochs=1)


def test_sample_respects_limits_regardless_of_partitioning(spark, docs):
    labels_df = create_labels_df(spark, LABELS)
    row_limited, _ = sample_labelled_texts(docs, labels_df, SampleLimits(max_rows=50))
    byte_limited, _ = sample_labelled_texts(
        docs.repartition(7), labels_df, SampleLimits(max_bytes=16_000)
    )
    assert len(row_limited) == 50
    assert byte_limited.to_pylist() == row_limited.to_pylist()[: len(byte_limited)]
    assert 15_000 < len("".join(byte_limited.to_pylist()).encode()) <= 16_000
    length_limited, _ = sample_labelled_texts(
        docs, labels_df, SampleLimits(max_text_bytes=420)
    )
    assert max(map(len, length_limited.to_pylist())) in range(400, 421)


def test_calibration_recovers_known_sigmoid_parameters():
    rng = np.random.default_rng(0)
    raw_scores = rng.normal(size=20_000)
    is_positive = rng.random(20_000) < sigmoid(2 * raw_scores - 1)
    assert fit_calibration(raw_scores, is_positive) == pytest.approx((2, -1), abs=0.08)


def test_handles_no_labels_single_class_and_empty_input(spark, docs, model):
    texts = pa.array([generate_prose(500), None])
    empty_df = create_documents_df(spark, [])
    no_labels_model = quality.fit_quality_model(empty_df, create_labels_df(spark, []))
    assert no_labels_model.score(texts).tolist() == [0.5, 0.5]
    positive_only_model = quality.fit_quality_model(
        docs, create_labels_df(spark, [(n, 1) for n in range(20)])
    )
    assert positive_only_model.score(texts)[0] > 0.9
    assert quality.score_quality(empty_df, model).isEmpty()
