"""Tests for the toxicity model. All insults are invented for these tests."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    collect_tuples,
)
from wattshed.errors import ModelWarning
from wattshed.llm import crf, text
from wattshed.llm.toxicity import fit_toxicity_model, score_toxicity

INSULTS = ["grobnik", "Grobniks", "grobnikish", "vexhead"]


def generate_toxic_text(seed: int) -> str:
    return f"{generate_prose(seed, 30)} {Random(seed).choice(INSULTS)} {generate_prose(seed + 5000, 30)}"


ROWS = [
    *(
        (n, generate_prose(n, 60) if n % 5 else generate_toxic_text(n), "aa")
        for n in range(400)
    ),
    # Near-duplicates of one toxic document that also contain a rare but benign word.
    *((n, f"{generate_toxic_text(0)} quixotic {n}", "aa") for n in range(500, 600, 5)),
    *((n, f"{generate_prose(n)} quixotic", "aa") for n in (601, 602)),
]
LABELS = [
    *((n, int(n % 5 == 0)) for n, _, _ in ROWS if not 300 <= n < 400),
    (9000, 1),
    (301, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(spark, ROWS + EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def model(spark, docs):
    return fit_toxicity_model(
        docs, spark.createDataFrame(LABELS, "doc_id long, label int")
    )


def predict_toxic_spans(model, content: str) -> tuple[bool, list[str]]:
    (prediction,) = model.judge(pa.array([content])).to_pylist()
    return prediction["score"] >= 0.5, [
        content[s["start"] : s["end"]] for s in prediction["spans"]
    ]


def enumerate_tag_sequences(
    log_odds: np.ndarray, coupling: float, is_joined: np.ndarray
) -> tuple:
    """Return all tag sequences with their adjacent positive-tag pairs and probabilities."""
    tags = np.array(list(product([0, 1], repeat=len(log_odds))))
    pairs = tags[:, :-1] * tags[:, 1:] * is_joined[1:-1]
    weights = np.exp(tags @ log_odds + coupling * pairs.sum(axis=1))
    return tags, pairs, weights / weights.sum()


@pytest.mark.parametrize("n_words", [1, 2, 7, 12])
@pytest.mark.parametrize("coupling", [-6.0, 0.0, 4.0])
def test_marginals_match_brute_force_enumeration(n_words, coupling):
    log_odds = np.random.default_rng(n_words).normal(-1, 3, n_words)
    is_joined = ~np.isin(np.arange(n_words + 1), [0, 4, n_words])
    tags, pairs, probs = enumerate_tag_sequences(log_odds, coupling, is_joined)
    odds, pair_marginals = crf.forward_backward(log_odds, coupling, is_joined)
    assert odds / (1 + odds) == pytest.approx(probs @ tags)
    assert pair_marginals == pytest.approx(probs @ pairs)


def test_gradient_matches_finite_differences():
    chains = crf.ChainBatch.of(
        text.split_words(pa.array(["aa bb aa longword", "bb cc"]))
    )
    observed = np.array([0, 1, 1, 0, 0, 1], bool)
    point, direction = np.random.default_rng(0).normal(0, 0.3, (2, crf.N_FEATURES + 2))

    def build_perturbed_model(step: float) -> crf.ChainModel:
        parameters = point + step * direction
        return crf.ChainModel(parameters[:-2], *parameters[-2:])

    def log_likelihood(step: float) -> float:
        model = build_perturbed_model(step)
        tags, _, probs = enumerate_tag_sequences(
            model.log_odds(chains), model.coupling, chains.is_joined
        )
        return np.log(probs[(tags == observed).all(axis=1)][0])

    indices, gradient = crf.likelihood_gradient(
        build_perturbed_model(0), chains, observed
    )
    expected = (log_likelihood(1e-6) - log_likelihood(-1e-6)) / 2e-6
    assert gradient @ direction[indices] == pytest.approx(expected, rel=1e-5)


def test_classifies_held_out_documents_and_scores_edge_cases(docs, model):
    scored_rows = collect_tuples(
        score_toxicity(docs, model), "doc_id", "text", "score", "predicted", "spans"
    )
    assert Counter(row[0] for row in scored_rows) == Counter(
        row[0] for row in ROWS + EDGE_CASE_ROWS
    )
    for doc_id, content, score, predicted, spans in scored_rows:
        is_toxic = doc_id is not None and doc_id < 9000 and doc_id % 5 == 0
        assert 0 <= score <= 1 and predicted == (score >= 0.5) == is_toxic
        flagged_terms = [content[span["start"] : span["end"]] for span in spans]
        assert len(flagged_terms) == is_toxic and set(flagged_terms) <= set(INSULTS)


def test_detects_insult_at_end_of_long_text_and_unseen_variant(model):
    assert predict_toxic_spans(model, f"é😀 {LONG_TEXT} “VEXHEAD”") == (
        True,
        ["VEXHEAD"],
    )
    assert predict_toxic_spans(
        model, f"{generate_prose(1)} grobnikoid {generate_prose(2)}"
    ) == (True, ["grobnikoid"])


def test_benign_word_cooccurring_with_insults_is_not_flagged(model):
    assert predict_toxic_spans(
        model, f"{generate_prose(700)} quixotic {generate_prose(701)}"
    ) == (False, [])


def test_learns_rare_insult_after_accounting_for_common_ones(spark):
    common_toxic_texts = [generate_toxic_text(n) for n in range(100)]
    rare_toxic_texts = [
        f"{generate_prose(n, 30)} zugwump {generate_prose(n + 50, 30)}"
        for n in range(100, 103)
    ]
    clean_texts = [generate_prose(n, 60) for n in range(200, 400)]
    rows = [
        (n, content, "aa")
        for n, content in enumerate(common_toxic_texts + rare_toxic_texts + clean_texts)
    ]
    labels = [(n, int(content not in clean_texts)) for n, content, _ in rows]
    model = fit_toxicity_model(
        create_documents_df(spark, rows),
        spark.createDataFrame(labels, "doc_id long, label int"),
    )
    assert predict_toxic_spans(
        model, f"{generate_prose(700)} zugwump {generate_prose(701)}"
    ) == (True, ["zugwump"])
    assert not any(
        predict_toxic_spans(model, generate_prose(n))[0] for n in range(700, 750)
    )


def test_learns_toxic_phrase_of_benign_words_from_span_labels(spark):
    phrases = ["mud face", "mud road", "kind face"]
    rows = [
        (
            n,
            f"{generate_prose(n, 10)} {phrases[n % 3]} {generate_prose(n + 900, 10)}",
            "aa",
        )
        for n in range(150)
    ]
    spans = [
        (
            n,
            (
                [(content.index("mud face"), content.index("mud face") + 8)]
                if n % 3 == 0
                else []
            ),
        )
        for n, content, _ in rows
    ]
    spans[0][1].extend([None, (None, 5), (0, None)])
    labels_df = spark.createDataFrame(
        spans, "doc_id long, label array<struct<start: int, end: int>>"
    )
    model = fit_toxicity_model(create_documents_df(spark, rows), labels_df)
    predictions = [
        predict_toxic_spans(model, f"Kalo the {phrase} of mine.") for phrase in phrases
    ]
    assert predictions == [(True, ["mud face"]), (False, []), (False, [])]


def test_handles_empty_labels_and_empty_input(spark, model):
    empty_df = create_documents_df(spark, [])
    with pytest.warns(ModelWarning, match="no toxic word"):
        untrained_model = fit_toxicity_model(
            empty_df, spark.createDataFrame([], "doc_id long, label int")
        )
    assert untrained_model.judge(pa.array(["some words", ""])).field(
        "score"
    ).to_pylist() == [0.5, 0]
    assert score_toxicity(empty_df, model).isEmpty()
