"""Test periodic run detection against a brute-force reference, using synthetic texts."""

import time
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_single_row
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    collect_tuples,
)
from wattshed.errors import SettingsError
from wattshed.llm import periodic_runs, text
from wattshed.llm.periodic_runs import collapse_runs, find_runs
from wattshed.llm.queries import run_digests


def reference_runs(words: list, min_words: int = 12) -> list[tuple[int, int, int]]:
    codes = np.unique(words, return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        breaks = np.flatnonzero(np.r_[True, codes[:-period] != codes[period:], True])
        lengths = np.diff(breaks) - 1 + period
        is_run = lengths >= max(min_words, 2 * period)
        for span in zip(breaks[:-1][is_run].tolist(), lengths[is_run].tolist()):
            min_period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: run[::2],
    )


def collect_detected_runs(texts: list[list], min_words: int = 12) -> list[list[tuple]]:
    words = text.split_on_whitespace(
        pa.array([" ".join(map(str, tokens)) for tokens in texts])
    )
    starts, ends, periods = find_runs(words, min_words)
    runs = words.spans_per_text(
        starts, length=ends - starts, period=periods
    ).to_pylist()
    return [[tuple(run.values()) for run in text_runs] for text_runs in runs]


def fibonacci_word(length: int) -> list[str]:
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return list(current[:length])


def generate_nested_repeats(seed: int) -> list[int]:
    """Generate words from a small vocabulary with nested repeats by duplicating random spans in place."""
    rng = Random(seed)
    words = rng.choices(range(rng.choice([2, 3, 50])), k=rng.randint(1, 60))
    while len(words) < 400:
        start, end = sorted(rng.sample(range(len(words) + 1), 2))
        words[end:end] = (words[start:end] * 3)[: rng.randint(1, 3 * (end - start))]
    return words


def test_collapses_nested_and_overlapping_runs(spark):
    line = "go " * 12 + "stop\n"
    row = collect_single_row(
        collapse_runs(create_documents_df(spark, [(1, f"now {line * 2}go end", None)]))
    )
    assert [tuple(run.values()) for run in row["runs"]] == [
        (1, 12, 1),
        (1, 27, 13),
        (14, 12, 1),
    ]
    assert (row["n_words"], row["n_dropped"], row["text"]) == (
        29,
        25,
        "now go stop end",
    )


@pytest.mark.parametrize(
    "words",
    [
        fibonacci_word(1500),
        [number.bit_count() % 2 for number in range(4096)],
        [0] * 700,
        ([0] * 150 + [1]) * 4,
        ([0, 1] * 70 + [0]) * 3,
        [0] * 200 + [1] + [0] * 300 + [1] + [0] * 100,
        ([0, 1, 2] * 40 + [0]) * 2 + [0, 1, 2] * 25,
    ],
    ids=[
        "fibonacci",
        "thue-morse",
        "one word",
        "sparse",
        "pyramid",
        "uneven",
        "triples",
    ],
)
def test_highly_repetitive_texts_match_reference(words):
    assert collect_detected_runs([words]) == [reference_runs(words)]


def test_detects_exactly_two_repeats_across_periods_and_offsets():
    texts = [
        [*range(-offset, 0), *list(range(period)) * 2, "end"]
        for period in [*range(5, 70), 127, 128, 129, 255, 256, 1000]
        for offset in (0, 1, period // 3, period - 1)
    ]
    assert collect_detected_runs(texts) == [reference_runs(words) for words in texts]
    one_word_short = [words[:-2] for words in texts]
    assert not any(collect_detected_runs(one_word_short))


def test_nested_runs_do_not_cross_text_boundaries_in_batch():
    texts = [generate_nested_repeats(seed // 2) for seed in range(300)]
    assert collect_detected_runs(texts) == [reference_runs(words) for words in texts]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab", max_size=90).map(list), min_size=1, max_size=4),
    st.integers(2, 40),
)
def test_matches_reference_for_arbitrary_texts_and_min_words(texts, min_words):
    assert collect_detected_runs(texts, min_words) == [
        reference_runs(words, min_words) for words in texts
    ]


def test_long_periods_are_detected_only_by_minimizers(monkeypatch):
    no_seeds = np.zeros(0, int), np.zeros(0, int)
    monkeypatch.setattr(periodic_runs, "_seeds", lambda *args: no_seeds)
    assert collect_detected_runs([list(range(15)) * 2, list(range(16)) * 2]) == [
        [(0, 30, 15)],
        [],
    ]


def test_processes_million_identical_words_within_time_limit():
    start_time = time.process_time()
    assert collect_detected_runs([["x"] * 1_000_000]) == [[(0, 1_000_000, 1)]]
    assert time.process_time() - start_time < 20


def test_edge_case_rows_match_reference(spark):
    repeated_text = " ".join(LONG_TEXT.split()[:700])
    rows = [
        *EDGE_CASE_ROWS,
        (
            1,
            f"{generate_prose(1)} {repeated_text}\n{repeated_text}\t{repeated_text}",
            "aa",
        ),
        (2, "é\xa0é " * 12, None),
    ]
    expected = []
    for doc_id, content, _ in rows:
        words = [word.decode() for word in (content or "").encode().split()]
        runs = reference_runs(list(map(repr, words)))
        dropped_indices = {
            start + i for start, length, period in runs for i in range(period, length)
        }
        collapsed_text = " ".join(
            word for i, word in enumerate(words) if i not in dropped_indices
        )
        run_dicts = [dict(zip(["start", "length", "period"], run)) for run in runs]
        expected.append(
            (doc_id, len(words), len(dropped_indices), run_dicts, collapsed_text)
        )
    actual = collect_tuples(collapse_runs(create_documents_df(spark, rows)))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_digest_reports_first_longest_run(spark):
    rows = [(1, "a b " * 7 + "x " * 14 + "y " * 12, None), (2, None, None)]
    runs_hash, text_hash, empty_hash = (
        sha256(content).hexdigest()
        for content in (b"0,14,2\n14,14,1\n28,12,1\n", b"a b x y", b"")
    )
    assert sorted(collect_tuples(run_digests(create_documents_df(spark, rows)))) == [
        (1, 3, 0, 14, 2, 7000, runs_hash, text_hash),
        (2, 0, None, None, None, None, empty_hash, empty_hash),
    ]


def test_handles_empty_input_and_rejects_invalid_min_words(spark):
    assert collect_tuples(run_digests(create_documents_df(spark, []))) == []
    with pytest.raises(SettingsError):
        collapse_runs(create_documents_df(spark, []), min_words=1)
