import math
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    collect_tuples,
)
from wattshed.llm.butterfly import BlockConfig
from wattshed.llm.stupid_backoff import score_documents

ROWS = [*((n, generate_prose(n), "aa") for n in range(40)), *EDGE_CASE_ROWS]


def tokenize_words(content: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (content or "").lower())


def count_ngrams(content: str | None, order: int) -> Counter:
    words = tokenize_words(content)
    ends = range(1, len(words) + 1)
    return Counter(
        tuple(words[end - n : end]) for end in ends for n in range(min(order, end) + 1)
    )


def reference_scores(
    doc_id: int | None, content: str | None, counts: Counter, order: int
) -> tuple:
    def score(ngram: tuple) -> float:
        if not ngram:
            return 1 / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = tokenize_words(content)
    ngrams = [
        tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
    ]
    log_score = sum(math.log(score(ngram)) for ngram in ngrams)
    perplexity = math.exp(-log_score / len(words)) if words else None
    n_matched = sum(counts[g] > 0 for g in ngrams)
    n_unknown = sum(not counts[w,] for w in words)
    return doc_id, len(words), log_score, perplexity, n_matched, n_unknown


def assert_scores(scored_df, expected: list[tuple]) -> None:
    def sort_rows(rows: list[tuple]) -> list[tuple]:
        return sorted(rows, key=lambda row: str(row[:2]))

    assert sort_rows(collect_tuples(scored_df)) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


@pytest.mark.parametrize(
    "blocking",
    [BlockConfig(), BlockConfig(15_000), BlockConfig(15_000, fan_out=4)],
    ids=["one block", "many blocks", "two hops"],
)
def test_leave_one_out_scores_match_reference(spark, blocking):
    doc_counts = [count_ngrams(content, 3) for _, content, _ in ROWS]
    total_counts = Counter()
    for counts in doc_counts:
        total_counts.update(counts)
    leave_one_out_counts = (
        Counter({ngram: total_counts[ngram] - n for ngram, n in counts.items()})
        for counts in doc_counts
    )
    expected = [
        reference_scores(*row[:2], counts, 3)
        for row, counts in zip(ROWS, leave_one_out_counts)
    ]
    assert_scores(
        score_documents(create_documents_df(spark, ROWS), blocking=blocking), expected
    )


@pytest.mark.parametrize("corpus", [ROWS[:20], []], ids=["some texts", "no text"])
def test_scores_with_separate_training_corpus_match_reference(spark, corpus):
    counts = sum((count_ngrams(content, 4) for _, content, _ in corpus), Counter())
    scored_df = score_documents(
        create_documents_df(spark, ROWS),
        create_documents_df(spark, corpus),
        4,
        blocking=BlockConfig(50_000),
    )
    assert_scores(scored_df, [reference_scores(*row[:2], counts, 4) for row in ROWS])


def test_backoff_matches_hand_computed_score(spark):
    docs, corpus = ([(1, content, "aa")] for content in ("A b, d x", "a b c b d"))
    ((log_score,),) = collect_tuples(
        score_documents(*(create_documents_df(spark, rows) for rows in (docs, corpus))),
        "log_score",
    )
    assert math.exp(log_score) == pytest.approx(
        1 / 5 * 1 * (0.4 * 1 / 2) * (0.4**3 / 6)
    )


def test_handles_empty_input_and_null_text(spark):
    assert score_documents(create_documents_df(spark, [])).isEmpty()
    assert collect_tuples(
        score_documents(create_documents_df(spark, [(1, None, None)]))
    ) == [(1, 0, 0, None, 0, 0)]
