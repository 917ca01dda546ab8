import math
import os
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from functools import cache
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_junk_text,
    generate_prose,
    collect_tuples,
)
from wattshed.llm import kneser_ney, text
from wattshed.llm.butterfly import BlockConfig
from wattshed.llm.count_tables import CountTable
from wattshed.llm.quality_rules import COUNT_COLUMNS, apply_rules, text_counts
from wattshed.sources.folders import SHARED_FOLDER_CONF_KEY

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Synthetic noise: words from language "aa" in forms and orders that are rare in its prose.
NOISE_TEXT = " ".join(
    Random(0).choices("The Of And To In the. of. and. to. in. kalo.".split(), k=60)
)
# Synthetic filler: only the most frequent words of language "aa".
FILLER_TEXT = " ".join(Random(0).choices("the of and to in ka lo mi".split(), k=60))
ROWS = [
    *(
        (n, generate_prose(n, 120, lang), lang)
        for n in range(80)
        for lang in [("aa", "bb")[n % 2]]
    ),
    (100, FILLER_TEXT, "aa"),
    *((110 + n, generate_junk_text(3 * n + 2, 300), "bb") for n in range(3)),
    (200, NOISE_TEXT, "aa"),
    (201, NOISE_TEXT, "rare"),
    (400, generate_prose(0, 120) + " kalo", "aa"),
    *EDGE_CASE_ROWS,
]


def plain_counts(content: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, content or "")
    lines = [
        line for line in (content or "").split("\n") if re.search(WORD_PATTERN, line)
    ]
    windows = list(zip(words, words[1:], words[2:]))
    window_counts = Counter(windows)
    repeated_indices = {
        n + k
        for n, window in enumerate(windows)
        if window_counts[window] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", content or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def trigrams(content: str | None) -> list[tuple]:
    padded = ["<s>", "<s>", *re.findall(WORD_PATTERN, content or ""), "</s>"]
    return list(zip(padded, padded[1:], padded[2:]))


@cache
def shape(word: str) -> object:
    return word if word in ("<s>", "</s>") else text.word_shapes(pa.array([word]))[0]


class ReferenceKneserNeyModel:
    """Dictionary-based recursive implementation of textbook interpolated modified Kneser-Ney."""

    def __init__(self, bigrams: list[tuple]) -> None:
        self.followers = defaultdict(Counter)
        self.discounts = {}
        for bigram in bigrams:
            self.change(bigram, 1)
        for order in (1, 2):
            order_counts = (
                counts
                for context, counts in self.followers.items()
                if len(context) == order - 1
            )
            t = Counter(count for counts in order_counts for count in counts.values())
            self.discounts[order] = [0, *kneser_ney.FALLBACK_DISCOUNTS]
            for k in (k for k in (1, 2, 3) if t[1] and t[k]):
                estimate = k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k]
                if 0 < estimate < k:
                    self.discounts[order][k] = estimate

    def change(self, ngram: tuple, delta: int) -> None:
        counts = self.followers[ngram[:-1]]
        counts[ngram[-1]] += delta
        if len(ngram) > 1 and counts[ngram[-1]] == max(delta, 0):
            self.change(ngram[1:], delta)

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / kneser_ney.N_POSSIBLE_WORDS
        counts = self.followers[ngram[:-1]]
        lower_order_prob = self.chance(ngram[1:])
        discounts = self.discounts[len(ngram)]
        total_discount = sum(
            discounts[min(count, 3)] * n
            for count, n in Counter(counts.values()).items()
        )
        discounted_count = counts[ngram[-1]] - discounts[min(counts[ngram[-1]], 3)]
        return (
            (discounted_count + total_discount * lower_order_prob) / counts.total()
            if counts.total()
            else lower_order_prob
        )

    def perplexity_left_out(self, bigrams: list[tuple]) -> float:
        log_probs = []
        for bigram in bigrams:
            self.change(bigram, -1)
            log_probs.append(math.log(self.chance(bigram)))
            self.change(bigram, 1)
        return math.exp(-sum(log_probs) / len(log_probs))


def generate_corrupted_text(seed: int) -> str:
    """Generate prose with its longer words replaced by random lowercase letters."""
    rng = Random(seed)
    return re.sub(
        r"\b[a-z]{4,}",
        lambda match: "".join(rng.choices("bcdfgjqxz", k=8)),
        generate_prose(seed, 300),
    )


def make_near_duplicate(content: str, seed: int) -> str:
    """Return a copy of the text with about 10% of its words randomly dropped."""
    rng = Random(seed)
    return " ".join(word for word in content.split() if rng.random() < 0.9)


def get_file_sizes(folders: list[str]) -> dict[str, int]:
    sizes = {}
    for parent, _, names in (entry for folder in folders for entry in os.walk(folder)):
        for name in names:
            with suppress(FileNotFoundError):
                sizes[f"{parent}/{name}"] = os.path.getsize(f"{parent}/{name}")
    return sizes


@pytest.fixture
def session(spark, tmp_path):
    """Return a new Spark session whose shared folder is isolated to the current test."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(SHARED_FOLDER_CONF_KEY, str(tmp_path))
    return session


@pytest.fixture(scope="module")
def model(spark):
    return kneser_ney.fit_language_model(
        create_documents_df(spark, ROWS), blocking=BlockConfig(50_000)
    )


@pytest.fixture(scope="module")
def judged(spark, model) -> list[dict]:
    docs_df = create_documents_df(spark, ROWS)
    return (
        apply_rules(docs_df, model=model, blocking=BlockConfig(70_000, 2))
        .toArrow()
        .to_pylist()
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aé#  \n\n\r", max_size=40), max_size=4))
def test_text_counts_match_reference(texts):
    count_rows = text_counts(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(row.values()) for row in count_rows] == list(map(plain_counts, texts))


def test_every_row_has_expected_counts_and_base_rule_result(judged):
    actual = Counter(
        (row["doc_id"], *(row[name] for name in COUNT_COLUMNS)) for row in judged
    )
    assert actual == Counter(
        (doc_id, *plain_counts(content)) for doc_id, content, _ in ROWS
    )
    for row in judged:
        is_repetitive = 2 * row["n_repeat_words"] > row["n_words"]
        assert row["base_failed"] == (row["n_words"] < 50 or is_repetitive)
        assert not (row["base_failed"] and row["kept"])


def test_model_is_stored_as_sorted_hash_arrays(model):
    shards = [CountTable.unpacked(arrays) for (arrays,) in collect_tuples(model.table)]
    assert model.table.inputFiles() and sum(len(keys) > 100 for keys, _ in shards) > 5
    assert all(keys.tolist() == sorted(set(keys.tolist())) for keys, _ in shards)


@pytest.mark.parametrize(
    ("name", "view"), [("perplexity", str), ("shape_perplexity", shape)]
)
def test_perplexities_match_leave_one_out_reference(judged, name, view):
    actual = {row["doc_id"]: row[name] for row in judged}
    selected_ids = {0, 1, 100, 110, 200, 201, 400, 9100, *range(9000, 9009)}

    def get_suffix_bigrams(ngrams) -> list[tuple]:
        return [(view(previous), view(word)) for _, previous, word in ngrams]

    for lang in {row[2] for row in ROWS}:
        lang_rows = [row[:2] for row in ROWS if row[2] == lang]
        reference_model = ReferenceKneserNeyModel(
            get_suffix_bigrams(
                {ngram for _, content in lang_rows for ngram in trigrams(content)}
            )
        )
        for doc_id, content in (row for row in lang_rows if row[0] in selected_ids):
            expected = reference_model.perplexity_left_out(
                get_suffix_bigrams(trigrams(content))
            )
            assert actual[doc_id] == pytest.approx(expected)


def test_perplexity_thresholds_reject_both_extremes_and_keep_prose(judged):
    rows_by_id = {row["doc_id"]: row for row in judged}
    assert all(rows_by_id[n]["kept"] for n in [*range(80), 400])
    assert rows_by_id[100]["perplexity"] < rows_by_id[100]["min_perplexity"]
    assert rows_by_id[110]["perplexity"] > rows_by_id[110]["max_perplexity"]
    assert rows_by_id[200]["shape_perplexity"] > rows_by_id[200]["max_shape_perplexity"]
    assert not any(
        rows_by_id[n]["kept"] or rows_by_id[n]["base_failed"]
        for n in (100, 110, 200, 201)
    )
    assert rows_by_id[0]["max_perplexity"] != rows_by_id[1]["max_perplexity"]


def test_rejects_gibberish_despite_near_duplicates_or_rare_language(spark):
    clean_texts = [generate_prose(n, 300) for n in range(200)] + [
        generate_prose(1, 300)
    ]
    clean_texts += [
        generate_prose(2, 300) + " kalo",
        *(make_near_duplicate(generate_prose(3, 300), seed) for seed in range(40)),
    ]
    corrupted_rows = [
        (generate_corrupted_text(n) + suffix, "aa")
        for n in range(5)
        for suffix in ("", "", " kalo")
    ]
    corrupted_rows += [(generate_corrupted_text(n), "rare") for n in range(5, 15)]
    rows = [
        (n, *row)
        for n, row in enumerate(
            [*((content, "aa") for content in clean_texts), *corrupted_rows]
        )
    ]
    results = (
        apply_rules(create_documents_df(spark, rows))
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    assert [row["kept"] for row in results] == [True] * len(clean_texts) + [
        False
    ] * len(corrupted_rows)
    for row in results[len(clean_texts) :]:
        assert row["perplexity"] > row["max_perplexity"] and not row["base_failed"]


def test_perplexity_thresholds_are_robust_to_one_third_junk(spark):
    texts = [
        *(generate_prose(n, 120) for n in range(79)),
        generate_junk_text(5, 300),
        *[generate_junk_text(2, 300)] * 40,
    ]
    result_df = apply_rules(
        create_documents_df(
            spark, [(n, content, "aa") for n, content in enumerate(texts)]
        )
    )
    actual = sorted(collect_tuples(result_df, "doc_id", "base_failed", "kept"))
    assert actual == [(n, False, n < 79) for n in range(120)]


def test_multi_block_run_limits_disk_usage_and_matches_single_block(session, tmp_path):
    rows = [(n, generate_prose(n, 1500), "aa") for n in range(400)]
    docs_df = create_documents_df(session, rows)
    n_bytes = sum(len(row[1]) for row in rows)
    disk_block_manager = (
        session._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    folders = [str(tmp_path), *disk_block_manager.localDirsString()]
    existing_files = get_file_sizes(folders)
    peak_bytes = 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(apply_rules, docs_df, blocking=BlockConfig(n_bytes // 60))
        while wait([future], timeout=0.1).not_done:
            peak_bytes = max(
                peak_bytes,
                sum(
                    size
                    for path, size in get_file_sizes(folders).items()
                    if path not in existing_files
                ),
            )
    assert 0 < peak_bytes / n_bytes < 2.5
    multi_block_rows, single_block_rows = (
        sorted(collect_tuples(result_df))
        for result_df in (future.result(), apply_rules(docs_df.coalesce(1)))
    )
    assert len(multi_block_rows) == len(rows) and multi_block_rows == [
        pytest.approx(row, 1e-12) for row in single_block_rows
    ]


def test_leaves_only_model_and_scores_on_disk_and_preserves_session_conf(
    session, tmp_path
):
    original_conf = session.conf.getAll
    assert apply_rules(create_documents_df(session, ROWS[:5])).count() == 5
    remaining_folders = sorted(
        folder.name.rpartition("-")[0] for folder in tmp_path.glob("wattshed-*")
    )
    assert remaining_folders == ["wattshed-language-model", "wattshed-perplexities"]
    assert session.conf.getAll == original_conf


def test_handles_empty_input(spark):
    assert apply_rules(create_documents_df(spark, [])).isEmpty()
