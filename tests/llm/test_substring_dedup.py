"""Test substring deduplication against a single-pass reference implementation on synthetic text."""

from collections import Counter
from hashlib import sha256
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.helpers import assert_same_table, collect_as_map, collect_records
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    collect_tuples,
)
from wattshed.errors import SettingsError
from wattshed.llm import count_min, queries, substring_dedup
from wattshed.llm.butterfly import BlockConfig
from wattshed.llm.count_min import ShardedSketch
from wattshed.llm.substring_dedup import remove_repeated_substrings


def turn_of(row: tuple) -> tuple:
    return row[0] or 0, sha256((row[1] or "").encode()).digest()


def reference_remove_repeats(rows: list[tuple], width: int = 20) -> list[tuple]:
    seen, results = set(), []
    for doc_id, content, _ in sorted(rows, key=turn_of):
        words, removed = [
            word.decode() for word in (content or "").encode().split()
        ], set()
        for start in range(0 if doc_id is None else len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        starts = sorted(pos for pos in removed if pos - 1 not in removed)
        ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        spans = [
            {"start": start, "length": end - start} for start, end in zip(starts, ends)
        ]
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results.append((doc_id, len(words), len(removed), spans, deduped_text))
    return sorted(results, key=repr)


def run_remove_repeats(spark, rows: list[tuple], *args) -> list[tuple]:
    return sorted(
        collect_tuples(
            remove_repeated_substrings(create_documents_df(spark, rows), *args)
        ),
        key=repr,
    )


def build_corpus_with_duplicates() -> list[tuple]:
    """Build a corpus with exact duplicates, near-duplicates and repetition within documents.

    A third of the documents also share the same boilerplate passage.
    """
    rng, boilerplate, texts = (
        Random(0),
        generate_prose(-5, 55),
        [generate_prose(seed) for seed in range(120)],
    )
    texts += [
        f"{generate_prose(seed, 30)}\n{boilerplate} {generate_prose(seed + 1, 7)}"
        for seed in range(200, 290)
    ]
    texts += (
        texts[:20]
        + [texts[0]] * 25
        + [generate_prose(-6, 9) + " " + generate_prose(-6, 9) * 2, "echo " * 70]
    )
    texts += [content.replace(" the ", "\tthat ", 1) for content in texts[30:50]]
    shuffled_ids = rng.sample(range(-99, 900), len(texts))
    return [(doc_id, content, "aa") for doc_id, content in zip(shuffled_ids, texts)]


def test_duplicate_windows_are_detected_on_original_text(spark):
    texts = {3: "c d e", 2: "x a b c d e", 1: "a  b\nc d", 4: "y y y y y"}
    rows = [(doc_id, content, None) for doc_id, content in texts.items()]
    deduped_texts = collect_as_map(
        remove_repeated_substrings(create_documents_df(spark, rows), window_words=3),
        "doc_id",
        "text",
    )
    assert deduped_texts == {1: "a b c d", 2: "x e", 3: "", 4: "y"}


@pytest.mark.parametrize(
    ("width", "blocking"),
    [
        (20, BlockConfig()),
        (20, BlockConfig(30_000)),
        (20, BlockConfig(20_000, 3)),
        (1, BlockConfig(99_000)),
    ],
    ids=["one block", "one hop", "three hops", "single words"],
)
def test_matches_reference_on_duplicates_and_edge_cases(spark, width, blocking):
    long_text_suffix = " ".join(LONG_TEXT.split()[-60:])
    rows = [
        *build_corpus_with_duplicates(),
        *EDGE_CASE_ROWS,
        (9500, long_text_suffix, None),
        (9100, generate_prose(1), None),
    ]
    assert run_remove_repeats(spark, rows, width, blocking) == reference_remove_repeats(
        rows, width
    )


def test_supports_string_doc_ids(spark):
    docs_df = spark.createDataFrame(
        [("b", generate_prose(1)), ("a", generate_prose(1))],
        "doc_id string, text string",
    )
    deduped_df = remove_repeated_substrings(docs_df, 20, BlockConfig(200))
    assert collect_as_map(deduped_df, "doc_id", "n_removed") == {"a": 0, "b": 80}


def test_skewed_doc_id_is_distributed_across_blocks(spark, monkeypatch):
    rows = [(seed, generate_prose(seed), None) for seed in range(160)]
    rows += [
        (7, f"{generate_prose(-1, 40)} {generate_prose(seed % 40 + 200, 40)}", None)
        for seed in range(80)
    ]
    captured_groups = []
    original_deal = ShardedSketch.deal
    monkeypatch.setattr(
        ShardedSketch,
        "deal",
        lambda *args: captured_groups.append(original_deal(*args))
        or captured_groups[0],
    )
    assert run_remove_repeats(
        spark, rows, 20, BlockConfig(15_000)
    ) == reference_remove_repeats(rows)
    assert max(size for _, size in collect_tuples(captured_groups[0].count())) < 60


def test_only_candidate_duplicate_windows_are_grouped(spark, monkeypatch):
    rows = [(seed, generate_prose(seed, 219), None) for seed in range(100)]
    rows += [(doc_id, rows[0][1], None) for doc_id in range(100, 150)]
    captured_dfs = []
    original_first_occurrences = substring_dedup._first_occurrences
    monkeypatch.setattr(
        substring_dedup,
        "_first_occurrences",
        lambda df: captured_dfs.append(df) or original_first_occurrences(df),
    )
    remove_repeated_substrings(
        create_documents_df(spark, rows), 20, BlockConfig(50_000)
    )
    rows_per_window = Counter(
        (row["high"], row["low"]) for row in collect_records(*captured_dfs)
    )
    # Of 20,000 distinct windows, 200 are duplicated. Each of the four blocks emits those once.
    assert 200 <= len(rows_per_window) < 400
    assert max(rows_per_window.values()) == 4


def test_text_column_is_shuffled_once(spark, capsys):
    deduped_df = remove_repeated_substrings(
        create_documents_df(spark, build_corpus_with_duplicates()),
        20,
        BlockConfig(30_000),
    )
    deduped_df.collect()
    deduped_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0].splitlines()
    assert sum("ReusedExchange" in line and "text#" in line for line in final_plan) == 2


def test_count_min_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 1 << 32, 100_000)
    hashes = np.concatenate([hashes, rng.choice(hashes, 20_000)])
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    overcount = count_min.estimate_counts(hashes) - counts[inverse]
    assert overcount.min() == 0 and 0 < np.mean(overcount > 0) < 0.005


@pytest.mark.parametrize("layout", [ShardedSketch(8, 1), ShardedSketch(2, 3)], ids=str)
def test_merged_sketches_detect_duplicates_across_blocks(spark, layout):
    hashes = np.random.default_rng(0).integers(0, 1 << 64, (8, 3000), np.uint64)
    hashes[:, :100] = np.roll(hashes[:, 100:200], 3, axis=0)
    shards = pa.concat_tables(layout.of_block(*block) for block in enumerate(hashes))
    merged = layout.merge(spark.createDataFrame(shards)).toArrow()
    by_block = (
        merged.filter(pc.field("block") == block) for block in range(len(hashes))
    )
    may_repeat = np.array(list(map(layout.may_repeat, hashes, by_block)))
    assert may_repeat[:, :200].all() and may_repeat[:, 200:].mean() < 0.01


def test_block_sketch_size_stays_bounded_as_corpus_grows():
    blocking = BlockConfig()
    hashes = np.random.default_rng(0).integers(0, 1 << 64, 10**6, np.uint64)
    for corpus_bytes in (10**9, 10**12, 10**14):
        layout = ShardedSketch.for_bytes(corpus_bytes, blocking)
        shards = layout.of_block(5, hashes)
        assert (
            layout.n_hops <= 2
            and len(shards) <= blocking.fan_out
            and shards.nbytes < 7 * 10**6
        )


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert run_remove_repeats(spark, []) == []
    with pytest.raises(SettingsError):
        remove_repeated_substrings(create_documents_df(spark, []), window_words=0)
    with pytest.raises(SettingsError):
        BlockConfig(fan_out=1)


def test_query_matches_its_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(queries.REPEATED_PASSAGES_SQL))
    assert pc.sum(expected["n_removed"]).as_py() > 0
    assert_same_table(queries.repeated_passages(spark, sample_dir).toArrow(), expected)
