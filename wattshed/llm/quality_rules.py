"""Unsupervised quality filters: count-based rules, followed by perplexity bands.

Under a model of its own language, text with very high perplexity is noise, and text with very low
perplexity is a list, a menu or spam. The normal range varies by language, so each language has its
own band, derived from the quartiles of its distinct texts.

The model (see `kneser_ney`) gives each text a word perplexity and a word-shape perplexity, each
checked against a lower and an upper bound. Word perplexity detects gibberish, while shape
perplexity detects real words in a menu-like layout. Many near-duplicates make even a good text
predictable, so low word perplexity only rejects a text if its unigram perplexity is also too low.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, greatest, lit, xxhash64

from wattshed.llm import text
from wattshed.llm.butterfly import BlockConfig
from wattshed.llm.count_tables import DistinctKeys
from wattshed.llm.kneser_ney import (
    LanguageModel,
    fit_language_model,
    compute_log_perplexities,
)
from wattshed.llm.word_blocks import ExtraMetrics, word_blocks
from wattshed.operators.joins import materialize_lookup
from wattshed.operators.order_statistics import (
    quantiles,
    aggregate_with_order_statistics,
)
from wattshed.sources.folders import checkpoint

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Markup and decoration characters that are rare in prose.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Each word is stored twice per block, so blocks are smaller than for the other operators.
DEFAULT_BLOCK_CONFIG = BlockConfig(block_bytes=4 << 20)

_IS_SYMBOL = text.make_byte_mask(SYMBOLS)
# Maps each of the model's log-perplexity columns to its perplexity column in the output.
_PERPLEXITY_COLUMNS = {
    "of_words": "perplexity",
    "of_unigrams": "unigram_perplexity",
    "of_shapes": "shape_perplexity",
}


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the quality rules.

    A band extends `band_width` interquartile ranges of log perplexity beyond each quartile, and at
    least a factor of `min_band_ratio`. Estimates from few texts are unreliable, so each language's
    bounds are shrunk towards the corpus-wide bounds, with a prior weight of `prior_documents` texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    band_width: float = 3.0
    min_band_ratio: float = 1.5
    prior_documents: int = 20


def apply_rules(
    docs: DataFrame,
    thresholds: RuleThresholds = RuleThresholds(),
    model: LanguageModel | None = None,
    blocking: BlockConfig = DEFAULT_BLOCK_CONFIG,
) -> DataFrame:
    """Evaluate each row of `docs` (`doc_id`, `text`, `lang`) using a model fitted on all of them.

    Returns `doc_id`, the counts from `text_counts`, `base_failed` (too few words, or too many
    repeated words), `kept` (passed both the base rules and the bands), and `perplexity`,
    `unigram_perplexity` and `shape_perplexity`, each with the `min_` and `max_` bounds of its band.
    Bounds are inclusive, and are null only for a language whose texts all fail the base rules.

    A null text has no words. Null languages form one group. Duplicate rows and rows with a null ID
    are all evaluated, but texts are deduplicated when computing the bands. Other columns are
    ignored, and empty input gives empty output. A text is never split, and needs about 60 times its
    size in memory.
    """
    count_metrics = ExtraMetrics(
        ", ".join(f"{name} long" for name in COUNT_COLUMNS), text_counts
    )
    keys = xxhash64("lang").alias("language"), xxhash64("text").alias("text_key")
    with word_blocks(
        docs.select("doc_id", "text", "lang", *keys), blocking, count_metrics
    ) as corpus:
        scored_df = compute_log_perplexities(
            corpus, model or fit_language_model(corpus)
        )
    n_words = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    flagged_df = scored_df.withColumn(
        "base_failed", (n_words < thresholds.min_words) | is_repetitive
    )
    is_low = {
        metric: col(metric) < col(f"min_{metric}") for metric in _PERPLEXITY_COLUMNS
    }
    is_high = {
        metric: col(metric) > col(f"max_{metric}") for metric in _PERPLEXITY_COLUMNS
    }
    is_word_outlier = is_high["of_words"] | (is_low["of_words"] & is_low["of_unigrams"])
    passes_rules = ~(
        col("base_failed")
        | is_word_outlier
        | is_high["of_shapes"]
        | is_low["of_shapes"]
    )
    perplexity_cols = [
        exp(prefix + metric).alias(prefix + name)
        for metric, name in _PERPLEXITY_COLUMNS.items()
        for prefix in ("", "min_", "max_")
    ]
    bands_df = materialize_lookup(
        _compute_perplexity_bands(flagged_df.filter(~col("base_failed")), thresholds)
    )
    return flagged_df.join(bands_df, "language", "left").select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passes_rules.alias("kept"),
        *perplexity_cols,
    )


def _compute_perplexity_bands(
    passed_df: DataFrame, thresholds: RuleThresholds
) -> DataFrame:
    """Compute the `min_` and `max_` bounds of each log perplexity per language."""
    # Deduplicate first, or any text with enough copies would fall within the interquartile range.
    deduped_df = passed_df.groupBy("language", "text_key").agg(
        *(F.min(metric).alias(metric) for metric in _PERPLEXITY_COLUMNS)
    )
    quartile_specs = {
        f"quartiles_{metric}": quantiles(metric, 0.25, 0.75)
        for metric in _PERPLEXITY_COLUMNS
    }
    n_texts, min_margin, bounds = (
        col("n_texts"),
        lit(math.log(thresholds.min_band_ratio)),
        {},
    )
    for metric in _PERPLEXITY_COLUMNS:
        q1, q3 = (col(f"quartiles_{metric}")[i] for i in (0, 1))
        margin = greatest(thresholds.band_width * (q3 - q1), min_margin)
        bounds |= {f"min_{metric}": q1 - margin, f"max_{metric}": q3 + margin}
    language_stats_df = checkpoint(
        aggregate_with_order_statistics(
            deduped_df, ["language"], quartile_specs, count("*").alias("n_texts")
        )
    )
    corpus_bounds_df = language_stats_df.agg(
        *(F.sum(n_texts * bound) / F.sum(n_texts) for bound in bounds.values())
    )
    language_weight = n_texts / (n_texts + thresholds.prior_documents)
    shrunk_bounds = (
        (language_weight * bound + (1 - language_weight) * lit(corpus_bound)).alias(
            name
        )
        for (name, bound), corpus_bound in zip(bounds.items(), corpus_bounds_df.first())
    )
    return language_stats_df.select("language", *shrunk_bounds)


def text_counts(texts: pa.Array, words: text.Tokens | None = None) -> pa.StructArray:
    """Compute these counts for each text, with `words` split on ASCII whitespace:

    - `n_words` and `word_chars`: words, and the code points they contain
    - `n_symbols`: characters that are in `SYMBOLS`
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line
    - `n_repeat_words`: words within any trigram that occurs more than once
    """
    words = words or text.split_on_whitespace(texts)
    word_lengths = pc.utf8_length(words.strings).to_numpy()
    data, bounds = text.to_byte_buffer(words.distinct)
    symbol_counts = text.segment_sums(_IS_SYMBOL.take(data), bounds)
    counts = (
        words.counts,
        words.sum_per_text(word_lengths[words.index]),
        words.sum_per_text(symbol_counts[words.index]),
        _count_repeated_lines(texts, words),
        words.sum_per_text(_flag_repeated_windows(words)),
    )
    return pa.StructArray.from_arrays(counts, COUNT_COLUMNS)


def _count_repeated_lines(texts: pa.Array, words: text.Tokens) -> np.ndarray:
    data, bounds = text.to_byte_buffer(texts)
    is_newline = data == ord("\n")
    lines = text.split_at_boundaries(
        data, bounds, is_newline[1:] != is_newline[:-1], is_newline
    )
    has_word = (
        np.diff(np.searchsorted(words.starts, np.append(lines.starts, len(data)))) > 0
    )
    line_keys = (lines.owner << 32 | lines.index)[has_word]
    n_lines = np.bincount(line_keys >> 32, minlength=len(texts))
    n_distinct = np.bincount(
        text.sorted_distinct(line_keys) >> 32, minlength=len(texts)
    )
    return n_lines - n_distinct


def _flag_repeated_windows(words: text.Tokens) -> np.ndarray:
    window_ends = np.flatnonzero(words.position >= REPEAT_WINDOW - 1)
    window_words = (words.index[window_ends - lag] for lag in range(REPEAT_WINDOW))
    window_keys = DistinctKeys(
        text.combine_hashes(words.owner[window_ends], *window_words)
    )
    repeated_ends = window_ends[window_keys.repeated()]
    in_repeated_window = np.zeros(len(words.index), bool)
    for lag in range(REPEAT_WINDOW):
        in_repeated_window[repeated_ends - lag] = True
    return in_repeated_window
