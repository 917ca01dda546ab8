"""Turn raw documents into training sequences: quality and toxicity filters, deduplication, packing.

Every stage takes `(spark, docs, sf_dir)` and processes all of `docs`. The classifiers are trained
on the labelled documents in `sf_dir`. All stages but the last return rows of `docs` with every
input column preserved, regardless of its name. Empty input produces empty output.

    spark-submit corpus_pipeline.py INPUT OUTPUT
"""

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from wattshed import build_session
from wattshed.llm import queries
from wattshed.llm.quality_classifier import score_quality
from wattshed.llm.simhash import drop_near_duplicates
from wattshed.llm.toxicity import score_toxicity
from wattshed.sources.folders import checkpoint_to_parquet


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as low quality. Null text is scored as an empty string."""
    model = queries.train_quality_model(spark, sf_dir)
    return _filter_by_prediction(1, docs, lambda text_df: score_quality(text_df, model))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as toxic. Documents with no words are kept."""
    model = queries.train_toxicity_model(spark, sf_dir)
    return _filter_by_prediction(
        0, docs, lambda text_df: score_toxicity(text_df, model)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, by lowest ID. Texts with no words form a single cluster."""
    queries.add_library_to_worker_path(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences. Null or empty text yields only the end token."""
    queries.add_library_to_worker_path(spark)
    return queries.packed_pieces(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output to the shared directory."""
    return checkpoint_to_parquet(_run_pipeline(spark, sf_dir), STAGES[-1][0])


def _run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the final DataFrame for the caller to write."""
    df = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        df = checkpoint_to_parquet(stage(spark, df, sf_dir), name)
    return STAGES[-1][1](spark, df, sf_dir)


def _filter_by_prediction(
    keep_label: int, docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Keep rows predicted as `keep_label`, using a struct so scores can't overwrite columns."""
    scored_df = score_fn(docs.select(struct("*").alias("row"), "text"))
    return scored_df.filter(col("predicted") == keep_label).select("row.*")


if __name__ == "__main__":
    source, destination = sys.argv[1:]
    _run_pipeline(build_session(), source).write.parquet(destination)
