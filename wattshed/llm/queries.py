"""Queries that run the corpus operators with default settings, called as `(spark, data_dir)`.

`data_dir` contains `documents`, `labels`, `embeddings` and `conversations`, each stored as
`<table>.parquet`.
"""

from __future__ import annotations

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

import wattshed
from wattshed.llm import embedding_dedup, packing, simhash, stupid_backoff
from wattshed.llm.bpe import get_tokenizer_path
from wattshed.llm.chat import digest_conversations, format_conversations, to_text_parts
from wattshed.llm.periodic_runs import collapse_runs
from wattshed.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from wattshed.llm.quality_rules import apply_rules
from wattshed.llm.segmentation import sample_segmentations
from wattshed.llm.sharding import assign_shards
from wattshed.llm.substring_dedup import remove_repeated_substrings
from wattshed.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity

N_SHARDS = 24
# Storage size of a document's ID, counted in addition to its text.
ID_BYTES = 8
BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

# Independent DuckDB reference implementation of `repeated_passages`.
REPEATED_PASSAGES_SQL = (
    files(__package__) / "sql" / "repeated_passages.sql"
).read_text("utf-8")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table, first making this library importable on local workers."""
    add_library_to_worker_path(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library to local workers' PYTHONPATH, so it need not be installed.

    On a cluster, distribute it with --py-files instead.
    """
    environment = spark.sparkContext.environment
    library_root = str(Path(wattshed.__file__).parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if (
        spark.sparkContext.master.partition("[")[0] == "local"
        and library_root not in paths
    ):
        environment["PYTHONPATH"] = os.pathsep.join([*paths, library_root])


def _is_held_out(label: str) -> Column:
    """Return whether a document's label is held out from training for evaluation."""
    n_folds, holdout_fold = {"quality": (4, 2), "toxic": (5, 0)}[label]
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        holdout_fold
    )


def _load_training_data(
    spark: SparkSession, data_dir: str, label: str
) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(label))
    docs = read_table(spark, data_dir, "documents")
    return docs, labels.select("doc_id", col(label).alias("label"))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on a 75% split of the labels."""
    return fit_quality_model(*_load_training_data(spark, data_dir, "quality"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity tagger on an 80% split of the labels."""
    return fit_toxicity_model(*_load_training_data(spark, data_dir, "toxic"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine threshold 0.98) and near-duplicate cluster."""
    return embedding_dedup.cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and position in 24 shuffled shards of equal row count."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    return assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("long") + ID_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, and whether its label was held out."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out("quality").alias("held_out"), "score", "predicted"
    )


def perplexity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, perplexity and `kept` flag."""
    return apply_rules(read_table(spark, data_dir, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain-`text` conversations, then parse the output back and compute its digests."""
    formatted_df = format_conversations(
        turns.withColumn("parts", to_text_parts(col("text")))
    )
    return digest_conversations(formatted_df)


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, validating each by decoding it."""
    docs = read_table(spark, data_dir, "documents")
    return sample_segmentations(docs, get_tokenizer_path(SENTENCEPIECE_FILE))


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stupid-backoff score under a leave-one-out trigram model."""
    return stupid_backoff.score_documents(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and spans, and whether its label was held out."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    held_out = _is_held_out("toxic").alias("held_out")
    return scored_df.select("doc_id", held_out, "score", "predicted", "spans")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group (Hamming distance <= 3)."""
    groups_df = simhash.simhash_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Return each piece's position in 1024-token sequences, its token IDs and their checksum."""
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(docs, get_tokenizer_path(BPE_FILE))
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into pieces and pack them into sequences of at most 1024 tokens."""
    return packed_pieces(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence.

    Returns each document's total and removed word counts, and a digest of the remaining text.
    """
    deduped_df = remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of its runs and collapsed text.

    Ties for the longest run go to the first. `exponent_milli` is that run's length divided by its
    period, in thousandths.
    """
    lengths = col("runs.length")
    longest_run = get(
        "runs", (array_position(lengths, array_max(lengths)) - 1).cast("int")
    )

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    return (
        collapse_runs(docs)
        .withColumn("longest", longest_run)
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "longest.*",
            expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            sha2(array_join(transform("runs", format_run), ""), 256).alias(
                "runs_sha256"
            ),
            sha2("text", 256).alias("collapsed_sha256"),
        )
    )
