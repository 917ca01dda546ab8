"""Test the predefined corpus queries and the pipeline on small synthetic tables."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import substring

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    create_documents_df,
    generate_junk_text,
    generate_prose,
    collect_tuples,
)
from wattshed.llm import packing, queries, sharding
from wattshed.llm.bpe import get_tokenizer_path


def generate_document_text(doc_id: int) -> str:
    """Generate junk, prose with a synthetic toxic word, or clean prose, depending on the ID."""
    if doc_id % 5 == 0:
        return generate_junk_text(doc_id)
    return generate_prose(doc_id) + " grobnik" * (doc_id % 5 == 1)


ROWS = [
    *((n, generate_document_text(n), "aa") for n in range(10, 300)),
    (300, generate_document_text(12), "aa"),
    (301, None, None),
]
CLEAN_DOC_IDS = [n for n in range(10, 300) if n % 5 > 1]


def write_tables(spark, folder, should_flip=lambda doc_id, label: False) -> str:
    labels = [
        (
            n,
            int((n % 5 > 0) != should_flip(n, "quality")),
            int((n % 5 == 1) != should_flip(n, "toxic")),
        )
        for n in range(10, 300)
    ]
    tables = {
        "documents": spark.createDataFrame(ROWS, SCHEMA),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def is_held_out(doc_id: int, label: str) -> bool:
    checksum = zlib.crc32(str(doc_id).encode())
    return checksum % 4 == 2 if label == "quality" else checksum % 5 == 0


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("corpus"))


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_labels_do_not_affect_scores(spark, folder, tmp_path, query, label):
    scores = sorted(collect_tuples(query(spark, folder)))
    assert [row[:2] for row in scores] == [
        (n, is_held_out(n, label)) for n, _, _ in ROWS
    ]
    assert (
        sorted(collect_tuples(query(spark, write_tables(spark, tmp_path, is_held_out))))
        == scores
    )


@pytest.mark.parametrize(
    ("query", "label", "least_accuracy"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.93),
    ],
)
def test_held_out_accuracy_on_sample_data(
    spark, sample_dir, query, label, least_accuracy
):
    labelled_df = query(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_tuples(labelled_df.filter("held_out"), label, "predicted")
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
    ) / confusion_matrix.total() >= least_accuracy
    assert (
        confusion_matrix[0, 0] > confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > confusion_matrix[1, 0]
    )


def test_shard_manifest_has_sizes_and_checksums(spark, folder):
    actual = collect_tuples(
        queries.shuffled_shards(spark, folder), "doc_id", "size", "text_crc32"
    )
    contents = {doc_id: (text or "").encode() for doc_id, text, _ in ROWS}
    assert sorted(actual) == [
        (n, len(data) + 8, zlib.crc32(data)) for n, data in contents.items()
    ]


def test_sizes_and_checksums_are_computed_after_sharding(spark, folder, monkeypatch):
    def assign_shards_and_truncate(*args):
        return sharding.assign_shards(*args).withColumn("text", substring("text", 1, 5))

    monkeypatch.setattr(queries, "assign_shards", assign_shards_and_truncate)
    actual = collect_tuples(
        queries.shuffled_shards(spark, folder), "doc_id", "size", "text_crc32"
    )
    contents = {doc_id: (text or "")[:5].encode() for doc_id, text, _ in ROWS}
    assert sorted(actual) == [
        (n, len(data) + 8, zlib.crc32(data)) for n, data in contents.items()
    ]


def test_pipeline_packs_only_clean_deduplicated_documents(spark, folder):
    packed_doc_ids = collect_tuples(
        corpus_pipeline.run(spark, folder).filter("doc_id != 301"), "doc_id"
    )
    assert sorted(packed_doc_ids) == [(n,) for n in CLEAN_DOC_IDS]


def test_sequences_can_be_assembled_from_final_stage_output(spark, folder):
    docs_df = create_documents_df(spark, ROWS[-20:])
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
    pieces_df = packing.tokenize_into_pieces(
        docs_df, get_tokenizer_path(queries.BPE_FILE)
    )
    expected = [
        (n, ids, zlib.crc32(ids))
        for n, ids in collect_tuples(pieces_df, "doc_id", "ids")
    ]
    assert sorted(collect_tuples(packed_df, "doc_id", "ids", "ids_crc32")) == sorted(
        expected
    )
    sequences = collect_tuples(packing.assemble_sequences(packed_df), "ids")
    assert sum(len(ids) for (ids,) in sequences) == sum(
        len(ids) for _, ids, _ in expected
    )


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = create_documents_df(spark, [])
    *filtered_dfs, packed_df = (
        stage(spark, empty_df, folder) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.columns == empty_df.columns for df in filtered_dfs)
    assert all(df.isEmpty() for df in (*filtered_dfs, packed_df))


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_good, corpus_pipeline.drop_toxic]
)
def test_filters_preserve_edge_case_rows_and_conflicting_columns(spark, folder, stage):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    filtered_df = stage(spark, docs_df, folder)
    assert filtered_df.schema.simpleString() == docs_df.schema.simpleString()
    row_counts = Counter(collect_tuples(filtered_df))
    assert row_counts <= Counter(collect_tuples(docs_df))
    assert Counter(row[0] for row in row_counts.elements()) >= Counter(
        {9009: 1, 9100: 3, None: 1}
    )
