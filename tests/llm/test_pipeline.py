"""Tests for the corpus pipeline and named queries. The credential in this file is fake."""

from __future__ import annotations

import hashlib
import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clicksieve.llm import queries
from clicksieve.llm.frames import materialize
from clicksieve.llm.vocabulary import read_tokenizer
from clicksieve.plans import plain_sql
from clicksieve.sources import archive
from tests.builders import create_arrow_table, create_df, rows_of, to_pandas
from tests.comparison import assert_matches_sql
from tests.llm.corpus import build_edge_case_rows, generate_text
from tests.llm.test_classifiers import LABEL_SCHEMA, SPAM, generate_labeled_corpus
from tests.test_lost_executors import losing_shuffle_outputs

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = generate_labeled_corpus(400)
    documents = [(doc_id, text, "en", "web", len(text)) for doc_id, text, *_ in rows]
    pq.write_table(
        create_arrow_table(documents, DOCUMENT_SCHEMA), corpus_dir / "documents.parquet"
    )
    labels = [(doc_id, *label_values) for doc_id, _, *label_values in rows]
    pq.write_table(
        create_arrow_table(labels, LABEL_SCHEMA), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, corpus):
    text_a, text_b, text_c = (
        generate_text(random.Random(seed), 40) for seed in (1, 2, 3)
    )
    texts_by_id = {
        100: text_a,
        101: text_a + SPAM,
        102: text_b + "grumnak vexlorp zibbort",
        103: text_a,
        104: text_a + "Kami ro.",
        105: text_c + "token = Kd7Tr4Lw9X " + text_b,
    }
    rows = [
        (*row, None, None, -1)
        for row in [*texts_by_id.items(), (100, text_a), *build_edge_case_rows()]
    ]
    conflicting_columns = {
        name: F.lit("mine") for name in ("score", "secrets", "changed", "row", "kept")
    }
    docs_df = create_df(spark, rows, DOCUMENT_SCHEMA).withColumns(conflicting_columns)

    doc_ids_by_stage, columns = [], docs_df.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus))
        assert docs_df.columns == columns and set(
            rows_of(docs_df, *conflicting_columns)
        ) == {("mine",) * 5}
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in rows_of(docs_df.where("doc_id >= 100"), "doc_id")]
        )
    assert doc_ids_by_stage == [
        [100, 100, 102, 103, 104, 105],
        [100, 100, 103, 104, 105],
        [100, 105],
        [100, 105],
    ]
    redacted_text = text_c + "token = [SECRET] " + text_b
    assert rows_of(docs_df.where("doc_id = 105"), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]

    reference_tokenizer = Tokenizer.from_str(read_tokenizer(queries.BYTE_TOKENIZER))
    token_ids = [*reference_tokenizer.encode(redacted_text).ids, 0]
    segments = (
        corpus_pipeline.pack_sequences(spark, docs_df, corpus)
        .where("doc_id = 105")
        .collect()
    )
    assert sum(segment.length for segment in segments) == len(token_ids)
    for segment in segments:
        expected_ids = token_ids[segment.start : segment.start + segment.length]
        assert segment.ids == b"".join(
            token_id.to_bytes(4, "little") for token_id in expected_ids
        )
        assert segment.ids_crc32 == zlib.crc32(segment.ids)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name, schema in (("documents", DOCUMENT_SCHEMA), ("labels", LABEL_SCHEMA)):
        pq.write_table(create_arrow_table([], schema), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.slow
@pytest.mark.parametrize(
    "query", [queries.near_duplicate_documents, queries.similar_embeddings]
)
def test_query_matches_reference_sql_after_shuffle_output_loss(spark, tables, query):
    with losing_shuffle_outputs(spark):
        assert assert_matches_sql(query(spark, tables), plain_sql(query), tables) > 0


@pytest.mark.slow
def test_token_digests_and_counts_match_reference_tokenizers(spark, tables):
    word_tokenizer, byte_tokenizer = (
        Tokenizer.from_str(read_tokenizer(name))
        for name in (queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER)
    )
    expected_digests, expected_counts = [], []
    for doc_id, text in rows_of(
        archive.read(spark, tables, "documents"), "doc_id", "text"
    ):
        ids = word_tokenizer.encode(text).ids
        token_count = len(byte_tokenizer.encode(text))
        hash_inputs = " ".join(map(str, ids)), word_tokenizer.decode(ids, False)
        expected_digests.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
            )
        )
        expected_counts.append(
            (doc_id, len(text.encode()), token_count, token_count > 512)
        )
    assert rows_of(queries.bpe_round_trip(spark, tables)) == expected_digests
    assert (
        rows_of(queries.document_token_counts(spark, tables).drop("n_whole"))
        == expected_counts
    )


@pytest.mark.slow
@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_on_sample_corpus(spark, data_dir, query, label):
    corpus_dir = str(data_dir / "sf0.1")
    labels_df = archive.read(spark, corpus_dir, "labels")
    predictions_pdf = to_pandas(
        query(spark, corpus_dir).where("held_out").join(labels_df, "doc_id")
    )
    assert (predictions_pdf.predicted == predictions_pdf[label]).mean() >= 0.96
