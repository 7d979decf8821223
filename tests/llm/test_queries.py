"""Test the built-in corpus queries on the sample tables."""

import hashlib
import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from holdfast.llm import queries, queries_sql
from holdfast.llm.token_counts import TOKENIZER
from holdfast.llm.vocabularies import read_vocabulary
from holdfast.sources.tables import table_path
from tests.llm.support import assert_matches_corpus_sql, documents
from tests.support import collect_by_key, sample_tables_dir


def column(tables_dir, table_name, column_name):
    table = pq.read_table(table_path(tables_dir, table_name))
    return dict(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=["groups", "passages"],
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    assert_matches_corpus_sql(query(spark, tables), tables, sql)


def test_page_texts_extracts_article_content(spark, tables):
    pages = column(tables, "pages", "html")
    articles = {
        key: re.search("(?s)<article>(.*)</article>", page)[1]
        for key, page in pages.items()
    }
    expected = {
        key: " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for key, article in articles.items()
    }
    assert (
        collect_by_key(queries.page_texts(spark, tables), "page_id", "text") == expected
    )


def test_flags_documents_containing_benchmark_text(spark, tables):
    items = [
        " ".join(item.split()) for item in column(tables, "benchmark", "text").values()
    ]
    texts = {
        key: " ".join(text.split())
        for key, text in column(tables, "documents", "text").items()
    }
    expected = {key: any(item in text for item in items) for key, text in texts.items()}
    assert (
        collect_by_key(queries.benchmark_leaks(spark, tables), "doc_id", "contaminated")
        == expected
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_accuracy_on_held_out_documents(spark, query, label):
    tables_dir = sample_tables_dir("sf0.01")
    predictions = collect_by_key(
        query(spark, tables_dir).filter("held_out"), "doc_id", "predicted"
    )
    labels = column(tables_dir, "labels", label)
    assert (
        np.mean(
            [
                predictions[key] == labels[key]
                for key in predictions.keys() & labels.keys()
            ]
        )
        >= 0.95
    )


def test_secret_findings_reports_counts_and_spans(spark, tables):
    actual = collect_by_key(
        queries.secret_findings(spark, tables), "doc_id", "n_hex", "spans"
    )
    for key, text in column(tables, "documents", "text").items():
        expected = [
            f"hex:{match.start()}:{match.end()}"
            for match in re.finditer("[0-9a-f]{24,}", text)
        ]
        assert (actual[key][0], re.findall("hex:[0-9:]+", actual[key][1])) == (
            len(expected),
            expected,
        )


def test_assignment_spans_start_at_key_name_and_are_hashed(spark, tmp_path):
    # These credentials are fake test data.
    texts = {
        1: f"😀 Token = '{'ab12' * 6}' AKIA{'Q7' * 8}",
        2: "password=short api_key:abcdef",
        3: None,
    }
    documents(spark, texts).write.parquet(table_path(str(tmp_path), "documents"))
    expected_spans = {1: "assign:2:35,hex:11:35,access:37:57", 2: "assign:15:29", 3: ""}

    actual = collect_by_key(
        queries.secret_findings(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    )

    assert actual == {
        key: (spans, hashlib.sha256(spans.encode()).hexdigest())
        for key, spans in expected_spans.items()
    }


def test_token_counts_match_reference_tokenizer(spark, tables):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(TOKENIZER))
    expected = {
        key: len(tokenizer.encode(text))
        for key, text in column(tables, "documents", "text").items()
    }
    assert (
        collect_by_key(
            queries.document_token_counts(spark, tables), "doc_id", "n_tokens"
        )
        == expected
    )


def test_encoding_round_trips_for_every_document(spark, tables):
    round_trip_df = (
        queries.sampled_segmentations(spark, tables)
        .groupBy("doc_id")
        .agg({"round_trip": "min"})
    )
    assert collect_by_key(round_trip_df, "doc_id", "min(round_trip)") == dict.fromkeys(
        column(tables, "documents", "text"), True
    )


def test_toxicity_recall_and_precision_on_held_out_documents(spark):
    tables_dir = sample_tables_dir("sf0.1")
    predictions = collect_by_key(
        queries.toxicity_scores(spark, tables_dir).filter("held_out"),
        "doc_id",
        "predicted",
    )
    labels = column(tables_dir, "labels", "toxic")
    y_pred, y_true = np.array(
        [(predictions[key], labels[key]) for key in predictions.keys() & labels.keys()],
        bool,
    ).T
    assert y_pred[y_true].mean() >= 0.9 and y_true[y_pred].mean() >= 0.95
