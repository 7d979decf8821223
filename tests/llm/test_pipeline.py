"""Test that the pipeline output reflects every stage. The corpus and the password in it are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from holdfast.llm.corpus import read_corpus
from holdfast.llm.sentence_pieces import decode
from holdfast.sources.tables import stage_as_parquet, table_path
from tests.llm.support import random_words, text, with_conflicting_columns
from tests.support import collect_by_key, make_df

CLEAN_TEXTS = {doc_id: text(doc_id, 80) for doc_id in range(100)}
LOW_QUALITY_TEXTS = {
    doc_id: "!! ".join(random_words(doc_id, 80)).upper() for doc_id in range(100, 130)
}
INJECTED_TEXTS = {
    200: CLEAN_TEXTS[1],
    201: f"{CLEAN_TEXTS[2]} and more",
    202: f"{text(202, 40)} {text(999, 30)}",
    203: f"{text(203, 80)} password=hunter2hunter2",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS
    tables = {
        "documents": [
            {
                "doc_id": doc_id,
                "text": content,
                "lang": "en",
                "source": "web",
                "n_chars": len(content),
            }
            for doc_id, content in texts.items()
        ],
        "labels": [
            {"doc_id": doc_id, "quality": int(doc_id in CLEAN_TEXTS)}
            for doc_id in range(0, 130, 2)
        ],
        "benchmark": [{"item_id": 1, "text": text(999, 30)}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), table_path(path, name))
    return path


def test_only_clean_text_is_encoded(spark, folder):
    decoded_df = (
        corpus_pipeline.run(spark, folder)
        .filter("sample_no = 1")
        .withColumn("text", decode(col("ids")))
    )
    assert collect_by_key(decoded_df, "doc_id", "text") == CLEAN_TEXTS | {
        203: f"{text(203, 80)} password=[SECRET]"
    }


@pytest.mark.parametrize("is_empty", [False, True])
def test_stages_handle_edge_case_rows_and_preserve_schema(spark, folder, is_empty):
    valid_df = read_corpus(spark, folder).filter("doc_id in (5, 203)")
    edge_case_rows = [
        (None, text(7, 80), None, None, None),
        (300, None, None, None, None),
        (301, "", "", "", 0),
    ]
    docs_df = valid_df.union(valid_df).union(
        make_df(spark, "a long, b string, c string, d string, e long", edge_case_rows)
    )
    docs_df = input_df = with_conflicting_columns(
        docs_df.limit(0) if is_empty else docs_df
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage_as_parquet(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
    assert docs_df.filter("n_chars != length(text) or score != 'extra'").count() == 0
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).filter(
        "sample_no = 1 and n_tokens > 0"
    )
    assert sorted(row.doc_id for row in encoded_df.collect()) == (
        [] if is_empty else [5, 203]
    )
