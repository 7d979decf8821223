"""Test the factorisation machine against its formula and on held-out documents. The low-quality text is synthetic."""

from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from holdfast.llm.learning import SampleBound, labelled_sample
from holdfast.llm.quality import QualityModel, extract_inputs
from tests.llm.support import documents, random_words, text, with_conflicting_columns
from tests.support import collect_by_key, make_df

TEXT_CORRUPTIONS = [
    lambda words: " ".join(word.upper() + "!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:8] for _ in range(9)),
    lambda words: " ".join(
        word if i % 3 else "casino bonus" for i, word in enumerate(words)
    ),
]
TEXTS = {
    n: (
        TEXT_CORRUPTIONS[n // 5 % 4](random_words(n, 20 + n % 90))
        if n % 5 == 0
        else text(n, 20 + n % 90)
    )
    for n in range(600)
}


def make_labels_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "doc_id long, quality int", rows))


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(400)]
    edge_case_labels = [*labels[:9], (None, 1), (401, None), (-1, 0)]
    return QualityModel.fit(
        documents(spark, TEXTS), make_labels_df(spark, labels + edge_case_labels)
    )


def test_detects_held_out_low_quality_text_by_structure_and_vocabulary(spark, model):
    predictions = collect_by_key(
        model.score(documents(spark, TEXTS).filter("doc_id >= 400")),
        "doc_id",
        "predicted",
    )
    assert predictions == {doc_id: int(doc_id % 5 > 0) for doc_id in range(400, 600)}


def test_margins_match_explicit_pairwise_interactions(model):
    inputs = extract_inputs(
        pa.array([TEXTS[5], None, TEXTS[6]]), pa.array([[1], [2], [3]])
    )
    for row, margin in enumerate(model.margins(inputs)[0]):
        _, feature_ids, values = inputs.take(np.array([row]))
        interaction_term = sum(
            a @ b
            for a, b in combinations(model.factors[feature_ids] * values[:, None], 2)
        )
        assert margin == pytest.approx(
            model.weights[feature_ids] @ values + interaction_term, abs=1e-3
        )


def test_learns_nonlinear_text_metadata_interactions(spark):
    texts = {
        doc_id: f"{text(doc_id, 6)} {('recipe ', 'code ')[doc_id % 2] * 6}"
        for doc_id in range(600)
    }
    docs_df = documents(spark, texts).withColumn(
        "site", expr("if(doc_id % 4 < 2, 'cooking', 'software')")
    )
    labels = {doc_id: int(doc_id % 4 in (0, 3)) for doc_id in texts}
    fitted_model = QualityModel.fit(
        docs_df, make_labels_df(spark, list(labels.items())[:500]), metadata=["site"]
    )
    predictions = collect_by_key(
        fitted_model.score(docs_df.filter("doc_id >= 500"), keep_from=0.5),
        "doc_id",
        "predicted",
    )
    assert (
        np.mean([predictions[doc_id] == labels[doc_id] for doc_id in predictions])
        >= 0.95
    )


def test_edge_case_rows_are_scored_and_filtering_preserves_schema(spark, model):
    docs_df = documents(
        spark,
        [
            (None, None),
            (1, ""),
            (2, text(1, 200_000)),
            (3, TEXTS[500]),
            (3, TEXTS[500]),
        ],
    )
    scores = [row.score for row in model.score(docs_df).collect()]
    assert (
        0 <= scores[0] == scores[1] <= 1
        and 0 <= scores[2] <= 1
        and scores[3] == scores[4] < 0.3
    )
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and filtered_df.count() == sum(
        score >= 0.3 for score in scores
    )
    assert model.score(docs_df.limit(0)).count() == 0


def test_model_fitted_without_labels_rejects_nothing(spark):
    untrained_model = QualityModel.fit(documents(spark, {}), make_labels_df(spark, []))
    assert tuple(untrained_model.score(documents(spark, {1: TEXTS[0]})).first()) == (
        1,
        0.5,
        1,
    )


def test_labelled_sample_deduplicates_and_respects_row_and_byte_limits(spark):
    docs_df = documents(
        spark, {doc_id: f"{min(doc_id, 49):010d}" for doc_id in range(300)}
    )
    labels_df = make_labels_df(spark, [(doc_id, 1) for doc_id in range(300)])
    limits = [SampleBound(), SampleBound(rows=20), SampleBound(text_bytes=75)]
    assert [
        len(labelled_sample(docs_df, labels_df, col("quality"), limit))
        for limit in limits
    ] == [50, 20, 7]


@pytest.mark.parametrize("metadata", [(), ("host", "label")])
def test_save_load_round_trip_preserves_scores(spark, model, tmp_path, metadata):
    docs_df = documents(spark, TEXTS)
    saved_model = replace(model, metadata=metadata)
    path = str(tmp_path / "model")
    saved_model.save(spark, path)
    loaded_model = QualityModel.load(spark, path)
    assert (
        loaded_model.metadata == metadata
        and loaded_model.score(docs_df).collect()
        == saved_model.score(docs_df).collect()
    )
