"""Test the conditional random field (CRF) against exhaustive tag enumeration and on held-out documents.

The insults are synthetic test data.
"""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from holdfast.llm.chain_crf import pair_marginals
from holdfast.llm.quality import QualityModel
from holdfast.llm.toxicity import MIN_SINGLE_SPAN_SHARE, ToxicityModel, document_scores
from tests.llm.support import documents, random_words, text, with_conflicting_columns
from tests.support import collect_by_key, make_df

INSULTS = ["blorp", "snarkwit", "grümbler", "grümblers", "grümbling"]


def make_toxicity_text(doc_id):
    words = random_words(doc_id, 30 + doc_id % 60)
    rng = random.Random(doc_id)
    for _ in range(2 * (doc_id % 6 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


TEXTS = {doc_id: make_toxicity_text(doc_id) for doc_id in range(900)}


def make_labels_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "doc_id long, toxic int", rows))


def extract_toxic_spans(model, spark, content):
    return [
        content[span.start : span.end]
        for span in model.score(documents(spark, {1: content})).first().spans
    ]


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = {-i: f"{TEXTS[0]} rareword {i}" for i in range(1, 60)}
    labels = [
        (doc_id, int(doc_id % 6 == 0 or doc_id < 0)) for doc_id in range(-59, 600)
    ]
    return ToxicityModel.fit(
        documents(spark, TEXTS | near_duplicates),
        make_labels_df(spark, [*labels, (None, 1), (601, None)]),
    )


@pytest.mark.parametrize("sizes", [[1], [7], [3, 1, 5, 2]])
def test_marginals_match_brute_force(sizes):
    rng = np.random.default_rng(len(sizes))
    emissions = rng.normal(0, 2, sum(sizes))
    transitions = rng.normal(0, 2, (2, 2))
    sequence_starts = np.cumsum([0, *sizes[:-1]])
    positions = np.arange(sum(sizes))
    expected = np.zeros((2, 2, sum(sizes)))
    for tags in map(np.array, product([0, 1], repeat=sum(sizes))):
        prev_tags = np.where(np.isin(positions, sequence_starts), 0, np.roll(tags, 1))
        expected[prev_tags, tags, positions] += np.exp(
            emissions @ tags + transitions[prev_tags, tags].sum()
        )
    assert pair_marginals(emissions, transitions, sequence_starts) == pytest.approx(
        expected / expected.sum(axis=(0, 1))
    )


def test_marginals_are_numerically_stable_on_long_sequence_with_extreme_scores():
    emissions = np.random.default_rng(0).choice([-900.0, 900.0], 100_001)
    marginals = pair_marginals(
        emissions, np.array([[3.0, -5.0], [-5.0, 3.0]]), np.array([0])
    )
    assert np.allclose(marginals[:, 1].sum(axis=0), emissions > 0)


@pytest.mark.parametrize("lone_share", [1.0, 0.2, MIN_SINGLE_SPAN_SHARE])
@pytest.mark.parametrize("chances", [[], [0.9], [1.0], [0.6, 0.7], [0.5, 1.0, 0.8]])
def test_document_score_marginalises_over_span_outcomes(chances, lone_share):
    chances = np.array(chances)
    weights = [
        np.where(span_labels, chances, 1 - chances).prod()
        * (lone_share if sum(span_labels) == 1 else 1)
        for span_labels in product([0, 1], repeat=len(chances))
    ]
    scores = document_scores(chances, np.ones(len(chances), np.int64), 3, lone_share)
    assert scores == pytest.approx([0, sum(weights[1:]) / sum(weights), 0])


def test_learns_shared_stem_from_three_documents(spark):
    texts = {doc_id: text(doc_id, 120) for doc_id in range(30)}
    for doc_id in range(3):
        texts[doc_id] += "".join(
            f" snark{word} {word}" for word in random_words(50 + doc_id, 5)
        )
    fitted_model = ToxicityModel.fit(
        documents(spark, texts),
        make_labels_df(spark, [(doc_id, int(doc_id < 3)) for doc_id in texts]),
    )
    assert extract_toxic_spans(
        fitted_model, spark, f"{text(98, 20)} snarkresula {text(99, 20)}"
    ) == ["snarkresula"]


def test_classifies_held_out_documents_correctly(spark, model):
    predictions = collect_by_key(
        model.score(documents(spark, TEXTS).filter("doc_id >= 600")),
        "doc_id",
        "predicted",
    )
    assert predictions == {doc_id: int(doc_id % 6 == 0) for doc_id in range(600, 900)}


def test_spans_use_code_point_offsets_and_long_text_is_not_truncated(spark, model):
    content = f"😀 GRÜMBLER! {text(1, 200_000)} rareword, blorp snarkwit"
    assert extract_toxic_spans(model, spark, content) == ["GRÜMBLER", "blorp snarkwit"]


def test_learns_context_dependent_toxicity_from_span_annotations(spark):
    texts = {
        n: f"{text(n, 9)} {'sour' if n % 2 else 'sweet'} turnip {text(-n, 9)} sour kami"
        for n in range(200)
    }
    spans = [
        (n, [{"start": (start := doc_text.find("sour")), "end": start + 11}] * (n % 2))
        for n, doc_text in texts.items()
    ]
    annotations_df = make_df(
        spark, "doc_id long, spans array<struct<start: int, end: int>>", spans
    )
    fitted_model = ToxicityModel.fit_spans(documents(spark, texts), annotations_df)
    content = f"{text(900, 5)} turnip {text(901, 5)} sour turnip {text(902, 5)} sour {text(903, 5)}"
    assert extract_toxic_spans(fitted_model, spark, content) == ["sour turnip"]


def test_edge_case_rows_and_long_text_cause_no_false_positives(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (2, "?!"),
        (3, text(5, 200_000)),
        (4, "blorp"),
        (4, "blorp"),
    ]
    actual = model.score(documents(spark, rows)).collect()
    assert [row.predicted for row in actual] == [0, 0, 0, 0, 1, 1] and [
        row.score for row in actual[:3]
    ] == [0, 0, 0]
    assert model.score(documents(spark, {})).count() == 0


@pytest.mark.parametrize("known", [[], [(1, 0)], [(0, 1)]])
def test_model_fitted_without_both_classes_tags_nothing(spark, known):
    untrained_model = ToxicityModel.fit(
        documents(spark, TEXTS), make_labels_df(spark, known)
    )
    assert extract_toxic_spans(untrained_model, spark, TEXTS[0]) == []


def test_save_load_preserves_scores_and_rejects_overwrite_and_wrong_model_type(
    spark, model, tmp_path
):
    docs_df = documents(spark, TEXTS)
    path = str(tmp_path / "model")
    model.save(spark, path)
    assert (
        ToxicityModel.load(spark, path).score(docs_df).collect()
        == model.score(docs_df).collect()
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        model.save(spark, path)
    with pytest.raises(ValueError, match="not a QualityModel"):
        QualityModel.load(spark, path)
