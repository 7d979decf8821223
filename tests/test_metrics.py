"""Tests for classification metrics against reference implementations."""

import numpy as np
import pytest

from holdfast.operators import metrics
from tests.support import NAN, collect_by_key, make_table_df, make_df

SCHEMA = "name string, churn int, churn_probability double"


def make_score_sets(size):
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, size)
    scores = (rng.random(size) + 0.4 * labels) / 1.4
    return {
        "fine": (labels, scores),
        "cubed": (labels, scores**3),
        "crowded": (labels, 0.5 + scores * 1e-6),
        "coarse": (labels, scores.round(1)),
        "tied": (labels, np.full(size, 0.5)),
        "stayers": (np.zeros(3, int), scores[:3]),
        "churners": (np.ones(3, int), scores[:3]),
    }


def make_scores_df(spark, score_sets):
    rows = [
        (name, int(label), float(score))
        for name, score_set in score_sets.items()
        for label, score in zip(*score_set)
    ]
    return make_df(spark, SCHEMA, rows)


def reference_ranking_metrics(labels, scores):
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    concordance = np.sign(positives[:, None] - negatives) / 2 + 0.5
    precisions = [labels[scores >= score].mean() for score in positives]
    return concordance.mean() if concordance.size else None, (
        np.mean(precisions) if precisions else None
    )


@pytest.mark.usefixtures("either_size")
def test_ranking_metrics_match_reference(spark):
    score_sets = make_score_sets(300)
    actual = collect_by_key(
        metrics.evaluate(make_scores_df(spark, score_sets), ["name"]),
        "name",
        "roc_auc",
        "pr_auc",
    )
    assert actual == {
        name: pytest.approx(reference_ranking_metrics(*score_set))
        for name, score_set in score_sets.items()
    }
    assert actual["fine"] == pytest.approx(actual["cubed"]) and actual["tied"][0] == 0.5


def test_estimates_are_within_tolerance_even_if_all_scores_share_a_bin(spark):
    score_sets = make_score_sets(3_000)
    actual = collect_by_key(
        metrics.estimate_ranking_metrics(make_scores_df(spark, score_sets), ["name"]),
        "name",
        "roc_auc",
        "pr_auc",
    )
    assert actual == {
        name: pytest.approx(reference_ranking_metrics(*score_set), abs=0.002)
        for name, score_set in score_sets.items()
    }


def test_evaluation_report_matches_known_confusion_matrix(spark):
    confusion_counts = {(0, 0.5): 4_800, (0, 0.9): 374, (1, 0.5): 963, (1, 0.9): 906}
    scores_df = make_df(
        spark,
        SCHEMA,
        [
            ("all", *cell)
            for cell, count in confusion_counts.items()
            for _ in range(count)
        ],
    )
    report = (
        metrics.build_evaluation_report(scores_df).drop("roc_auc", "pr_auc").first()
    )
    assert tuple(report) == (
        7_043,
        4_800,
        374,
        963,
        906,
        0.8102,
        0.7062,
        0.5754,
        0.7078,
        0.4848,
    )


def test_undefined_ratios_are_zero_and_absent_classes_are_excluded(spark):
    metrics_df = metrics.compute_confusion_metrics(
        make_df(spark, SCHEMA, [("calm", 0, 0.1), ("calm", 0, 0.5)])
    )
    row = metrics_df.first()
    assert (
        row.balanced_accuracy,
        row.precision_score,
        row.recall_score,
        row.f1_score,
    ) == (1.0, 0.0, 0.0, 0.0)
    f1_scores = collect_by_key(
        metrics.build_classification_report(metrics_df), "report_line", "f1_score"
    )
    assert f1_scores == dict.fromkeys(
        ["0", "accuracy", "macro avg", "weighted avg"], 1.0
    )


def test_ignores_duplicate_and_invalid_rows_and_selects_first_candidate_on_tie(spark):
    rows = [
        (1, 1, 1, 0.2),
        (2, 1, 1, 0.9),
        (2, 1, 1, 0.9),
        (3, 1, 0, 0.1),
        (2, 2, 0, NAN),
        (2, 3, 2, 0.1),
    ]
    rows += [(4, 1, 1, 1.5), (4, 2, None, 0.5)]
    columns = ("candidate_no", "row_no", "churn", "churn_probability")
    scores_df = make_table_df(
        spark,
        "holdout_scores",
        [{"run_id": "r", **dict(zip(columns, row))} for row in rows],
    )
    assert tuple(
        metrics.select_best_candidates(
            metrics.filter_valid_scores(scores_df), ["run_id"]
        ).first()
    ) == ("r", 3, 2, 1.0, 1)
