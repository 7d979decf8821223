"""Tests that query results are unchanged when lost shuffle output is recomputed."""

import pytest

from holdfast.plans import evaluation, preparation
from tests.support import assert_same_rows, collect_records


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [evaluation.exact_roc_auc, preparation.stratified_holdout],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, tables, losing_shuffles, query
):
    expected = collect_records(query(spark, tables))
    with losing_shuffles():
        assert_same_rows(collect_records(query(spark, tables)), expected)
