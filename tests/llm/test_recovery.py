"""Test that corpus queries return the same results when shuffle output is lost and recomputed."""

import pytest

from holdfast.llm import queries

SHUFFLE_QUERIES = [
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.page_texts,
    queries.quality_scores,
]


@pytest.mark.parametrize("query", SHUFFLE_QUERIES, ids=lambda query: query.__name__)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, tables, losing_shuffles, query
):
    expected = sorted(query(spark, tables).collect())
    with losing_shuffles():
        assert sorted(query(spark, tables).collect()) == expected
