"""Tests comparing scaled sketch estimates with exact shingle-set results."""

import re

import pytest
from pyspark.sql.functions import col, lit, size

from holdfast.llm import fingerprints
from holdfast.llm.fingerprints import (
    containment,
    union_sketches,
    rescale,
    jaccard_similarity,
    sketch,
)
from tests.llm.support import documents, random_words, text, with_conflicting_columns
from tests.support import collect_by_key, make_df


def evaluate(spark, left_text, right_text, *columns):
    return tuple(
        make_df(spark, "one string, other string", [(left_text, right_text)])
        .select(*columns)
        .first()
    )


def test_estimates_are_exact_without_scaling(spark):
    left_sketch = sketch(col("one"), 1)
    right_sketch = sketch(col("other"), 1)
    words = random_words(1, 100)
    estimates = evaluate(
        spark,
        " ".join(words[:44]),
        "\n".join(words[30:]).upper(),
        containment(left_sketch, right_sketch),
        jaccard_similarity(left_sketch, right_sketch),
    )
    assert estimates == (10 / 40, 10 / 96)


def test_excerpt_has_high_containment_and_low_jaccard_similarity(spark):
    book_words = random_words(1, 150_000)
    page_text = " ".join(book_words[-1_200:] + random_words(2, 400))
    page_sketch = sketch(col("one"))
    book_sketch = sketch(col("other"))
    containment_score, similarity, sketch_size = evaluate(
        spark,
        page_text,
        " ".join(book_words),
        containment(page_sketch, book_sketch),
        jaccard_similarity(page_sketch, book_sketch),
        size(book_sketch),
    )
    assert containment_score == pytest.approx(0.75, abs=0.08) and similarity < 0.01
    assert sketch_size == pytest.approx(len(book_words) / fingerprints.SCALE, rel=0.03)


def test_merged_and_rescaled_sketches_match_full_text_sketches(spark):
    words = random_words(1, 900)
    full_text = lit(" ".join(words))
    merged_sketch = union_sketches(sketch(col("one")), sketch(col("other")))
    invariants = (
        merged_sketch == sketch(full_text),
        rescale(merged_sketch, 50) == sketch(full_text, 50),
        size(sketch(full_text, 50)) > 0,
    )
    assert evaluate(
        spark, " ".join(words[:504]), " ".join(words[500:]), *invariants
    ) == (True, True, True)


@pytest.mark.usefixtures("either_size")
def test_computes_containment_against_merged_corpus_sketch(spark):
    corpus_sketches_df = fingerprints.sketch_documents(
        documents(spark, {1: text(1, 54), 2: text(2, 54), 3: text(2, 54)}), scale=1
    )
    new_docs_df = documents(
        spark, {1: f"{text(1, 52)} {text(2, 52)}", 2: text(3, 50), 3: None}
    )
    result_df = fingerprints.containment_in(
        fingerprints.sketch_documents(new_docs_df, scale=1),
        fingerprints.merge_sketches(corpus_sketches_df),
    )
    assert collect_by_key(result_df, "doc_id", "containment") == {
        1: 0.96,
        2: 0.0,
        3: None,
    }


def test_similarity_handles_edge_cases_without_python_udfs_or_shuffles(spark, capsys):
    pairs = [
        (None, ""),
        ("a", "a"),
        ("a", "a"),
        ("a", "b"),
        ("", text(1, 500)),
        (text(1, 500), text(1, 500).upper()),
    ]
    pairs_df = with_conflicting_columns(
        make_df(spark, "text string, other string", pairs)
    ).coalesce(1)
    result_df = fingerprints.compare_texts(pairs_df, ["other"])
    assert [row.near_other for row in result_df.collect()] == [1, 1, 1, 0, 0, 1]
    assert fingerprints.compare_texts(pairs_df.limit(0), ["other"]).count() == 0
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
