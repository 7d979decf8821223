"""Tests for spaced-seed matching against a brute-force comparison at every offset. The benchmark is synthetic."""

import random
from itertools import combinations, product

import pytest

from holdfast.llm import decontamination
from holdfast.llm.decontamination import (
    MatchTolerance,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.support import documents, random_words, text, with_conflicting_columns
from tests.support import make_df

# Minimum number of matching words, keyed by benchmark item length.
MIN_MATCHES_BY_LENGTH = dict(
    enumerate([1, 2, 3, 4, 4, 5, 6, 7, 8, 8, 9, 10, 11, 11], start=1)
)


def benchmark(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", rows))


def has_overlap(doc_words, item_words):
    min_matches = MIN_MATCHES_BY_LENGTH[min(len(item_words), 14)]
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= offset + i < len(doc_words) and doc_words[offset + i] == word
            for i, word in enumerate(item_words)
        ]
        if any(sum(matches[i : i + 14]) >= min_matches for i in range(len(item_words))):
            return True
    return False


def test_seed_masks_tolerate_any_three_substitutions():
    window = MatchTolerance().window
    masks = MatchTolerance().masks
    placements = [
        (mask, offset) for mask in masks for offset in range(window - len(mask) + 1)
    ]
    match_positions = [
        {offset + i for i, bit in enumerate(mask) if bit == "1"}
        for mask, offset in placements
    ]
    assert all(
        any(positions.isdisjoint(substituted) for positions in match_positions)
        for substituted in combinations(range(window), 3)
    )


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 400])
def test_overlaps_match_brute_force_reference(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    items = [random_words(size, size) for size in (6, 10, 12, 14, 25, 60)]
    texts = []
    for doc_id in range(300):
        excerpt = rng.choice(items)[rng.choice([0, 0, 3]) :][: rng.randrange(8, 40)]
        mutated = [
            word if rng.random() > doc_id % 4 / 8 else "other" for word in excerpt
        ]
        texts.append(
            [
                *random_words(100 + doc_id, doc_id % 3),
                *mutated,
                *random_words(500 + doc_id, doc_id % 5),
            ]
        )
    docs_df = documents(spark, dict(enumerate(map(" ".join, texts))))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))

    overlaps = find_overlaps(docs_df, benchmark_df).collect()
    clean_df = drop_contaminated(docs_df, benchmark_df)

    expected = {
        (doc_id, item_id)
        for doc_id, item_id in product(range(len(texts)), range(len(items)))
        if has_overlap(texts[doc_id], items[item_id])
    }
    assert {(row.doc_id, row.item_id) for row in overlaps} == expected and 80 < len(
        expected
    ) < 220
    assert sorted(row.doc_id for row in clean_df.collect()) == sorted(
        set(range(300)) - {doc_id for doc_id, _ in expected}
    )
    assert clean_df.dtypes == docs_df.dtypes


def test_short_items_match_with_allowed_substitutions_at_any_position(spark):
    items = {
        size: [f"i{size}w{i}" for i in range(size)] for size in MIN_MATCHES_BY_LENGTH
    }
    texts = []
    expected = set()
    for size, item in items.items():
        max_substitutions = size - MIN_MATCHES_BY_LENGTH[size]
        for substituted in (
            positions
            for count in range(max_substitutions + 2)
            for positions in combinations(range(size), count)
        ):
            if len(substituted) <= max_substitutions:
                expected.add((len(texts), size))
            texts.append(
                " ".join(
                    [
                        "so",
                        *[
                            "other" if i in substituted else word
                            for i, word in enumerate(item)
                        ],
                        "on",
                    ]
                )
            )
    docs_df = documents(spark, dict(enumerate(texts)))
    benchmark_df = benchmark(
        spark, [(size, " ".join(item)) for size, item in items.items()]
    )

    assert {
        (row.doc_id, row.item_id)
        for row in find_overlaps(docs_df, benchmark_df).collect()
    } == expected
    clean_ids = {
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    }
    assert clean_ids == set(range(len(texts))) - {doc_id for doc_id, _ in expected}


@pytest.mark.usefixtures("as_if_large")
def test_drop_contaminated_avoids_shuffle_for_single_block_benchmark(spark, capsys):
    drop_contaminated(
        documents(spark, {1: text(1, 20)}), benchmark(spark, [(1, text(1, 20))])
    ).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_locates_overlap_regardless_of_case_and_punctuation(spark):
    words = random_words(1, 30)
    leaked_text = (
        ", ".join([*words[:10], "changed", *words[11:20]]).upper()
        + " — “"
        + "\n".join(words[20:])
    )
    content = f"😀 {text(2, 100_000)}: «{leaked_text}» {text(3, 9)}"
    (overlap,) = find_overlaps(
        documents(spark, {1: content}), benchmark(spark, [(7, text(1, 30))] * 2)
    ).collect()
    assert (content[overlap.start : overlap.end], overlap.item_id, overlap.n_words) == (
        leaked_text,
        7,
        30,
    )


def test_edge_case_rows_are_evaluated_independently(spark):
    benchmark_df = benchmark(
        spark,
        [
            (1, text(1, 20)),
            (None, "ha " * 100_000),
            (3, None),
            (4, ""),
            (5, "too short"),
        ],
    )
    split_item_rows = [(5, text(1, 10)), (6, " ".join(random_words(1, 20)[10:]))]
    clean_rows = [
        *split_item_rows,
        (1, "too long"),
        (7, "too"),
        (8, "short"),
        (2, None),
        (3, ""),
        (None, text(9, 20)),
    ]
    contaminated_rows = [
        (1, text(1, 20)),
        (None, text(1, 20)),
        (4, "ha " * 5_000),
        (4, "ha " * 5_000),
        (9, "too short"),
    ]
    docs_df = documents(spark, clean_rows + contaminated_rows)

    flagged_rows = (
        flag_contaminated(docs_df, benchmark_df)
        .filter("contaminated")
        .orderBy("doc_id")
        .collect()
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)

    expected = [
        (None, True, 1, 20),
        (1, True, 1, 20),
        *[(4, True, 1, 5_000)] * 2,
        (9, True, 1, 2),
    ]
    assert list(map(tuple, flagged_rows)) == expected
    assert clean_df.dtypes == docs_df.dtypes and {
        (row.doc_id, row.text) for row in clean_df.collect()
    } == set(clean_rows)


def test_handles_empty_benchmark_or_corpus(spark):
    assert (
        drop_contaminated(
            documents(spark, {1: text(1, 20)}), benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        flag_contaminated(
            documents(spark, {}), benchmark(spark, [(1, text(1, 20))])
        ).count()
        == 0
    )
