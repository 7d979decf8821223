"""Test seed-and-extend substring deduplication against a brute-force count of all sliding windows."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest

from holdfast.llm import packs
from holdfast.llm.substring_dedup import remove_repeats
from tests.llm.support import documents, random_words, text
from tests.support import collect_by_key


def brute_force_substring_dedup(texts, window_size=35):
    words_by_doc = {
        key: re.findall(r"[^\x20\x09-\x0d]+", content or "")
        for key, content in texts.items()
    }
    windows = {
        key: [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        for key, words in words_by_doc.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    expected = {}
    for key, words in words_by_doc.items():
        removed = {
            i + offset
            for i, window in enumerate(windows[key])
            if counts[window] > 1
            for offset in range(window_size)
        }
        removed_spans = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(words)), removed.__contains__
            )
            if is_removed
        ]
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        expected[key] = (
            len(words),
            len(removed),
            [{"start": span[0], "end": span[-1] + 1} for span in removed_spans],
            remaining_text,
        )
    return expected


def run_substring_dedup(docs_df, *options):
    return collect_by_key(
        remove_repeats(docs_df, *options),
        "doc_id",
        "n_words",
        "n_removed",
        "repeats",
        "text",
    )


def test_removal_of_rare_and_frequent_passages_matches_brute_force(spark):
    rng, texts = random.Random(2), {}
    for doc_id in range(240):
        source = random_words(0 if doc_id < 120 else doc_id // 4, 90)
        start = rng.randrange(50)
        excerpt = source[start : start + rng.randrange(30, 45)]
        texts[doc_id] = " ".join(
            [
                *random_words(1_000 + doc_id, doc_id % 7),
                *excerpt,
                *random_words(2_000 + doc_id, doc_id % 5),
            ]
        )
    assert run_substring_dedup(documents(spark, texts)) == brute_force_substring_dedup(
        texts
    )


@pytest.mark.parametrize(("size", "anchor"), [(12, 9), (14, 2)])
def test_two_word_vocabulary_matches_brute_force_across_many_buckets(
    spark, monkeypatch, size, anchor
):
    monkeypatch.setattr(packs, "BUCKET_BYTES", 2_000)
    rng = random.Random(size)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randrange(60)))
        for doc_id in range(100)
    }
    assert run_substring_dedup(
        documents(spark, texts).repartition(9), size, anchor
    ) == brute_force_substring_dedup(texts, size)


def test_edge_case_texts_and_min_length_boundary(spark):
    long_text = text(9, 100_000)
    texts = [
        None,
        "",
        " \t",
        text(1, 34),
        text(1, 34),
        text(2, 35),
        text(2, 35).replace(" ", "\r\n "),
        "ha " * 35,
    ]
    texts += [
        "ho " * 36,
        text(3, 35),
        text(3, 35).upper(),
        f"{text(4, 40)} between {text(4, 40)}",
        long_text,
        long_text[-900:],
    ]
    actual = run_substring_dedup(documents(spark, dict(enumerate(texts))))
    assert actual == brute_force_substring_dedup(dict(enumerate(texts)))
    assert [actual[doc_id][1] for doc_id in range(3, 12)] == [
        0,
        0,
        35,
        35,
        0,
        36,
        0,
        0,
        80,
    ]


def test_ignores_duplicate_rows_and_handles_empty_table(spark):
    rows = [(1, text(1, 50)), (1, text(1, 50)), (None, text(1, 50))]
    assert run_substring_dedup(documents(spark, rows)) == {1: (50, 0, [], text(1, 50))}
    assert run_substring_dedup(documents(spark, {})) == {}
