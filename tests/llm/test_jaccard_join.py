"""Test the Jaccard similarity join and its building blocks against brute-force references."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jaccard_join, packs
from holdfast.llm.components import connected_components
from holdfast.llm.divide_skip import InvertedIndex
from holdfast.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from tests.llm.support import documents, random_words, text
from tests.support import collect_by_key, make_df

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while roots_to_merge := [
        (roots[a], roots[b]) for a, b in edges if roots[a] != roots[b]
    ]:
        new_roots = {max(pair): min(pair) for pair in roots_to_merge}
        roots = {node: new_roots.get(root, root) for node, root in roots.items()}
    return roots


def brute_force_jaccard_groups(texts, threshold=Fraction(3, 4), shingle_size=5):
    shingles = {}
    for doc_id, content in texts.items():
        words = re.findall(r"[^\x20\x09-\x0d]+", (content or "").translate(ASCII_LOWER))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    pairs = combinations(shingles, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b])
        >= threshold * len(shingles[a] | shingles[b])
        > 0
    ]
    roots = reference_connected_components(shingles, edges)
    return {
        key: (len(shingles[key]), roots[key], sum(key in edge for edge in edges))
        for key in shingles
    }


def run_jaccard_groups(spark, texts, *options):
    return collect_by_key(
        jaccard_groups(documents(spark, texts), *options),
        "doc_id",
        "n_shingles",
        "component_id",
        "n_links",
    )


def make_near_duplicate_corpus():
    """Build a corpus with clusters around the threshold, a transitive chain, templated texts and a shared passage."""
    rng, texts = random.Random(4), []
    for cluster in range(4):
        for _ in range(30):
            words = random_words(cluster, 60 + 25 * cluster)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(
                    ["edit", "other", f"own{len(texts)}"]
                )
            texts.append(" ".join(words[rng.choice([0, 0, 6]) :]))
    texts += [
        " ".join(random_words(10, 400)[8 * step : 8 * step + 80]) for step in range(35)
    ]
    texts += [f"{text(11, 15)} id{i} {text(12, 15)}" for i in range(10)] + [
        f"{text(11, 15)} {text(12, 15)}"
    ]
    texts += [f"{text(13, 40)} {text(100 + i, i % 12)}" for i in range(60)]
    texts += [text(14, 30)] * 40 + [text(200 + i, 30) for i in range(20)]
    return dict(zip(rng.sample(range(-1_000, 1_000), len(texts)), texts))


def test_groups_and_link_counts_match_brute_force(spark):
    assert run_jaccard_groups(
        spark, make_near_duplicate_corpus()
    ) == brute_force_jaccard_groups(make_near_duplicate_corpus())


@pytest.mark.usefixtures("as_if_large")
def test_tiling_and_shingle_bucketing_preserve_all_links(spark, monkeypatch):
    monkeypatch.setattr(packs, "BUCKET_BYTES", 20_000)
    overrides = {
        "TILE_CLASSES": 7,
        "CROWD": 3,
        "SAMPLED_SHARE": 0.3,
        "FREQUENT_IN_SAMPLE": 6,
        "FREQUENT_SHINGLES": 150,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(jaccard_join, name, value)
    texts = dict(
        list(make_near_duplicate_corpus().items())[:120]
        + list(make_near_duplicate_corpus().items())[152:]
    )
    assert run_jaccard_groups(spark, texts, 0.8, 3) == brute_force_jaccard_groups(
        texts, Fraction(4, 5), 3
    )


def test_large_near_duplicate_cluster_is_linked_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(1)
    texts = {}
    tiles_spy = Mock(wraps=jaccard_join._tiles)
    for doc_id in range(3_000):
        words = random_words(1, 300)
        for position in rng.sample(range(300), 2):
            words[position] = f"own{doc_id}"
        texts[doc_id] = " ".join(words)
    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)

    assert set(run_jaccard_groups(spark, texts).values()) == {(296, 0, 2_999)}
    assert tiles_spy(*tiles_spy.call_args.args).count() == 0


def test_edge_case_texts_and_threshold_boundary(spark):
    prefix = random_words(1, 10)
    long_doc = random_words(2, 200_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "É b",
        "é b",
        "a b",
        "a b",
        "ha " * 9,
        "ha " * 5,
    ]
    texts += [
        " ".join(words)
        for words in (
            [*prefix, "x"],
            [*prefix, "y"],
            [*prefix, "z", "z"],
            long_doc,
            long_doc[9:],
        )
    ]
    actual = run_jaccard_groups(spark, dict(enumerate(texts)))
    assert actual == brute_force_jaccard_groups(dict(enumerate(texts)))
    assert [actual[doc_id][1] for doc_id in (1, 5, 7, 13, 14, 16)] == [
        1,
        4,
        7,
        12,
        14,
        15,
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (3, text(1, 40)),
        (2, text(1, 41)),
        (2, text(1, 41)),
        (None, "no id"),
        (5, "a"),
        (5, "b"),
        (6, None),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.dtypes == documents(spark, rows).dtypes
    assert collect_by_key(deduplicated_df, "doc_id", "text") == {
        2: text(1, 41),
        5: "b",
        6: None,
    }


def test_empty_table_has_no_groups(spark):
    assert run_jaccard_groups(spark, {}) == {}


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2),
    st.integers(1, 20),
    st.integers(0, 5),
)
def test_divide_skip_matches_brute_force_overlaps(records, min_overlap, start):
    query = np.array(sorted(records.pop()))
    weights = np.arange(12) % 3 + 1
    index = InvertedIndex([np.array(sorted(record)) for record in records])
    actual = index.search(
        query, weights[query], min_overlap, range(start, len(records) - 1)
    )
    overlaps = {
        i: weights[list(records[i] & set(query))].sum()
        for i in range(start, len(records) - 1)
    }
    assert dict(zip(*actual)) == {
        i: overlap for i, overlap in overlaps.items() if overlap >= min_overlap
    }


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(500, leaf) for leaf in range(200, 300)],
        (700, 700),
    ]
    actual = collect_by_key(
        connected_components(make_df(spark, "a long, b long", edges)), "node", "root"
    )
    assert actual == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 500], 200
    )
