"""Test sampled segmentations against exhaustive enumeration, and the encode/decode round trip."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from holdfast.llm.arrays import mix64
from holdfast.llm.gumbel_search import PathSearch
from holdfast.llm.piece_lattice import Lattice, Vocabulary
from holdfast.llm.sentence_pieces import MODEL, decode, encode_samples
from holdfast.llm.vocabularies import read_vocabulary
from tests.llm.support import documents, text
from tests.support import evaluate_expression, collect_records

ALPHA = 0.2
EDGE_CASE_TEXTS = [
    " lead  and trail ",
    "two\nlines\r\n\ttab",
    "é😀𝔘東京\0<s>",
    "1234567890",
    "a" * 3_000,
    text(1, 30_000),
]


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_proto=read_vocabulary(MODEL))


@pytest.fixture(scope="module")
def vocabulary(processor):
    return Vocabulary(processor)


def exact_segmentation_probabilities(processor, vocabulary, normalised_text):
    def enumerate_segmentations(suffix):
        if not suffix:
            yield ()
        for size in range(1, len(suffix) + 1):
            if (piece_id := processor.piece_to_id(suffix[:size])) != processor.unk_id():
                yield from (
                    (piece_id, *remaining_ids)
                    for remaining_ids in enumerate_segmentations(suffix[size:])
                )

    paths = enumerate_segmentations(normalised_text.replace(" ", "▁"))
    weights = {
        ids: math.exp(ALPHA * vocabulary.log_probabilities[list(ids)].sum())
        for ids in paths
    }
    total_weight = sum(weights.values())
    return {ids: weight / total_weight for ids, weight in weights.items()}


def sample(vocabulary, normalised_text, n_samples, times):
    lattice = Lattice(vocabulary, pa.array([normalised_text] * times), ALPHA)
    seeds = mix64(np.arange(times))
    draws = [lattice.draw(mix64(seeds + i)) for i in range(n_samples)]
    best_paths = (
        PathSearch(lattice, row, seed).best(draws)
        for row, seed in enumerate(seeds.tolist())
    )
    return [
        [(tuple(lattice.piece[edges].tolist()), *scores) for edges, *scores in paths]
        for paths in best_paths
    ]


def test_oversized_sample_returns_each_segmentation_once(processor, vocabulary):
    expected = exact_segmentation_probabilities(processor, vocabulary, " to  her")
    (actual,) = sample(vocabulary, " to  her", len(expected) + 5, times=1)
    assert len(actual) == len(expected) and {
        log_inclusion for _, _, log_inclusion in actual
    } == {0.0}
    assert {ids: math.exp(log_prob) for ids, log_prob, _ in actual} == pytest.approx(
        expected
    )


def test_distribution_matches_sampling_without_replacement(processor, vocabulary):
    probs = exact_segmentation_probabilities(processor, vocabulary, " an the")
    n_trials = 20_000
    trials = sample(vocabulary, " an the", 3, n_trials)
    second_draw_probs = {
        b: sum(p * probs[b] / (1 - p) for a, p in probs.items() if a != b)
        for b in probs
    }
    for draw_index, expected in enumerate([probs, second_draw_probs]):
        counts = Counter(trial[draw_index][0] for trial in trials)
        assert {ids: counts[ids] / n_trials for ids in probs} == pytest.approx(
            expected, abs=0.01
        )

    estimates = [
        sum(
            len(ids) * math.exp(log_prob - log_inclusion)
            for ids, log_prob, log_inclusion in trial
        )
        for trial in trials
    ]
    assert np.mean(estimates) == pytest.approx(
        sum(len(ids) * p for ids, p in probs.items()), rel=0.03
    )


def test_samples_are_distinct_and_decode_to_original_text(spark, processor):
    encoded_df = encode_samples(documents(spark, dict(enumerate(EDGE_CASE_TEXTS))))
    samples_by_doc = defaultdict(set)
    for row in collect_records(encoded_df.withColumn("decoded", decode(col("ids")))):
        assert (
            row["decoded"]
            == processor.decode(row["ids"])
            == EDGE_CASE_TEXTS[row["doc_id"]]
            and row["round_trip"]
        )
        assert (
            row["n_tokens"] == len(row["ids"])
            and max(row["log_probability"], row["log_inclusion"]) <= 0
        )
        samples_by_doc[row["doc_id"]].add(tuple(row["ids"]))
    assert [len(samples_by_doc[doc_id]) for doc_id in range(len(EDGE_CASE_TEXTS))] == [
        3,
        3,
        2,
        1,
        3,
        3,
    ]


def test_samples_depend_on_key_and_seed_but_not_on_other_rows(spark):
    def collect_token_ids(rows, **options):
        encoded_df = encode_samples(documents(spark, rows), **options).filter(
            "doc_id >= 7"
        )
        return [row.ids for row in encoded_df.orderBy("sample_no").collect()]

    content = text(2, 200)
    assert collect_token_ids({7: content}) == collect_token_ids(
        {1: text(3, 50), 2: content, 3: "", 7: content}
    )
    assert (
        collect_token_ids({8: content})
        != collect_token_ids({7: content})
        != collect_token_ids({7: content}, seed=1)
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    encoded_df = encode_samples(
        documents(spark, [(1, None), (1, None), (None, ""), (2, "a▁b")]), samples=1
    )
    actual = [
        (row.doc_id, row.n_tokens > 0, row.round_trip) for row in encoded_df.collect()
    ]
    assert actual == [
        (1, False, True),
        (1, False, True),
        (None, False, True),
        (2, True, False),
    ]
    assert encode_samples(documents(spark, {})).count() == 0


def test_decode_handles_null_special_and_invalid_ids(spark, processor):
    word_id = processor.piece_to_id("▁cat")
    id_lists = [
        None,
        [],
        [processor.bos_id(), word_id, word_id],
        [word_id, -4, None],
        [processor.piece_to_id("<0xFF>")],
    ]
    assert evaluate_expression(spark, decode(col("x")), "array<int>", id_lists) == [
        None,
        "",
        "cat cat",
        "cat ⁇  ⁇ ",
        "�",
    ]
