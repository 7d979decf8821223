"""Check secret patterns against Python's re and randomness tests against their formulas. All credentials are fake."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from holdfast.llm.randomness import (
    ALPHABETS,
    randomness_scores,
    benjamini_hochberg_cutoff,
    infer_encoding,
)
from holdfast.llm.secret_scan import RANDOM, find_secrets, redact_secrets
from tests.llm.support import documents, text
from tests.support import evaluate_expression, collect_by_key

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *"  =:=\"'\n😀é.",
    "token",
    "Api_Key",
    "PASSWD",
    "toKen",
    "AKIA",
    "Q7Q7Q7Q7",
    "0123456789ab",
    "abc",
    "x",
]
NAME_PARTS = "read stream buffer config manager user account value index handler table cache request parser".split()


def by_pattern(content):
    matches = [
        (match.start(group), rule_index, match.end(group), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, content)
        if len(match[group]) >= min_length
    ]
    return [
        {"start": start, "end": end, "kind": kind}
        for start, _, end, kind in sorted(matches)
    ]


def spans(spark, texts):
    spans_by_doc = collect_by_key(
        find_secrets(documents(spark, dict(enumerate(texts)))), "doc_id", "spans"
    )
    return [spans_by_doc[doc_id] for doc_id in range(len(texts))]


def random_token(seed, encoding, length):
    return "".join(random.Random(seed).choices(ALPHABETS[encoding], k=length))


def non_secret_token(seed):
    parts = random.Random(seed).sample(NAME_PARTS, 4 + seed % 4)
    return [
        "".join(map(str.title, parts)),
        "_".join(parts) + "_v2",
        "/".join(parts) + "/2024",
    ][seed % 3]


def test_pattern_spans_match_python_regex(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(120))) for _ in range(1_500)
    ]
    texts += [
        "token=abcdef é" * 700,
        f"{text(1, 100_000)} secret: 'abcdef'",
        "token=token=abcdef",
        "token=abcde",
    ]
    actual = [
        [span for span in doc_spans if span["kind"] != RANDOM]
        for doc_spans in spans(spark, texts)
    ]
    assert actual == list(map(by_pattern, texts))
    assert {span["kind"] for doc_spans in actual for span in doc_spans} == {
        "assign",
        "access",
        "hex",
    }


def test_infers_smallest_matching_alphabet(spark):
    tokens = [*ALPHABETS.values(), "a+b-c"]
    assert evaluate_expression(spark, infer_encoding(col("x")), "string", tokens) == [
        *ALPHABETS,
        None,
    ]


@pytest.mark.parametrize("encoding", ["hex", "base64"])
def test_random_tokens_get_standard_normal_scores(spark, encoding):
    tokens = [random_token(seed, encoding, 64) for seed in range(1_500)]
    rows = evaluate_expression(
        spark, randomness_scores(col("x"), lit(encoding)), "string", tokens
    )
    scores = np.array([list(row.values()) for row in rows])
    assert scores.mean(axis=0) == pytest.approx([0, 0, 0], abs=0.1)
    assert scores.std(axis=0) == pytest.approx([1, 1, 1], abs=0.1)


def test_each_randomness_test_detects_its_target_pattern(spark):
    tokens = [
        "07f8" * 16,
        "08192a3b4c5d6e7f" * 4,
        "0123456789abcdeffedcba9876543210" * 2,
    ]
    non_uniform, alternating, correlated = evaluate_expression(
        spark, randomness_scores(col("x"), lit("hex")), "string", tokens
    )
    assert (
        non_uniform["uniformity"] > 5 > abs(non_uniform["runs"])
        and correlated["serial"] > 5
    )
    assert alternating["runs"] == pytest.approx(math.sqrt(63))


def test_detects_standalone_keys_but_not_long_identifiers(spark):
    encodings = ["upper hex", "base32", "base36", "base62", "base64", "base64url"]
    keys = [
        random_token(seed, encodings[seed % 6], 28 + seed % 37) for seed in range(300)
    ]
    non_secrets = [non_secret_token(seed) for seed in range(900)]
    non_secrets += ["Donaudampfschifffahrtsgesellschaft", "4" * 30, "a1" * 9_000]
    actual = spans(spark, [f"é {token}." for token in keys + non_secrets])

    exact_matches = [
        doc_spans == [{"start": 2, "end": 2 + len(key), "kind": RANDOM}]
        for key, doc_spans in zip(keys, actual)
    ]
    assert np.mean(exact_matches) >= 0.93
    assert sum(map(len, actual[len(keys) :])) <= 0.05 * sum(exact_matches)


def test_benjamini_hochberg_cutoff_tightens_with_more_non_secret_tokens():
    assert benjamini_hochberg_cutoff([(-2.0, 10), (-4.0, 10)], 0.05) == -2.0
    assert benjamini_hochberg_cutoff([(-2.0, 10), (-4.0, 10), (1.0, 500)], 0.05) == -4.0
    assert benjamini_hochberg_cutoff([(1.0, 500)], 0.05) == -math.inf


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark):
    nested_secrets = (
        f"é token = 'x{'ab12' * 7}x{'cd34' * 7}.y' and {random_token(1, 'base62', 40)}"
    )
    docs_df = documents(
        spark, [(1, nested_secrets), (1, "a" * 24), (None, None), (2, ""), (3, "fine")]
    )
    redacted_df = redact_secrets(docs_df)
    expected = ["é token = '[SECRET]' and [SECRET]", "[SECRET]", None, "", "fine"]
    assert (
        redacted_df.dtypes == docs_df.dtypes
        and [row.text for row in redacted_df.collect()] == expected
    )


def test_long_checksum_list_is_fully_redacted(spark):
    checksums = "".join(f"😀 {i:032x}\n" for i in range(30_000))
    assert (
        redact_secrets(documents(spark, {1: checksums})).first().text
        == "😀 [SECRET]\n" * 30_000
    )


def test_handles_empty_input_and_plan_has_no_python_udf_or_shuffle(spark, capsys):
    assert spans(spark, []) == [] and spans(spark, [None, ""]) == [[], []]
    find_secrets(
        spark.range(3).selectExpr("id as doc_id", "string(id) as text")
    ).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
