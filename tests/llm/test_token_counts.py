"""Test chunked token counting against each tokenizer library's count for the full text."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from holdfast.llm import token_counts
from holdfast.llm.token_counts import count_tokens
from holdfast.llm.vocabularies import read_vocabulary
from tests.llm.support import documents, text
from tests.support import collect_by_key

FRAGMENTS = [
    *" " * 8,
    *"\n\t\r\0\x0b\x1c\x85\xa0 　▁́.1é東😀",
    "Word",
    "'s",
    "<|endoftext|>",
    "<s>",
]


def make_reference_token_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_proto=read_vocabulary(name))
        return lambda content: len(processor.encode(content))
    tokenizer = Tokenizer.from_buffer(
        read_vocabulary(name.replace(".tiktoken", ".json"))
    )
    tokenizer.encode_special_tokens = name.endswith(".tiktoken")
    return lambda content: len(tokenizer.encode(content, add_special_tokens=False))


@pytest.mark.parametrize(
    "name",
    [
        "byte_bpe_50k.json",
        "word_bpe_49k.json",
        "piece_bpe_32k.model",
        "byte_bpe_50k.tiktoken",
    ],
)
def test_chunking_preserves_token_counts(spark, monkeypatch, name):
    monkeypatch.setattr(token_counts, "SHARING_BYTES", 5_000)
    monkeypatch.setattr(token_counts, "CALL_BYTES", 200)
    rng = random.Random(6)
    reference_counter = make_reference_token_counter(name)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(3_000)]
    texts += [text(1, 50_000), "x" * 20_000]
    actual = collect_by_key(
        count_tokens(documents(spark, dict(enumerate(texts))), name),
        "doc_id",
        "n_bytes",
        "n_tokens",
    )
    assert actual == {
        doc_id: (len(content.encode()), reference_counter(content))
        for doc_id, content in enumerate(texts)
    }


def test_edge_case_rows_and_token_limit_boundary(spark):
    rows = [(None, None), (1, " a" * 1_024), (1, " a" * 1_024), (2, " a" * 1_025)]
    actual = [tuple(row) for row in count_tokens(documents(spark, rows)).collect()]
    assert actual == [
        (None, 0, 0, False),
        (1, 2_048, 1_024, False),
        (1, 2_048, 1_024, False),
        (2, 2_050, 1_025, True),
    ]
    assert count_tokens(documents(spark, {})).count() == 0


def test_rejects_tokenizer_that_merges_across_spaces(spark, tmp_path):
    Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).save(
        str(tmp_path / "whole.json")
    )
    with pytest.raises(ValueError, match="span spaces"):
        count_tokens(documents(spark, {}), str(tmp_path / "whole.json"))
