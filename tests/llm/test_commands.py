"""End-to-end tests for the corpus CLI commands. The texts, toxic term and password are synthetic."""

from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.llm.commands import COMMANDS, main
from tests.llm.support import random_words, text

CLEAN_TEXTS = {doc_id: text(doc_id, 80) for doc_id in range(60)}


@pytest.fixture
def stored(tmp_path):
    """Provide a helper that writes a mapping as a two-column Parquet file and returns its path."""

    def write_parquet(mapping, key_column="doc_id", value_column="text"):
        pq.write_table(
            pa.table({key_column: list(mapping), value_column: list(mapping.values())}),
            path := tmp_path / uuid4().hex,
        )
        return path

    return write_parquet


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a helper that runs a command in the test Spark session and returns its output path."""
    monkeypatch.setattr("holdfast.cli.main.build_session", lambda master: spark)

    def run_command(name, output_option="output", **options):
        options[output_option] = tmp_path / uuid4().hex
        assert (
            main(
                [
                    name,
                    *[
                        f"--{option.replace('_', '-')}={value}"
                        for option, value in options.items()
                    ],
                ]
            )
            == 0
        )
        return options[output_option]

    return run_command


def column(path, column_name="text"):
    return {row["doc_id"]: row[column_name] for row in pq.read_table(path).to_pylist()}


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_commands_chain_from_html_extraction_to_tokenization(run, stored, tmp_path):
    texts = {
        1: CLEAN_TEXTS[1],
        2: f"{CLEAN_TEXTS[1]} again",
        3: f"{CLEAN_TEXTS[3]} {text(99, 20)}",
        4: f"{CLEAN_TEXTS[4]} password=hunter22",
    }
    pages = [
        {
            "page_id": page_id,
            "url": f"//{page_id}.test",
            "html": f"<nav>up</nav><p>{body}",
        }
        for page_id, body in texts.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(pages), pages_path := tmp_path / "pages.parquet"
    )

    docs_path = run("drop-near-duplicates", docs=run("extract-text", pages=pages_path))
    docs_path = run(
        "redact-secrets",
        docs=run(
            "drop-leaks", docs=docs_path, benchmark=stored({1: text(99, 20)}, "item_id")
        ),
    )

    assert column(docs_path) == {
        1: CLEAN_TEXTS[1],
        4: f"{CLEAN_TEXTS[4]} password=[SECRET]",
    }
    assert column(run("count-tokens", docs=docs_path, limit=79), "over_limit") == {
        1: True,
        4: True,
    }
    assert column(run("encode-pieces", docs=docs_path, samples=1), "round_trip") == {
        1: True,
        4: True,
    }


@pytest.mark.parametrize("min_words", [2, 8, 20])
def test_removes_repeated_passages_for_any_min_words(run, stored, min_words):
    docs_path = stored({1: f"one {text(0, 20)}", 2: f"{text(0, 20)} two"})
    assert column(run("cut-repeats", docs=docs_path, min_words=min_words)) == {
        1: "one",
        2: "two",
    }


def test_containment_detects_excerpt_of_longer_document(run, stored):
    docs_path = stored({1: CLEAN_TEXTS[1], 2: text(99, 80)})
    reference_path = stored({1: " ".join(CLEAN_TEXTS.values())})
    assert column(
        run("measure-containment", docs=docs_path, within=reference_path), "containment"
    ) == {1: 1.0, 2: 0.0}


def test_saved_quality_model_filters_unseen_corpus(run, stored):
    texts = CLEAN_TEXTS | {
        doc_id: "!! ".join(random_words(doc_id, 80)).upper() for doc_id in range(60, 80)
    }
    labels_path = stored(
        {doc_id: int(doc_id in CLEAN_TEXTS) for doc_id in texts}, value_column="quality"
    )
    model_path = run("fit-quality", "model", docs=stored(texts), labels=labels_path)
    unseen_path = stored({1: text(98, 80), 2: "!! ".join(random_words(99, 80)).upper()})
    assert column(run("drop-junk", docs=unseen_path, model=model_path)) == {
        1: text(98, 80)
    }


@pytest.mark.parametrize(
    ("name", "toxic", "clean"),
    [("toxic", 1, 0), ("spans", [{"start": 0, "end": 5}], [])],
)
def test_saved_toxicity_model_scores_unseen_corpus(run, stored, name, toxic, clean):
    texts = CLEAN_TEXTS | {
        doc_id: f"blorp {text(doc_id, 80)}" for doc_id in range(60, 75)
    }
    labels_path = stored(
        {doc_id: clean if doc_id in CLEAN_TEXTS else toxic for doc_id in texts},
        value_column=name,
    )
    model_path = run("fit-toxicity", "model", docs=stored(texts), labels=labels_path)
    unseen_path = stored({1: text(98, 80), 2: f"{text(99, 80)} blorp"})
    assert column(
        run("score-toxicity", docs=unseen_path, model=model_path), "predicted"
    ) == {1: 0, 2: 1}
