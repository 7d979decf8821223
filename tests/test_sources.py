"""Tests for input readers, output writers and table storage."""

from datetime import date
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, isnull
from holdfast.session import get_shared_dir
from holdfast.sources import files, versioned
from holdfast.sources.folders import DatePartitionedTable
from holdfast.sources.tables import read_with_row_ids
from holdfast.sources.text_files import (
    FILES_PER_TASK,
    repartition_by_file_count,
    write_text_files,
)
from holdfast.sources.versioned import VersionedTable, ManifestLog
from tests.support import collect_by_key, make_df, write_text

SCHEMA = {"row_id": "bigint", "agent_note": "string"}


def notes(spark, notes_by_id):
    return make_df(spark, "row_id bigint, agent_note string", notes_by_id.items())


def read_stored_notes(spark, path):
    return collect_by_key(
        VersionedTable(spark, str(path)).read(), "row_id", "agent_note"
    )


def test_reader_normalises_headers_and_generates_missing_row_ids(spark, tmp_path):
    write_text(
        tmp_path / "notes.csv", "\ufeffAgentNote,Extra\r\nfirst,1\r\nsecond,2\r\n"
    )
    assert collect_by_key(
        read_with_row_ids(spark, str(tmp_path), SCHEMA), "agent_note", "row_id"
    ) == {"first": 0, "second": 1}


@pytest.mark.parametrize("kind", ["csv", "parquet"])
def test_row_ids_are_independent_of_input_splits(spark, tmp_path, small_splits, kind):
    for name, row_ids in {"a": range(1_000), "b": range(1_000, 4_000)}.items():
        texts = [f"note {row_id}" for row_id in row_ids]
        if kind == "csv":
            write_text(tmp_path / f"{name}.csv", "\n".join(["agent_note", *texts]))
        else:
            pq.write_table(
                pa.table({"agent_note": texts}),
                tmp_path / f"{name}.parquet",
                row_group_size=300,
            )

    def read_notes_by_id():
        return collect_by_key(
            read_with_row_ids(spark, str(tmp_path), SCHEMA, single_line=True),
            "row_id",
            "agent_note",
        )

    baseline = read_notes_by_id()
    with small_splits():
        assert (
            read_notes_by_id()
            == baseline
            == {row_id: f"note {row_id}" for row_id in range(4_000)}
        )


def test_upsert_updates_and_deletes_persist_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_LIVE_FOLDERS", 3)
    table = VersionedTable(spark, str(tmp_path), ["row_id"])
    table.upsert(notes(spark, {1: "old", 2: "old", 3: "old"}), batch_id=4)
    table.upsert(notes(spark, {2: None}), replacing=col("row_id") >= 2)
    assert read_stored_notes(spark, tmp_path) == {1: "old", 2: None}

    table.insert_new(notes(spark, {1: "ignored", 3: "back"}))
    table.upsert(notes(spark, {4: "new"}))
    assert read_stored_notes(spark, tmp_path) == {
        1: "old",
        2: None,
        3: "back",
        4: "new",
    }
    assert table.has_batch(4) and not table.has_batch(5)


def test_small_upserts_preserve_deletes_without_rewriting_large_base_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_LIVE_FOLDERS", 3)
    base_notes = {row_id: str(row_id) for row_id in range(5_000)}
    table = VersionedTable(spark, str(tmp_path), ["row_id"]).upsert(
        notes(spark, base_notes)
    )
    base_files = set(table.read().inputFiles())

    for row_id in range(3):
        table.upsert(
            notes(spark, {row_id: "new"}), replacing=col("row_id") == 10 + row_id
        )

    assert base_files < set(table.read().inputFiles())
    remaining = {
        row_id: note
        for row_id, note in base_notes.items()
        if row_id not in (10, 11, 12)
    }
    assert read_stored_notes(spark, tmp_path) == remaining | dict.fromkeys(
        range(3), "new"
    )


def test_opening_table_does_not_list_all_manifests(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MANIFESTS_PER_FOLDER", 4)
    for commit_no in range(18):
        ManifestLog(spark, str(tmp_path)).commit([], number=commit_no)
    original_children = files.children
    children_spy = Mock(wraps=files.children)
    monkeypatch.setattr(files, "children", children_spy)
    assert ManifestLog(spark, str(tmp_path)).manifest["number"] == 17
    assert (
        sum(len(original_children(*call.args)) for call in children_spy.call_args_list)
        < 10
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path)).replace(notes(spark, {1: "kept"}))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(4).filter(isnull(assert_true(col("id") < 3, "stopped")))
        )
    assert read_stored_notes(spark, tmp_path) == {1: "kept"}


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path):
    stale_writer = VersionedTable(spark, str(tmp_path))
    concurrent_writer = VersionedTable(spark, str(tmp_path))
    concurrent_writer.replace(notes(spark, {1: "quick"}))
    with pytest.raises(FileExistsError):
        stale_writer.replace(notes(spark, {1: "slow"}))
    assert read_stored_notes(spark, tmp_path) == {1: "quick"}


def test_read_by_date_prunes_other_partitions(spark, tmp_path):
    schema = {"row_id": "bigint", "log_date": "date"}
    days = [date(2025, 3, 1), date(2025, 3, 2)]
    table = DatePartitionedTable(spark, str(tmp_path))
    table.replace_days(make_df(spark, "row_id bigint, log_date date", enumerate(days)))

    (input_file,) = table.read(schema, days[1:]).inputFiles()
    assert "log_date=2025-03-02" in input_file
    assert table.read(schema, [date(2025, 3, 3)]).count() == 0


def test_write_text_files_is_idempotent_and_prevents_path_traversal(spark, tmp_path):
    contents = {"a/model.gz": "é\r\n", "../escaped.txt": "no", "empty": ""}
    files_df = make_df(spark, "target_path string, file_text string", contents.items())
    root = tmp_path / "a root"

    assert [write_text_files(files_df, str(root)) for _ in range(2)] == [3, 0]
    assert (root / "a" / "model.gz").read_bytes() == "é\r\n".encode()
    assert list(tmp_path.iterdir()) == [root]


def test_partition_count_scales_with_file_count(spark):
    files_df = spark.range(100 * FILES_PER_TASK, numPartitions=1).selectExpr(
        "string(id) as target_path"
    )
    assert repartition_by_file_count(files_df).rdd.getNumPartitions() >= 100


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
