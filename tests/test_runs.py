"""Tests for the run store and model registry. Run IDs, reports and logs are synthetic."""

import json

import pytest

from holdfast.jobs import registration
from holdfast.jobs.evaluation import evaluate_runs
from holdfast.operators import tracking
from holdfast.operators.registry import DECISIONS_SCHEMA, PENDING_APPROVAL
from holdfast.schema import to_ddl
from holdfast.sources.stores import Registry, RunStore
from holdfast.sources.text_files import read_text_files
from holdfast.sources.versioned import VersionedTable
from tests.support import (
    collect_by_key,
    make_table_df,
    collect_records,
    make_df,
    write_text,
)


def make_run(run_id, timestamp_ms, experiment="main", **overrides):
    defaults = {
        "start_ms": timestamp_ms,
        "end_ms": timestamp_ms,
        "run_status": "FINISHED",
        "lifecycle_stage": "active",
    }
    return {"run_id": run_id, "experiment_name": experiment, **defaults, **overrides}


def run_files(spark, rows):
    return make_df(spark, "run_id string, file_path string, file_text string", rows)


def make_report_json(accuracy):
    return json.dumps({"metrics": {"accuracy": {"value": accuracy}}, "dataset_size": 4})


def test_promotion_requires_valid_accuracy_meeting_threshold(spark):
    reports = {
        "at": make_report_json(0.9),
        "below": make_report_json(0.8999),
        "text": make_report_json("0.95"),
        "cut": make_report_json(0.95)[:-1],
    }
    result_df = tracking.apply_promotion_gate(
        run_files(spark, [(k, tracking.REPORT_FILE, v) for k, v in reports.items()]),
        0.9,
    )
    assert collect_by_key(result_df, "run_id", "gate_result", "dataset_size") == {
        "at": ("promoted", 4),
        "below": ("rejected", 4),
        "text": ("unreadable", 4),
        "cut": ("unreadable", None),
    }


def test_stdout_metrics_distinguish_exact_names_from_suffix_matches(spark):
    log_text = "accuracy: 0.8\r\n\nbalanced_accuracy: 0.7\naccuracy: none, accuracy: 0.7.1\nAccuracy: 0.5"
    metrics_df = tracking.extract_stdout_metrics(
        run_files(spark, [("r", tracking.LOG_FILE, log_text)])
    )
    expected = {1: (0.8, True), 3: (0.7, False), 4: (None, False)}
    assert (
        collect_by_key(metrics_df, "line_no", "metric_value", "at_line_start")
        == expected
    )


def test_metric_history_load_is_idempotent_and_quarantines_invalid_lines(
    spark, tmp_path
):
    files_df = run_files(
        spark,
        [
            (
                "r",
                "metrics/accuracy",
                "9 0.5 0\n9 0.50 0 extra\r\n\n1 0.7 1\n2 nan 2\n3 0.",
            )
        ],
    )
    for _ in range(2):
        history_df = registration.load_metric_history(files_df, str(tmp_path))

    assert collect_by_key(history_df, "metric_value", "times_written") == {
        0.5: 2,
        0.7: 1,
    }
    assert RunStore(spark, str(tmp_path)).metric_history.read().count() == 2
    bad_lines_df = VersionedTable(spark, f"{tmp_path}/bad_metric_lines").read()
    assert collect_by_key(bad_lines_df, "line_no", "line") == {5: "2 nan 2", 6: "3 0."}
    assert tracking.summarise_runs(files_df).first().accuracy == 0.7


def test_reevaluating_runs_does_not_duplicate_metrics(spark, tmp_path):
    rows = [
        {
            "run_id": "r",
            "candidate_no": 0,
            "row_no": n,
            "churn": n,
            "churn_probability": 0.9,
        }
        for n in (0, 1)
    ]
    scores_df = make_table_df(spark, "holdout_scores", rows)
    runs_df = make_table_df(spark, "training_runs", [])
    for _ in range(2):
        result_df = evaluate_runs(
            scores_df, runs_df, f"{tmp_path}/reports", str(tmp_path)
        )

    assert collect_by_key(
        result_df, "run_id", "experiment_name", "accuracy", "gate_passed"
    ) == {"r": (None, 0.5, False)}
    assert RunStore(spark, str(tmp_path)).metric_history.read().count() == 7
    report = json.loads((tmp_path / "reports" / "r" / "evaluation.json").read_text())
    assert report["metrics"]["confusion_matrix"] == {"tn": 0, "fp": 1, "fn": 0, "tp": 1}
    assert (report["metrics"]["recall"], report["dataset_size"]) == ({"value": 1.0}, 2)


def test_latest_run_is_registered_once_with_next_version_number(spark, tmp_path):
    rows = [
        make_run("old", 1),
        make_run("b", 5),
        make_run("a", 5),
        make_run("gone", 9, lifecycle_stage="deleted"),
        make_run("c", 1, "side"),
    ]
    initial_df = make_table_df(
        spark,
        "model_versions",
        [{"model_name": "main", "version_no": 7, "created_ms": 0}],
    )
    runs_df = make_table_df(spark, "training_runs", rows)

    for is_new in (True, False):
        versions_df = registration.register_latest(
            runs_df, Registry(spark, str(tmp_path), initial_df)
        )
        expected = {
            ("main", 7): (None, False),
            ("main", 8): ("a", is_new),
            ("side", 1): ("c", is_new),
        }
        assert (
            collect_by_key(
                versions_df, ["model_name", "version_no"], "run_id", "is_new"
            )
            == expected
        )


@pytest.mark.usefixtures("either_size")
def test_promoted_runs_are_versioned_in_end_time_order(spark, tmp_path):
    runs_df = make_table_df(
        spark, "training_runs", [make_run(f"r{n}", -n) for n in range(200)]
    )
    files_df = run_files(
        spark,
        [
            (f"r{n}", tracking.REPORT_FILE, make_report_json(0.8 if n else 0.79))
            for n in range(200)
        ],
    )
    existing_version = {
        "model_name": "main",
        "version_no": 3,
        "run_id": "r199",
        "created_ms": 0,
    }
    registry = Registry(
        spark, str(tmp_path), make_table_df(spark, "model_versions", [existing_version])
    )

    new_versions_df = registration.register_promoted(runs_df, files_df, registry)

    assert collect_by_key(new_versions_df, "run_id", "version_no") == {
        f"r{n}": 202 - n for n in range(1, 199)
    }
    assert registration.register_promoted(runs_df, files_df, registry).count() == 0


def test_publishing_copies_artifacts_and_updates_latest_pointer(spark, tmp_path):
    rows = [
        make_run("a", 1_999),
        make_run("b", 61_000),
        make_run("failed", 99_000, run_status="FAILED"),
    ]
    runs_df = make_table_df(spark, "training_runs", rows)
    reports = [
        (run_id, tracking.REPORT_FILE, make_report_json(0.9))
        for run_id in ("a", "b", "failed")
    ]
    files_df = run_files(
        spark,
        [
            *reports,
            ("b", "artifacts/deep/model.hex", "c0ffee"),
            ("b", "params/depth", "3"),
        ],
    )

    registration.publish_artifacts(runs_df, files_df, str(tmp_path))

    assert sorted(path.name for path in tmp_path.glob("main/models/*")) == [
        "19700101_000001_a",
        "19700101_000101_b",
    ]
    (pointer,) = collect_records(
        registration.latest_pointers(spark, str(tmp_path)).read()
    )
    assert (tmp_path / pointer["path"] / "deep" / "model.hex").read_text() == "c0ffee"


def test_published_paths_and_pointers_resolve_with_special_characters(spark, tmp_path):
    names = ["top 10% risk", "%41", "..", "a/../..", "plain"]
    runs_df = make_table_df(
        spark,
        "training_runs",
        [make_run(f"r{n}", 0, name) for n, name in enumerate(names)],
    )
    files_df = run_files(
        spark,
        [
            (f"r{n}", tracking.REPORT_FILE, make_report_json(0.9))
            for n in range(len(names))
        ],
    )
    root = tmp_path / "100% released"

    published = registration.publish_artifacts(runs_df, files_df, str(root)).collect()

    assert [(root / row.target_path).read_text() for row in published] == [
        make_report_json(0.9)
    ] * len(names)
    pointers = collect_by_key(
        registration.latest_pointers(spark, str(root)).read(), "experiment_name", "path"
    )
    assert all((root / path).is_dir() for path in pointers.values()) and pointers[
        names[0]
    ].startswith(names[0])
    assert list(tmp_path.iterdir()) == [root]


def test_approval_decisions_are_final_and_manual_decisions_take_precedence(
    spark, tmp_path
):
    pending = {
        "model_name": "main",
        "created_ms": 0,
        "approval_status": PENDING_APPROVAL,
    }
    rows = [
        pending | {"version_no": n, "run_id": run_id}
        for n, run_id in enumerate(["good", "bad", "lost", "good", "good"])
    ]
    initial_df = make_table_df(
        spark,
        "model_versions",
        [*rows, pending | {"version_no": 5, "approval_status": None}],
    )
    runs_df = make_table_df(
        spark, "training_runs", [make_run("good", 1), make_run("bad", 2)]
    )
    files_df = run_files(
        spark,
        [
            ("good", tracking.REPORT_FILE, make_report_json(0.8)),
            ("bad", tracking.REPORT_FILE, make_report_json(0.7)),
        ],
    )

    def apply_decisions(*manual_decisions):
        decisions_df = make_df(
            spark,
            to_ddl(DECISIONS_SCHEMA),
            [("main", *decision) for decision in manual_decisions],
        )
        registry = Registry(spark, f"{tmp_path}/registry", initial_df)
        result_df = registration.decide_pending(
            runs_df, files_df, registry, str(tmp_path), decisions_df
        )
        invalid_df = VersionedTable(spark, f"{tmp_path}/refused_decisions").read()
        stored, returned = (
            collect_by_key(df, "version_no", "approval_status")
            for df in (registry.versions(), result_df)
        )
        assert stored == returned
        latest_approved = max(
            version_no for version_no, status in stored.items() if status == "Approved"
        )
        assert [row.version_no for row in result_df.filter("to_deploy").collect()] == [
            latest_approved
        ]
        return collect_by_key(
            result_df.filter("decided"), "version_no", "approval_status"
        ), collect_by_key(invalid_df, "version_no", "reason")

    applied, invalid = apply_decisions(
        (2, "maybe"),
        (3, "reject"),
        (4, "approve"),
        (4, "reject"),
        (5, "approve"),
        (9, "reject"),
    )
    assert applied == {0: "Approved", 1: "Rejected", 3: "Rejected"}
    assert invalid == {
        2: "unknown_decision",
        4: "conflicting_decisions",
        5: "not_pending",
        9: "unknown_version",
    }
    assert apply_decisions((3, "approve")) == ({4: "Approved"}, {3: "not_pending"})
    assert apply_decisions() == ({}, {})


def test_file_store_import_avoids_duplicates_and_quarantines_invalid_directories(
    spark, tmp_path
):
    run_id, root = "ab" * 16, tmp_path / "old runs"
    run_metadata = "end_time: null\r\nlifecycle_stage: active\nrun_name: 'it''s new'\nstart_time: 12\n  status: 4\n"
    contents = {
        "7/meta.yaml": "name: old\nexperiment_id: '7'\nname: churn trial\n",
        f"7/{run_id}/metrics/test/accuracy": "12 0.8 0\n",
        f"7/{'cd' * 16}/params/depth": "3",
        "7/models/m-1/meta.yaml": f"source_run_id: {run_id}",
        "models/best/meta.yaml": "name: best\n",
        "models/best/version-3/meta.yaml": "creation_timestamp: 20\nmodel_id: m-1\nrun_id: ''\ncurrent_stage: None",
        "models/best/version-4/meta.yaml": "creation_timestamp: soon",
    }
    for path, text in contents.items():
        write_text(root / path, text)

    for status_code, status in [(1, "RUNNING"), (3, "FINISHED")]:
        write_text(
            root / "7" / run_id / "meta.yaml", f"{run_metadata}status: {status_code}"
        )
        store_files_df = read_text_files(spark, str(root))
        registry = Registry(spark, f"{tmp_path}/registry")
        (imported_run,) = registration.import_runs(
            store_files_df, str(tmp_path)
        ).collect()
        (imported_version,) = registration.import_versions(
            store_files_df, registry, str(tmp_path)
        ).collect()
        assert tuple(imported_run) == (
            run_id,
            "churn trial",
            "it's new",
            12,
            None,
            status,
            "active",
            1,
            9,
        )
        assert tuple(imported_version) == (
            "best",
            3,
            20,
            "None",
            "m-1",
            run_id,
            "churn trial",
        )

    assert list(map(tuple, registry.versions().collect())) == [
        ("best", 3, run_id, 20, None)
    ]
    files_df = RunStore(spark, str(tmp_path)).files.read()
    assert collect_by_key(files_df, "file_path", "file_text") == {
        "metrics/test/accuracy": "12 0.8 0\n"
    }
    assert (
        VersionedTable(spark, f"{tmp_path}/refused_runs")
        .read()
        .first()
        .reason.startswith("no start_ms")
    )
    assert tuple(
        VersionedTable(spark, f"{tmp_path}/refused_versions").read().first()
    ) == ("best", 4, "no created_ms")
