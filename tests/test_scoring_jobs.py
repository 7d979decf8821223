"""Tests for scoring uploaded files and rescoring the prediction log. All uploads are synthetic."""

import csv
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import lit

from holdfast.jobs import scoring as jobs
from holdfast.operators import scoring
from holdfast.sources.tables import read_table
from holdfast.sources.uploads import UploadedFiles
from holdfast.sources.versioned import VersionedTable
from tests.support import (
    NAN,
    collect_by_key,
    make_table_df,
    collect_records,
    make_tenure_bundle,
    write_parquet,
    write_text,
)

RESULT_COLUMNS = ["predicted_churn", "churn_probability", "risk_tier"]
CHURNS = ["1", "0.8808", "HIGH"]
STAYS = ["0", "0.1192", "LOW"]


def read_output_csv(output_dir):
    (path,) = output_dir.glob("*.csv")
    with path.open(newline="") as csv_file:
        return list(csv.reader(csv_file))


def test_scoring_stages_use_fewer_tasks_than_uploads(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    num_uploads = 40 + 4 * sc.defaultParallelism
    for upload_id in range(num_uploads):
        write_text(
            tmp_path / "in" / f"upload_id={upload_id}" / "rows.csv",
            f"tenure\n{upload_id}",
        )
    model_path = write_parquet(
        tmp_path / "bundles.parquet", "model_bundles", [make_tenure_bundle()]
    )

    sc.setLocalProperty("spark.jobGroup.id", "many uploads")
    try:
        scored_df = jobs.score_raw_files(
            spark, str(tmp_path / "in"), model_path, str(tmp_path)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("many uploads")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        < num_uploads
        == scored_df.count()
    )


def test_scored_uploads_preserve_input_columns_and_row_order(spark, tmp_path):
    tenure_rows = [[str(months)] for months in range(40, 0, -1)]
    write_text(
        tmp_path / "in" / "north + east.csv",
        'CustomerID,Tenure,Note.1\nA, 30 ,"says ""hi"",\nbye"\nB,junk,\n',
    )
    write_text(
        tmp_path / "in" / "south.csv",
        "\n".join(["tenure", *[tenure for (tenure,) in tenure_rows]]),
    )
    model_path = write_parquet(
        tmp_path / "bundles.parquet", "model_bundles", [make_tenure_bundle()]
    )

    jobs.score_raw_files(spark, str(tmp_path / "in"), model_path, str(tmp_path))

    assert read_output_csv(tmp_path / "scored" / "upload_id=north + east") == [
        ["CustomerID", "Tenure", "Note.1", *RESULT_COLUMNS],
        ["A", " 30 ", 'says "hi",\nbye', *STAYS],
        ["B", "junk", "", *CHURNS],
    ]
    expected = [
        [tenure, *(CHURNS if int(tenure) < 12 else STAYS)] for (tenure,) in tenure_rows
    ]
    assert read_output_csv(tmp_path / "scored" / "upload_id=south") == [
        ["tenure", *RESULT_COLUMNS],
        *expected,
    ]
    summary_df = VersionedTable(spark, f"{tmp_path}/summary").read()
    assert collect_by_key(summary_df, "upload_id", "predicted_churners") == {
        "north + east": 1,
        "south": 11,
    }


def test_malformed_uploads_do_not_block_other_uploads(spark, tmp_path):
    contents = {
        "upload_id=1/ragged.csv": "customer_id,gender,tenure\nA,Male,30\nB\nC,Male,40,surplus\n",
        "upload_id=2/a.csv": "tenure\n1\n",
        "upload_id=2/b.csv": "gender\nMale\n",
        "upload_id=3/empty.csv": "",
        "upload_id=4/wide.csv": f"\ufeffcustomer_id,{'x,' * 90}tenure\nD,{',' * 90}50",
        "upload_id=5/open quote.csv": 'tenure,customer_id\n60,"E',
    }
    for name, content in contents.items():
        write_text(tmp_path / "in" / name, content)
    model_path = write_parquet(
        tmp_path / "bundles.parquet", "model_bundles", [make_tenure_bundle()]
    )

    scored_df = jobs.score_raw_files(
        spark, str(tmp_path / "in"), model_path, str(tmp_path)
    )

    assert collect_by_key(scored_df, "customer_id", "predicted_churn") == {
        "A": 0,
        "B": 1,
        "C": 0,
        "D": 0,
        "E": 0,
    }
    assert read_output_csv(tmp_path / "scored" / "upload_id=1")[2] == [
        "B",
        "",
        "",
        *CHURNS,
    ]
    assert [
        row.upload_id
        for row in VersionedTable(spark, f"{tmp_path}/set_aside").read().collect()
    ] == [2]


def test_large_upload_is_split_across_tasks_and_preserves_row_order(
    spark, tmp_path, small_splits
):
    write_text(
        tmp_path / "large.csv",
        "\n".join(["note,tenure", *[f"text,{row_no}" for row_no in range(1, 5_000)]]),
    )
    with small_splits():
        uploads = UploadedFiles.read(spark, str(tmp_path), ["tenure"], single_line=True)
    assert len(uploads.rows.inputFiles()) > 1
    assert collect_by_key(uploads.rows, "row_no", "tenure") == {
        row_no: str(row_no) for row_no in range(1, 5_000)
    }


def test_invalid_typed_entries_are_quarantined_with_raw_text(spark, tmp_path, bundle):
    lines = [str([1] * 19), "1," * 19, ",,", "1, two", None]
    rows = [
        {"submission_id": 1, "line_no": n, "input_mode": "typed", "line_text": line}
        for n, line in enumerate(lines)
    ]

    result_df = jobs.score_typed_entries(
        make_table_df(spark, "vector_lines", rows), bundle, str(tmp_path)
    )

    assert collect_by_key(result_df, "line_no", "churn_probability") == {
        0: 0.8808,
        1: 0.8808,
        2: None,
        3: None,
        4: None,
    }
    quarantined = collect_by_key(
        VersionedTable(spark, f"{tmp_path}/set_aside").read(), "line_text", "outcome"
    )
    assert quarantined == {",,": "wrong_width", "1, two": "invalid", None: "invalid"}


def test_synthetic_vectors_have_expected_shape_and_distribution(spark, bundle):
    scored_rows = collect_records(scoring.score_synthetic(spark, bundle, 2_000))
    vectors = np.array([row["features"] for row in scored_rows])
    assert vectors.shape == (2_000, 19) and vectors.min() == 0.0
    assert (vectors.mean(), vectors.std()) == pytest.approx((0.5, 0.2), abs=0.01)
    assert len(np.unique(vectors)) > 0.98 * vectors.size
    assert {row["risk_tier"] for row in scored_rows} == {"HIGH"}


def test_backfill_reprocesses_only_incomplete_or_changed_partitions(
    spark, tmp_path, bundle
):
    def make_log_df(*tenures):
        defaults = {"scored_at": datetime(2025, 3, 1), "churn_probability": 0.9}
        rows = [
            {
                "prediction_id": day,
                "log_date": date(2025, 3, day),
                "tenure": tenure,
                **defaults,
            }
            for day, tenure in enumerate(tenures, start=1)
        ]
        return make_table_df(spark, "prediction_log", rows * 2)

    initial_files = set(
        jobs.rescore_log(make_log_df(1.0), bundle, str(tmp_path)).inputFiles()
    )
    resumed_df = jobs.rescore_log(make_log_df(1.0, NAN), bundle, str(tmp_path))
    assert collect_by_key(resumed_df, "prediction_id", "new_tier", "tier_changed") == {
        1: ("HIGH", False),
        2: ("LOW", True),
    }
    assert initial_files < set(resumed_df.inputFiles())

    updated_log_df = make_log_df(NAN, NAN).union(
        make_log_df(1.0, 1.0)
        .filter("prediction_id = 2")
        .withColumn("prediction_id", lit(3))
    )
    rescored_df = jobs.rescore_log(updated_log_df, bundle, str(tmp_path))
    assert collect_by_key(rescored_df, "prediction_id", "new_tier") == {
        1: "LOW",
        2: "LOW",
        3: "HIGH",
    }
    new_model_scores_df = jobs.rescore_log(
        updated_log_df, replace(bundle, bundle_id=2, base_margin=9.0), str(tmp_path)
    )
    assert set(
        collect_by_key(new_model_scores_df, "prediction_id", "new_tier").values()
    ) == {"HIGH"}


def test_backfill_completes_partially_rescored_day(spark, tables, tmp_path, bundle):
    log_df = read_table(spark, tables, "prediction_log").filter(
        "log_date = '2025-03-01'"
    )
    partial_count = jobs.rescore_log(
        log_df.filter("hour(scored_at) < 12"), bundle, str(tmp_path)
    ).count()
    assert (
        0
        < partial_count
        < jobs.rescore_log(log_df, bundle, str(tmp_path)).count()
        == log_df.distinct().count()
    )
