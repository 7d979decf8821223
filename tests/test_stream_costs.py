"""Rows read per micro-batch must scale with the batch size, not with the data stored by earlier batches.

Each stream processes twenty equal-sized batches for a single day, then a late duplicate of the first row. Read cost
is measured as the total row count of the Parquet files that a batch opens.
"""

import json
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, hour, lit, minute, second

from holdfast.operators.alarms import DRIFT_RULE, LATENCY_RULE
from holdfast.session import run_concurrently
from holdfast.streaming import metrics, scoring, traffic
from holdfast.streaming.folding import START_COLUMN, PeriodAggregateTable
from tests.support import make_table_df

BATCHES, ROWS = 20, 300
MIDNIGHT = datetime(2025, 3, 1)
TIMES = [MIDNIGHT + timedelta(seconds=index) for index in range(BATCHES * ROWS + 1)]


def prediction(number, time):
    return {
        "prediction_id": number,
        "log_date": time.date(),
        "scored_at": time,
        "customer_id": "C",
    }


def request(number, time):
    return {
        "request_id": number,
        "received_at": time,
        "payload": json.dumps({"features": [1] * 19}),
    }


def point(number, time):
    series = {
        "metric_namespace": "Test",
        "metric_name": (DRIFT_RULE, LATENCY_RULE)[number % 2].metric_name,
    }
    return series | {
        "dimension": "",
        "measured_at": time,
        "ingested_at": time,
        "metric_value": 3_000.0,
    }


@pytest.fixture(scope="module")
def streamed(spark, bundle, tmp_path_factory):
    """Return each stream's result and the number of stored rows it read per batch."""
    output_root = tmp_path_factory.mktemp("streams")
    original_read_parquet = DataFrameReader.parquet
    log_df, requests_df, points_df = (
        make_table_df(
            spark, table, [make_row(*indexed_time) for indexed_time in enumerate(TIMES)]
        )
        for table, make_row in {
            "prediction_log": prediction,
            "serving_requests": request,
            "metric_points": point,
        }.items()
    )
    log_df = log_df.withColumn("churn_probability", lit(0.9))
    subscribers_df = make_table_df(
        spark, "subscribers", [{"row_id": 1, "customer_id": "C", "churn": "Yes"}]
    )
    jobs = {
        "log": partial(traffic.ingest_log, log_df),
        "accuracy": partial(traffic.track_live_accuracy, log_df, subscribers_df),
        "requests": partial(scoring.score_requests, requests_df, bundle),
        "alarms": partial(metrics.track_alarms, points_df),
    }
    rows_read = {name: [] for name in jobs}

    def read_parquet_and_count_rows(reader, *paths):
        for path in map(Path, paths):
            row_count = sum(
                pq.read_metadata(file).num_rows for file in path.rglob("*.parquet")
            )
            rows_read[path.relative_to(output_root).parts[0]][-1] += row_count
        return original_read_parquet(reader, *paths)

    def fake_run_stream(stream_df, handle_batch, output_path, _):
        (event_time,) = (
            col(name)
            for name in ("scored_at", "received_at", "measured_at")
            if name in stream_df.columns
        )
        row_index = (
            hour(event_time) * 3_600 + minute(event_time) * 60 + second(event_time)
        )
        for batch_id in range(BATCHES + 1):
            rows_read[Path(output_path).name].append(0)
            in_batch = floor(row_index / ROWS) == batch_id
            handle_batch(
                stream_df.filter(
                    in_batch | (row_index == 0) if batch_id == BATCHES else in_batch
                ),
                batch_id,
            )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", read_parquet_and_count_rows)
        for module in (traffic, scoring, metrics):
            patch.setattr(module, "run_stream", fake_run_stream)
        results = run_concurrently(
            spark,
            *[partial(job, str(output_root / name)) for name, job in jobs.items()],
        )
    return dict(zip(jobs, results)), rows_read


def test_rows_read_per_batch_stay_below_batch_size(streamed):
    _, rows_read = streamed
    assert all(
        max(row_counts[:BATCHES]) < ROWS for row_counts in rows_read.values()
    ), rows_read


def test_late_arriving_duplicate_is_dropped(streamed):
    results, _ = streamed
    correct_count = results["accuracy"].agg(F.sum("correct_rows")).first()[0]
    assert (
        results["log"].first().stored_rows
        == results["requests"].count()
        == correct_count
        == len(TIMES)
    )


def test_alarms_are_raised_from_aggregates_only(streamed):
    transitions = (
        streamed[0]["alarms"]
        .filter("new_state = 'ALARM'")
        .orderBy("metric_name")
        .collect()
    )
    assert [row.period_start for row in transitions] == [
        MIDNIGHT,
        MIDNIGHT + timedelta(minutes=10),
    ]


def test_period_filter_is_pushed_down_to_scan(spark, tmp_path, capsys):
    table = PeriodAggregateTable(
        spark, str(tmp_path), "hour", [], {"rows": F.sum("rows")}
    )
    for batch_id in range(2):
        table.fold(
            spark.sql("select timestamp_ntz '1970-01-01 01:00:00' as hour, 1L as rows"),
            batch_id,
        )
    recent_df = table.read(col(START_COLUMN) >= 3_600)
    recent_df.explain("formatted")
    assert (
        f"GreaterThanOrEqual({START_COLUMN},3600)" in capsys.readouterr().out
        and recent_df.first().rows == 2
    )
