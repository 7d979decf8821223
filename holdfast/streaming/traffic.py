"""Streaming jobs that ingest the prediction log and track risk, drift and accuracy."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if

from holdfast.functions.numbers import is_finite
from holdfast.functions.periods import epoch_seconds
from holdfast.operators import mean_shift, traffic
from holdfast.operators.alarms import ACCURACY_RULE
from holdfast.schema import FEATURES, get_feature_columns
from holdfast.session import materialize, materialize_and_aggregate
from holdfast.sources.stores import MonitoringStore
from holdfast.sources.versioned import VersionedTable
from holdfast.streaming.folding import START_COLUMN, PeriodAggregateTable
from holdfast.streaming.ledger import DeduplicationStore
from holdfast.streaming.runner import run_stream


def ingest_log(log: DataFrame, output_path: str, every: str | None = None) -> DataFrame:
    """Store deduplicated predictions partitioned by scoring date, and return a daily summary."""
    dated_df = _with_scored_day(log)
    log_store = DeduplicationStore(
        log.sparkSession, f"{output_path}/log", ["prediction_id"], "scored_day"
    )
    run_stream(
        dated_df,
        lambda batch_df, batch_id: log_store.append_new(batch_df.distinct(), batch_id),
        output_path,
        every,
    )
    all_features_finite = reduce(
        operator.and_, [is_finite(col(name)) for name in FEATURES]
    )
    return (
        log_store.read(dict(dated_df.dtypes))
        .groupBy("scored_day")
        .agg(
            count("*").alias("stored_rows"),
            count_if(col("log_date") > col("scored_day")).alias("late_rows"),
            count_if(~all_features_finite.eqNullSafe(True)).alias("incomplete_rows"),
            F.min("scored_at").alias("first_scored_at"),
            F.max("scored_at").alias("last_scored_at"),
        )
    )


def track_customer_risk(
    log: DataFrame, output_path: str, every: str | None = None
) -> DataFrame:
    """Maintain one row per customer with their current risk. Each batch upserts only the affected customers."""
    risk_table = VersionedTable(
        log.sparkSession, f"{output_path}/customer_risk", ["customer_id"]
    )
    run_stream(
        traffic.get_current_risk(log),
        lambda updates_df, _: risk_table.upsert(updates_df),
        output_path,
        every,
        "update",
    )
    return risk_table.read()


def track_daily_drift(
    log: DataFrame, baseline: DataFrame, output_path: str, every: str | None = None
) -> DataFrame:
    """Maintain the daily share of drifted features. Streaming state holds one row of running sums per day."""
    features = get_feature_columns(baseline.columns)
    moments_df = materialize(mean_shift.compute_baseline_moments(baseline, features))
    drift_table = VersionedTable(
        log.sparkSession, f"{output_path}/daily_drift", ["log_date"]
    )

    def process_batch(means_df: DataFrame, _: int) -> None:
        daily_drift_df = mean_shift.summarise_shifts(
            mean_shift.compare_means(moments_df, means_df), total_columns=len(features)
        )
        drift_table.upsert(
            daily_drift_df.select(
                "log_date",
                "row_count",
                "drifted_columns",
                "drift_share",
                "drift_detected",
            )
        )

    run_stream(
        mean_shift.compute_current_means(log, features=features),
        process_batch,
        output_path,
        every,
        "update",
    )
    return drift_table.read()


def track_live_accuracy(
    log: DataFrame, export: DataFrame, output_path: str, every: str | None = None
) -> DataFrame:
    """Maintain the hourly accuracy of each served model, and publish it as metric points.

    Labelled predictions are deduplicated within daily partitions. Only new ones are counted, and the counts
    are merged into the hourly aggregates idempotently, so duplicates and replayed batches are not double-counted.
    """
    spark = log.sparkSession
    label_lookup = traffic.build_label_lookup(export)
    monitoring_store = MonitoringStore(spark, output_path)
    labelled_store = DeduplicationStore(
        spark, f"{output_path}/labelled", ["prediction_id"], "scored_day"
    )
    merge_aggs = {name: F.sum(name) for name in ("labelled_rows", "correct_rows")}
    derived_columns = {"accuracy": col("correct_rows") / col("labelled_rows")}
    accuracy_table = PeriodAggregateTable(
        spark,
        f"{output_path}/hourly_accuracy",
        "hour_start",
        ["served_model"],
        merge_aggs,
        derived_columns,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        labelled_df = _with_scored_day(
            traffic.label_predictions(batch_df, label_lookup.narrowed_to(batch_df))
        )
        counts_df = traffic.compute_hourly_accuracy(
            labelled_store.append_new(labelled_df, batch_id), ["served_model"]
        ).drop(*derived_columns)
        counts_df, hour_starts = materialize_and_aggregate(
            counts_df, collect_set(epoch_seconds(col("hour_start")))
        )
        update_filter = col(START_COLUMN).isin(list(hour_starts))
        accuracy_table.fold(counts_df, batch_id, update_filter)
        monitoring_store.publish(
            accuracy_table.read(update_filter),
            ACCURACY_RULE.metric_name,
            "hour_start",
            "accuracy",
            col("served_model"),
        )

    run_stream(log, process_batch, output_path, every)
    return accuracy_table.read()


def _with_scored_day(log: DataFrame) -> DataFrame:
    return log.withColumn("scored_day", col("scored_at").cast("date"))
