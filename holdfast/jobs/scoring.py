"""Batch scoring of uploaded files, manually entered vectors and the production log."""

import logging
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count

from holdfast.operators import scoring
from holdfast.operators.bundles import Bundle
from holdfast.operators.cleaning import Preparation
from holdfast.operators.scoring import RESULT_COLUMNS, Scorer, summarise_cohorts
from holdfast.schema import FEATURES, PROBABILITY
from holdfast.session import (
    run_concurrently,
    limit_file_listing_parallelism,
    materialize,
)
from holdfast.sources import files
from holdfast.sources.csv_files import write_lines
from holdfast.sources.folders import DatePartitionedTable
from holdfast.sources.models import (
    load_preparation,
    load_scorer,
    load_categorical_features,
)
from holdfast.sources.tables import stage_as_parquet
from holdfast.sources.uploads import UploadedFiles
from holdfast.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

DAYS_PER_COMMIT = 7


def score_raw_files(
    spark: SparkSession,
    uploads_path: str,
    model_path: str,
    output_path: str,
    *,
    frozen: bool = False,
    single_line: bool = False,
) -> DataFrame:
    """Score raw customer CSV files, writing one scored CSV directory and one summary row per upload.

    If ``frozen`` is set, use the preprocessing saved with the model instead of fitting it per upload.
    Uploads whose files have mismatched headers are recorded in ``set_aside`` and do not block the others.
    """
    limit_file_listing_parallelism(spark)
    model = load_scorer(spark, model_path)
    preparation = load_preparation(spark, model_path) if frozen else None
    uploads = UploadedFiles.read(
        spark,
        uploads_path,
        ["customer_id", *model.feature_names],
        single_line=single_line,
    )
    scored = scoring.score_uploads(
        uploads.rows, model, preparation, load_categorical_features(spark, model_path)
    )
    scored = stage_as_parquet(scored.drop(*model.feature_names), folder_per="header_no")
    run_concurrently(
        spark,
        lambda: uploads.write_extended(scored, RESULT_COLUMNS, f"{output_path}/scored"),
        lambda: _store_summary(scored, "upload_id", output_path),
        lambda: VersionedTable(spark, f"{output_path}/set_aside").replace(
            uploads.set_aside
        ),
    )
    return scored.drop("header_no", "cells")


def score_rows(
    uploads: DataFrame, model: Scorer, preparation: Preparation, output_path: str
) -> DataFrame:
    """Score raw rows using an already fitted ``preparation`` and overwrite the output table."""
    scored = scoring.score_uploads(uploads, model, preparation)
    return VersionedTable(uploads.sparkSession, output_path).replace(scored).read()


def score_numeric_files(lines: DataFrame, model: Scorer, output_path: str) -> DataFrame:
    """Score files of encoded features. Each accepted line is written back with its results appended."""
    spark = lines.sparkSession
    results, rejected_files = scoring.score_numeric_files(
        lines.filter("input_mode = 'csv'"), model
    )
    results = materialize(results)
    scored = results.filter("outcome = 'scored'")
    output_lines = scored.select(
        "submission_id",
        "line_no",
        concat_ws(",", "line_text", *RESULT_COLUMNS).alias("line"),
    )
    rejected_lines = results.filter("outcome = 'rejected'").select(
        "submission_id", "line_no", "line_text", "line_ok"
    )
    run_concurrently(
        spark,
        lambda: write_lines(
            output_lines,
            f"{output_path}/scored",
            folder_per="submission_id",
            order="line_no",
        ),
        lambda: VersionedTable(
            spark, f"{output_path}/rejected_files", ["submission_id"]
        ).upsert(rejected_files),
        lambda: VersionedTable(
            spark, f"{output_path}/rejected_lines", ["submission_id", "line_no"]
        ).upsert(rejected_lines),
        lambda: _store_summary(scored, "submission_id", output_path),
    )
    return results.select(
        "submission_id", "line_no", "line_ok", "outcome", *RESULT_COLUMNS
    )


def score_typed_entries(lines: DataFrame, model: Scorer, output_path: str) -> DataFrame:
    """Upsert scores for manually entered vectors, and quarantine vectors that are invalid or the wrong length."""
    spark = lines.sparkSession
    key_columns = ["submission_id", "line_no"]
    results = materialize(
        scoring.score_typed_entries(lines.filter("input_mode = 'typed'"), model).drop(
            "input_mode"
        )
    )
    scored = results.filter("outcome = 'scored'")
    rejected = results.filter("outcome != 'scored'")
    run_concurrently(
        spark,
        lambda: VersionedTable(spark, f"{output_path}/scored", key_columns).upsert(
            scored.select(*key_columns, *RESULT_COLUMNS)
        ),
        lambda: VersionedTable(spark, f"{output_path}/set_aside", key_columns).upsert(
            rejected.drop(*RESULT_COLUMNS)
        ),
    )
    return results.drop("line_text")


def rescore_log(traffic: DataFrame, bundle: Bundle, output_path: str) -> DataFrame:
    """Rescore logged traffic into a date-partitioned table.

    Partitions are committed in batches, each partition with a marker file recording the bundle ID and the
    input row count and checksum. A rerun only reprocesses days that are incomplete or have changed.
    """
    spark = traffic.sparkSession
    output_table = DatePartitionedTable(spark, output_path)
    rescored = scoring.rescore_predictions(traffic, bundle)
    fingerprint = concat_ws(
        "_",
        count("*"),
        F.sum(F.hash("prediction_id", *FEATURES, PROBABILITY).cast("bigint")),
    )
    fingerprints = dict(traffic.groupBy("log_date").agg(fingerprint).collect())

    def get_marker_path(day: date) -> str:
        return f"{output_table.folder(day)}/_bundle_{bundle.bundle_id}_rows_{fingerprints[day]}"

    def commit_batch(days: tuple[date, ...]) -> None:
        output_table.replace_days(
            scoring.rescore_predictions(
                traffic.filter(col("log_date").isin(*days)), bundle
            )
        )
        for day in days:
            files.touch(spark, get_marker_path(day))

    pending_days = [
        day
        for day in sorted(fingerprints)
        if not files.exists(spark, get_marker_path(day))
    ]
    log.info("rescoring %d of %d days", len(pending_days), len(fingerprints))
    run_concurrently(
        spark,
        *[
            partial(commit_batch, days)
            for days in batched(pending_days, DAYS_PER_COMMIT)
        ],
    )
    return output_table.read(dict(rescored.dtypes), sorted(fingerprints))


def _store_summary(scored: DataFrame, key_column: str, output_path: str) -> None:
    VersionedTable(scored.sparkSession, f"{output_path}/summary", [key_column]).upsert(
        summarise_cohorts(scored, key_column)
    )
