"""Parsing of runs and model versions from a file-based tracking store, loaded as file paths and contents.

Each experiment, run, logged model and version stores its metadata in a flat ``meta.yaml``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    isnull,
    lit,
    nullif,
    regexp_extract,
    replace,
    when,
)

from holdfast.functions.text import strip
from holdfast.operators.joins import Lookup

# Run statuses in the order of the file store's numeric codes, starting at 1.
RUN_STATES = ("RUNNING", "SCHEDULED", "FINISHED", "FAILED", "KILLED")

# Path patterns for the file store's directory layout.
_EXPERIMENT_PATTERN = r"([0-9]+)/meta\.yaml"
_RUN_FILE_PATTERN = r"([0-9]+)/([0-9a-f]{32})/(.+)"
_LOGGED_MODEL_PATTERN = r"[0-9]+/models/([^/]+)/meta\.yaml"
_VERSION_PATTERN = r"models/([^/]+)/version-([1-9][0-9]{0,17})/meta\.yaml"


def run_files(store: DataFrame) -> DataFrame:
    """Return the files of all run folders in the ``run_files`` table schema, excluding each run's ``meta.yaml``."""
    return (
        _match_run_files(store).filter("file_path != 'meta.yaml'").drop("experiment_id")
    )


def parse_run_folders(store: DataFrame) -> DataFrame:
    """Return one row per run folder in the ``training_runs`` schema, with a ``reason`` if it cannot be imported."""
    metadata_text = when(col("file_path") == "meta.yaml", col("file_text"))
    folders = (
        _match_run_files(store)
        .groupBy("experiment_id", "run_id")
        .agg(F.max(metadata_text).alias("file_text"))
    )
    experiments = _match_paths(store, _EXPERIMENT_PATTERN, "experiment_id")
    name_lookup = Lookup(
        experiments.select(
            "experiment_id", _extract_yaml_field("name").alias("experiment_name")
        ),
        ["experiment_id"],
    )
    runs = name_lookup.attach(folders).select(
        "run_id",
        "experiment_name",
        _extract_yaml_field("run_name").alias("run_name"),
        _extract_yaml_integer("start_time").alias("start_ms"),
        _extract_yaml_integer("end_time").alias("end_ms"),
        get(
            lit(list(RUN_STATES)), (_extract_yaml_integer("status") - 1).try_cast("int")
        ).alias("run_status"),
        _extract_yaml_field("lifecycle_stage").alias("lifecycle_stage"),
    )
    return runs.withColumn(
        "reason",
        _missing_fields_reason(
            "experiment_name", "start_ms", "run_status", "lifecycle_stage"
        ),
    )


def versions(store: DataFrame) -> DataFrame:
    """Return one row per version folder, with a ``reason`` if it cannot be imported.

    A version without a ``run_id`` falls back to the run that logged its model.
    """
    parsed_versions = _match_paths(
        store, _VERSION_PATTERN, "model_name", "version_no"
    ).select(
        "model_name",
        col("version_no").try_cast("bigint").alias("version_no"),
        _extract_yaml_integer("creation_timestamp").alias("created_ms"),
        *[
            _extract_yaml_field(name).alias(name)
            for name in ("current_stage", "model_id", "run_id")
        ],
    )
    source_run_id = F.min(nullif(_extract_yaml_field("source_run_id"), lit(""))).alias(
        "source_run_id"
    )
    run_lookup = Lookup(
        _match_paths(store, _LOGGED_MODEL_PATTERN, "model_id")
        .groupBy("model_id")
        .agg(source_run_id),
        ["model_id"],
    )
    joined = run_lookup.attach(parsed_versions).withColumn(
        "run_id", coalesce(nullif("run_id", lit("")), "source_run_id")
    )
    return joined.select(
        *parsed_versions.columns, _missing_fields_reason("created_ms").alias("reason")
    )


def _match_run_files(store: DataFrame) -> DataFrame:
    return _match_paths(
        store, _RUN_FILE_PATTERN, "experiment_id", "run_id", "file_path"
    )


def _match_paths(store: DataFrame, pattern: str, *group_names: str) -> DataFrame:
    """Return the files whose full path matches ``pattern``, with its capture groups as named columns."""
    anchored_pattern = rf"(?s)\A{pattern}\z"
    captures = [
        regexp_extract("store_path", anchored_pattern, group).alias(name)
        for group, name in enumerate(group_names, start=1)
    ]
    return store.filter(col("store_path").rlike(anchored_pattern)).select(
        *captures, "file_text"
    )


def _extract_yaml_field(name: str) -> Column:
    """Extract the last value of a top-level YAML key. Empty and ``null`` values become null unless single-quoted."""
    value = strip(regexp_extract("file_text", rf"(?s)\A(?:.*\n)?{name}: ([^\n]*)", 1))
    unquoted = replace(regexp_extract(value, r"(?s)\A'(.*)'\z", 1), lit("''"), lit("'"))
    return when(value.like("'%'"), unquoted).when(~value.isin("", "null"), value)


def _extract_yaml_integer(name: str) -> Column:
    return regexp_extract(_extract_yaml_field(name), r"\A[0-9]{1,18}\z", 0).try_cast(
        "bigint"
    )


def _missing_fields_reason(*names: str) -> Column:
    return nullif(
        concat_ws(", ", *[when(isnull(name), f"no {name}") for name in names]), lit("")
    )
