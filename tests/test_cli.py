"""End-to-end CLI tests using input and output files on disk."""

import json

import pytest

from holdfast.cli.main import COMMANDS, build_parser, main
from holdfast.sources.tables import read_table, table_path
from holdfast.sources.versioned import VersionedTable


def run_cli(command, *flags, **options):
    option_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    return main([command, *flags, *option_args])


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_run_alarms_consumes_check_drift_metrics(spark, tables, tmp_path):
    inputs = {
        "baseline": table_path(tables, "training_features"),
        "log": table_path(tables, "prediction_log"),
    }

    assert (
        run_cli(
            "check-drift",
            store=tmp_path,
            first_day="2025-02-18",
            last_day="2025-02-19",
            **inputs,
        )
        == 0
    )
    assert run_cli("run-alarms", points=tmp_path / "metric_points", store=tmp_path) == 0

    assert VersionedTable(spark, f"{tmp_path}/metric_points").read().count() == 2
    assert (
        VersionedTable(spark, f"{tmp_path}/alarm_states").read().first().metric_name
        == "DriftShare"
    )


def test_runs_predefined_query_by_name(spark, tables, tmp_path):
    assert (
        run_cli(
            "query",
            name="fit_feature_scaler",
            tables=tables,
            output=tmp_path / "result",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 19
    with pytest.raises(ValueError, match="promotion_gate"):
        run_cli("query", name="unheard_of", tables=tables)
