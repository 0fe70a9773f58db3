"""Tests for the CLI and parameter files."""

from pathlib import Path

import pytest

from weirwatch import cli, config
from weirwatch.sources import store

EXAMPLE_PARAMS_PATH = str(Path(__file__).parents[1] / "params.example.toml")


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"weirwatch {command}" in capsys.readouterr().out


def test_param_precedence_is_flags_then_file_then_defaults(spark, monkeypatch):
    calls = []

    def record_call(
        spark,
        out_dir: str,
        force: bool = False,
        params: config.Params = config.Params(),
    ):
        """Record a call."""
        calls.append((out_dir, force, params))

    monkeypatch.setitem(cli.COMMANDS, "record", record_call)
    flags = ["--out-dir", "x", "--force", "--train.random-forest.trees", "7"]
    assert cli.main(["record", "--params", EXAMPLE_PARAMS_PATH, *flags]) == 0
    ((out_dir, force, params),) = calls
    assert (out_dir, force, params.train.random_forest.trees) == ("x", True, 7)
    assert (params.stream.interval_s, params.drift) == (30, config.DriftParams())


@pytest.mark.parametrize(
    "values",
    [{"prepar": {}}, {"prepare": {"test_share": 1}}, {"serving": {"mode": "both"}}],
)
def test_invalid_params_are_rejected(values):
    with pytest.raises(ValueError):
        config.apply_overrides(config.Params(), values)


def test_query_command_writes_result(spark, small_data_dir, folder):
    flags = [
        "--name",
        "class_distribution",
        "--data-dir",
        small_data_dir,
        "--out-dir",
        folder,
    ]
    assert cli.main(["query", *flags]) == 0
    assert (
        store.read_table(spark, folder).filter("size_rank = 1").first().label
        == "BENIGN"
    )


def test_describe_command_lists_model_classes_and_features(
    spark, small_data_dir, capsys
):
    assert (
        cli.main(
            ["describe", "--model", f"{small_data_dir}#champion", "--show-rows", "99"]
        )
        == 0
    )
    output = capsys.readouterr().out
    assert (output.count(" class|"), output.count("|feature|")) == (15, 70)


def test_exit_code_distinguishes_failed_gate_from_invalid_input(spark, folder):
    missing_model_flags = [
        "--candidate",
        folder,
        "--champion",
        folder,
        "--test-path",
        folder,
    ]
    assert cli.main(["gate", *missing_model_flags]) == 1
    with pytest.raises(SystemExit, match="2"):
        cli.main(["prepare", "--raw-dir", folder, "--out-dir", folder])
