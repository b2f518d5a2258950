"""Tests for running jobs by name from the command line."""

import pytest

from lineweave import __main__ as command_line
from lineweave import commands
from lineweave.sources.warehouse import Warehouse
from lineweave.streaming.store import StoreUpserts
from tests.compare import to_sorted_rows
from tests.estate import (
    make_store_call,
    make_execution,
    leaf,
    write_input_tables,
    write_feed,
)


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commands, "build_session", lambda master: spark)
    return write_input_tables(
        tmp_path / "in",
        executions=[make_execution(1, None)],
        plan_nodes=[leaf(1, "a"), leaf(1, "b", 2)],
    )


def test_passes_options_to_job_and_writes_result(spark, folder, tmp_path):
    command_line.main(
        [
            "daily_top_datasets",
            folder,
            "--output-dir",
            str(tmp_path / "out"),
            "--places",
            "1",
        ]
    )
    stored = (
        Warehouse(spark, tmp_path / "out" / "results")
        .table("daily_top_datasets")
        .read()
    )
    assert to_sorted_rows(stored, "qualified_name") == [("app.db.a",)]


def test_prints_rows_when_output_dir_is_omitted(folder, capsys):
    command_line.main(["execution_inputs", folder])
    assert "app.db.b" in capsys.readouterr().out


def test_help_lists_every_job():
    help_text = command_line.build_commands().parser.format_help()
    assert all(name in help_text for name in command_line.find_jobs())


def test_follow_command_ingests_landing_directory(spark, folder, tmp_path):
    write_feed(
        tmp_path / "landing" / "store_calls" / "first.parquet",
        "store_calls",
        [make_store_call(1, "save", "t")],
    )
    dir_args = [
        "--landing-dir",
        str(tmp_path / "landing"),
        "--output-dir",
        str(tmp_path / "out"),
    ]
    command_line.main(["follow", folder, "--table", StoreUpserts.name, *dir_args])
    assert to_sorted_rows(
        StoreUpserts.table_in(Warehouse(spark, tmp_path / "out")).read(),
        "qualified_name",
    ) == [("t",)]
