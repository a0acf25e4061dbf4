"""Test the CLI by invoking it as a scheduler would."""

import json

import pytest

from curricle import cli
from curricle.queries import discover_queries
from curricle.streaming.study_plans import PLAN_KPIS
from tests.support import to_multiset, run_statement


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_dashboard_command_prints_metrics(run, folders, warehouse, capsys):
    path_args = ("--landing", folders["sample"], "--warehouse", warehouse.root)
    run("dashboard", *path_args, "--intake-year", 2023)
    assert "approved_plans" in capsys.readouterr().out


def test_stream_command_stops_after_processing_available_data(run, folders, warehouse):
    run(
        "stream",
        "plan-kpis",
        "--landing",
        folders["odd"],
        "--warehouse",
        warehouse.root,
        "--files-per-batch",
        2,
    )
    assert to_multiset(warehouse.read(PLAN_KPIS)) == to_multiset(
        run_statement(folders["odd"], "stream_plan_kpis")
    )


def test_help_describes_every_query(run, capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    help_text = capsys.readouterr().out
    assert all(
        f"  {name}\n      {query.__doc__[:20]}" in help_text
        for name, query in discover_queries().items()
    )


def test_query_command_writes_parquet(spark, run, folders, tmp_path):
    run(
        "query",
        "vanished_plans",
        "--landing",
        folders["odd"],
        "--output",
        tmp_path / "result",
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "result"))) == to_multiset(
        run_statement(folders["odd"], "vanished_plans")
    )
