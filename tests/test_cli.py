import json
from functools import partial

import pytest

from sensorferry import cli
from sensorferry.cluster import Cluster
from sensorferry.plans import publishing_sql
from sensorferry.sinks.bulk import read_bulk
from sensorferry.sources.tables import scan_readings, table_location
from tests.helpers import fetch_sql_rows


@pytest.fixture
def run(spark, awkward_tables, tmp_path):
    """Return a CLI runner that expands ``@name`` to a table path and ``~`` to ``tmp_path``."""

    def expand_arg(arg):
        if arg.startswith("@"):
            return table_location(awkward_tables, arg[1:])
        return arg.replace("~", str(tmp_path))

    return lambda line: cli.main([expand_arg(arg) for arg in line.split()])


def test_initial_migration_end_to_end(
    spark, run, awkward_tables, tmp_path, monkeypatch
):
    def target_transport(request, timeout):
        status = 201 if request.get_header("Authorization") else 403
        items = [{"create": {"status": status}}] * (request.data.count(b"\n") // 2)
        return 200, json.dumps({"items": items})

    monkeypatch.setattr(cli, "Cluster", partial(Cluster, transport=target_transport))
    assert run("export-indices --source @source_docs --output ~/dump") == 0
    assert run("validate-dump --dump ~/dump --output ~/bad") == 0
    assert run("load-dump --dump ~/dump --table ~/table --strict") == 1
    assert run("load-dump --dump ~/dump --table ~/table") == 0
    assert run("publish-table --table ~/table --output ~/requests --by-year") == 0
    assert (
        run("send --requests ~/requests --target http://a.invalid --output ~/refused")
        == 1
    )
    # These are dummy credentials.
    monkeypatch.setenv("TARGET_USERNAME", "ann")
    assert (
        run("send --requests ~/requests --target http://a.invalid --output ~/sent") == 0
    )

    expected_count = len(
        fetch_sql_rows(awkward_tables, publishing_sql.MIGRATE_SENSOR_DATA)
    )
    assert scan_readings(spark, f"{tmp_path}/table").count() == expected_count
    assert (
        spark.read.parquet(f"{tmp_path}/sent/results").filter("ok").count()
        == expected_count
    )


def test_cutover_commands(spark, run, awkward_tables, tmp_path):
    common_args = "--migrated @stored_readings --target @target_readings"
    backfill_command = (
        f"backfill-gap {common_args} --candidates @recent_readings --output ~/gap"
    )
    assert run(f"{backfill_command} --floor 2030-01-01") == 1
    assert run(backfill_command) == 0
    assert run(f"catch-up {common_args} --source @source_docs --output ~/catch-up") == 0
    for output_dir, sql in [
        (f"{tmp_path}/gap", publishing_sql.BACKFILL_GAP),
        (f"{tmp_path}/catch-up", publishing_sql.CATCH_UP_AFTER_CUTOVER),
    ]:
        assert (
            read_bulk(spark, output_dir).count()
            == len(fetch_sql_rows(awkward_tables, sql))
            > 0
        )


@pytest.mark.parametrize(
    "line",
    [
        "resume-publish --table @stored_readings --target-table @target_readings --output",
        "replay-failed --table @stored_readings --errors @bulk_errors"
        " --target-table @target_readings --output",
        "backfill-rooms --migrated @stored_readings --candidates @recent_readings"
        " --target-table @target_readings --output",
        "dedupe-target --target-table @target_readings --output",
        "migrate-sensor-data --source @source_docs --output",
        "migrate-driving-logs --source @source_docs --output",
        "load-hits --hits @sensor_hits --table",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_output(run, tmp_path, line):
    assert run(f"{line} ~/out") == 0
    assert any(part_file.stat().st_size for part_file in tmp_path.rglob("part-*"))


def test_named_query_writes_to_output_path(spark, run, awkward_tables, tmp_path):
    assert (
        run(f"query --name cutover_bounds --tables {awkward_tables} --output ~/result")
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1
    assert run(f"query --name no_such_query --tables {awkward_tables}") == 1


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert f"usage: sensorferry {name}" in capsys.readouterr().out
