"""Tests for the CLI and Spark session helpers."""

from types import SimpleNamespace

import pytest

from shelfscope import cli, registry
from shelfscope.plans.options.jobs import option_table
from shelfscope.session import get_shared_folder
from shelfscope.sources import tables
from shelfscope.sources.outputs import VersionedTable
from shelfscope.statements import load_statement
from tests.support import assert_matches_sql


def test_query_command_saves_result(spark, odd_tables, tmp_path):
    cli.main(
        ["query", "listing_churn", "--data-dir", odd_tables, "--save-to", str(tmp_path)]
    )
    saved_df = VersionedTable(spark, str(tmp_path)).read()
    assert_matches_sql(saved_df, load_statement("listing_churn"), odd_tables)


def test_expand_day_requires_as_of_date(spark, odd_tables, tmp_path, capsys):
    command = ["expand_day", "--output-path", str(tmp_path)]
    command += ["--listing-path", tables.DAILY_LISTING.path(odd_tables)]
    command += ["--screens-path", tables.OPTION_SCREENS.path(odd_tables)]
    with pytest.raises(SystemExit):
        cli.main(command)
    assert "required: --as-of" in capsys.readouterr().err

    cli.main([*command, "--as-of", "2024-03-09"])
    assert option_table(spark, str(tmp_path)).days() == ["2024-03-09"]


@pytest.mark.parametrize(
    ("command", "names"), [([], registry.jobs), (["query"], registry.queries)]
)
def test_help_lists_all_jobs_and_queries(command, names, capsys):
    with pytest.raises(SystemExit):
        cli.main([*command, "--help"])
    assert set(names()) <= set(capsys.readouterr().out.split())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert (
        [get_shared_folder(configured_spark)] == checkpoint_dirs == ["hdfs:///shared"]
    )
