from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from reelwise import cli
from reelwise.sources.inputs import input_path
from reelwise.sources.workspace import DATABASE_SETTING
from tests.support import assert_same_rows, run_reference_sql, to_sorted_tuples


@pytest.fixture
def run(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_cli(job, *options, data=odd):
        cli.main([job, "--data", data, "--out", str(tmp_path / "out"), *options])

    return run_cli


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_is_a_command_with_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert exc_info.value.code == 0 and "--data" in capsys.readouterr().out


def test_cli_options_are_passed_to_job(spark, run, tmp_path):
    output_path = str(tmp_path / "ages")
    run("action_ages", "--as-of", "2024-02-11", "--to-parquet", output_path)
    ages_df = spark.read.parquet(output_path).filter(
        "action_time = '2024-01-30 00:00:00'"
    )
    assert to_sorted_tuples(ages_df.select("age_days").distinct()) == [(12,)]


def test_shows_first_rows_when_no_destination_is_given(run, capsys):
    run("hot_items_top", "--top", "1")
    assert capsys.readouterr().out.count("\n|") == 2


def test_reads_from_and_writes_to_catalog_tables(spark, run, odd):
    spark.sql("CREATE DATABASE viewing")
    spark.catalog.createTable("viewing.user_info", path=input_path(odd, "user_info"))
    run("item_split", "--to-catalog", "viewing.result")
    run("user_info_cells", "--to-catalog", "viewing.result", data="catalog:viewing")
    assert_same_rows(
        spark.table("viewing.result"), run_reference_sql(odd, "user_info_cells")
    )


def test_stages_are_registered_in_catalog_and_refreshed_on_rebuild(spark, run, odd):
    spark.sql("CREATE DATABASE stages")
    try:
        run("item_keywords", "--database", "stages")
        for name in (
            "keyword_idf",
            "keyword_tfidf",
            "keyword_textrank",
            "item_keywords",
        ):
            assert_same_rows(
                spark.table(f"stages.{name}"), run_reference_sql(odd, name)
            )
        run("keyword_idf", "--database", "stages", "--vocabulary-size", "7")
    finally:
        spark.conf.unset(DATABASE_SETTING)
    assert spark.table("stages.keyword_idf").count() == 7
    assert spark.catalog.getTable("stages.keyword_idf").tableType == "EXTERNAL"


def test_jdbc_destination_uses_jdbc_writer(run):
    # The URL is a placeholder; no connection is opened.
    url = "jdbc:postgresql://db.example/catalogue"
    spy_kwargs = {"autospec": True, "side_effect": DataFrameWriter.options}
    with (
        patch.object(DataFrameWriter, "save") as mock_save,
        patch.object(DataFrameWriter, "options", **spy_kwargs) as mock_options,
    ):
        run("item_catalog_load", "--to-jdbc", url, "items")
    mock_save.assert_called_once()
    assert (
        mock_options.call_args.kwargs.items()
        >= {"url": url, "dbtable": "items"}.items()
    )
