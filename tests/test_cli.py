"""Tests for the command-line interface."""

import pytest

from tillwise import cli


def test_job_runs_with_options_and_saves_its_result(
    spark, awkward_dir, out_dir, capsys
):
    assert (
        cli.main(
            [
                "churn_labels",
                awkward_dir,
                "--cutoff",
                "2011-02-01",
                "--save",
                out_dir,
                "--format",
                "json",
            ]
        )
        == 0
    )
    assert "is_churned" in capsys.readouterr().out
    assert {row.customer_id for row in spark.read.json(out_dir).collect()} == {1, 2, 10}


def test_stored_tables_are_listed(spark, awkward_dir, out_dir, capsys):
    cli.main(["clean_transactions", awkward_dir, "--out-dir", out_dir])
    cli.main(["tables", out_dir])
    assert f"raw_transactions\t{out_dir}/raw_transactions/" in capsys.readouterr().out


def test_sql_command_registers_mart_views_from_warehouse_dir(
    spark, awkward_dir, out_dir, capsys
):
    cli.main(["ingest_warehouse", awkward_dir, "--out-dir", out_dir])
    row_count = spark.table("v_sales_summary").count()
    spark.catalog.dropTempView("v_sales_summary")
    assert (
        cli.main(
            ["sql", out_dir, "SELECT concat(count(*), ' lines') FROM v_sales_summary"]
        )
        == 0
    )
    assert f"{row_count} lines" in capsys.readouterr().out


def test_contract_violation_and_missing_table_fail_with_error_message(
    spark, awkward_dir, out_dir, caplog
):
    assert cli.main(["rfm_quality_gate", awkward_dir, "--enforce"]) == 1
    assert cli.main(["customer_rfm", out_dir]) == 1
    assert (
        "data contract is broken" in caplog.text
        and "fact_sales was not found" in caplog.text
    )


def test_invalid_arguments_fail_before_job_runs(spark, awkward_dir, tmp_path, out_dir):
    assert (
        cli.main(
            [
                "clean_transactions",
                awkward_dir,
                "--out-dir",
                out_dir,
                "--save",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert cli.main(["tables", out_dir]) == 1
    with pytest.raises(ValueError, match="soon"):
        cli.main(["churn_labels", awkward_dir, "--cutoff", "soon"])


@pytest.mark.parametrize("job", cli.entry_points())
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "data_dir" in capsys.readouterr().out
