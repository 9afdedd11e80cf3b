"""End-to-end tests of CLI arguments, output and exit codes."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.support import customer, order, update, write_csv, write_shop
from tillmart import cli
from tillmart.registry import JOBS


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_daily_run_output_can_be_described_and_queried(run, tmp_path, capsys):
    write_csv(tmp_path, "orders", "a.csv", "o1,c1,p1,2,5.0,2024-01-05,completed")
    # Synthetic customer: the comma in the name shifts the email address into the region column.
    write_csv(
        tmp_path,
        "customers",
        "a.csv",
        'c1,"Doe, Sam",sam@shop.example,North,2023-01-01',
    )
    write_csv(tmp_path, "products", "a.csv", "p1,Mouse,6.0,Electronics")
    location_args = "--raw", tmp_path, "--processed", tmp_path / "marts"
    assert run("daily", "--date", "2024-01-06", *location_args) == 0
    assert "20240106" in capsys.readouterr().out

    assert run("describe", *location_args) == 0
    description = capsys.readouterr().out
    assert (
        "sales_published.monthly_trend (1 rows)" in description
        and "@" not in description
    )

    assert (
        run(
            "sql",
            "SELECT month, total_revenue FROM sales_published.monthly_trend",
            *location_args
        )
        == 0
    )
    assert json.loads(json.loads(capsys.readouterr().out)["rows_json"]) == [
        {"month": "2024-01", "total_revenue": 10.0}
    ]
    assert run("sql", "DROP TABLE sales_raw.orders") == 1
    assert json.loads(capsys.readouterr().out)["outcome"] == "error"


def test_failed_daily_run_exits_with_status_1(run, tmp_path):
    assert (
        run(
            "daily",
            "--date",
            "2024-01-06",
            "--raw",
            tmp_path,
            "--processed",
            tmp_path,
            "--retry-delay",
            0,
        )
        == 1
    )


def test_job_accepts_parameters_as_cli_options(run, tmp_path):
    shop_dir = write_shop(tmp_path / "shop", raw_orders=[order()])
    output_dir = tmp_path / "result"
    assert (
        run(
            "run",
            "check_date_range",
            "--data-dir",
            shop_dir,
            "--year",
            2025,
            "--save-to",
            output_dir,
        )
        == 0
    )
    assert pq.read_table(output_dir)["order_year"].to_pylist() == [2024]


def test_loaded_tables_can_be_checked_and_audited_but_not_overwritten(
    run, tmp_path, capsys
):
    for name in ("a.csv", "b.csv"):
        write_csv(tmp_path, "orders", name, "o1,c1,p1,2,5.0,2024-01-05,completed")
    write_csv(tmp_path, "customers", "a.csv", "c1")
    write_csv(tmp_path, "products", "a.csv")
    data_dir_args = "--data-dir", tmp_path / "tables"
    assert run("load", "--raw", tmp_path, *data_dir_args) == 0
    assert run("run", "check_orphan_customer", *data_dir_args, "--expect-empty") == 0
    assert run("run", "check_orphan_product", *data_dir_args, "--expect-empty") == 1
    capsys.readouterr()
    assert (
        run("run", "resent_file_revenue", *data_dir_args) == 0
        and "10.0" in capsys.readouterr().out
    )
    with pytest.raises(AnalysisException, match="already exists"):
        run("load", "--raw", tmp_path, *data_dir_args)


@pytest.mark.parametrize("table", ["order_files", "revenue_by_region", "monthly_trend"])
def test_follow_streams_source_directory_into_table(run, tmp_path, capsys, table):
    order_row = order(price=12.5)
    write_shop(
        tmp_path,
        raw_orders=[order_row],
        raw_customers=[customer()],
        order_updates=[update(1, 0, order_row)],
    )
    source_args = {
        "order_files": [write_csv(tmp_path, "orders", "a.csv", "o1,c1,p1,1,12.5")],
        "revenue_by_region": [
            tmp_path / "raw_orders.parquet",
            "--customers",
            tmp_path / "raw_customers.parquet",
        ],
        "monthly_trend": [tmp_path / "order_updates.parquet"],
    }
    assert (
        run(
            "follow",
            table,
            "--source",
            *source_args[table],
            "--location",
            tmp_path / "live"
        )
        == 0
    )
    assert "12.5" in capsys.readouterr().out


def test_every_job_is_listed_in_help_and_has_docstring(run, capsys):
    with pytest.raises(SystemExit):
        run("run", "--help")
    help_text = capsys.readouterr().out
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_documented_jobs_match_registry():
    text = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE)) == set(JOBS)
