"""Reading many files must not launch one task per file, since each task sends a result to the Spark driver."""

from datetime import date

from tests.support import (
    file_lines,
    create_df,
    get_parallel_listing_file_count,
    get_max_stage_tasks,
    collect_sorted_rows,
    write_csv,
    write_shop,
)
from tillmart.adhoc.jobs import assistant_published_marts
from tillmart.plans.daily import DailyRun
from tillmart.schemas import FILE_LINES_SCHEMA, ORDERS_SCHEMA
from tillmart.sources.archive import source_file_name, restore_files
from tillmart.sources.delimited import build_header_line, read_files, read_batch_files

ORDER_LINE = "o1,c1,p1,2,5.0,2024-01-05,completed"


def make_archive_lines(file_names):
    return [
        line
        for name in file_names
        for line in file_lines(name, [build_header_line(ORDERS_SCHEMA), ORDER_LINE])
    ]


def test_restored_files_use_flat_layout_and_need_no_listing_job(spark, tmp_path):
    file_names = [
        f"{index}.csv" for index in range(get_parallel_listing_file_count(spark))
    ]
    restore_files(
        create_df(spark, make_archive_lines(file_names), FILE_LINES_SCHEMA),
        str(tmp_path),
        ORDERS_SCHEMA,
    )
    assert all(path.is_file() for path in tmp_path.iterdir())
    assert get_max_stage_tasks(
        spark, lambda: spark.read.text(str(tmp_path), recursiveFileLookup=True).count()
    ) < len(file_names)
    assert collect_sorted_rows(
        read_files(spark, [str(tmp_path)], ORDERS_SCHEMA).select(source_file_name())
    ) == sorted(zip(file_names))


def test_restoring_twice_keeps_both_copies_regardless_of_file_name(spark, tmp_path):
    file_names = ["a:b.0123456789ab.txt", "n" * 240 + ".csv"]
    for _ in range(2):
        restore_files(
            create_df(spark, make_archive_lines(file_names), FILE_LINES_SCHEMA),
            str(tmp_path),
            ORDERS_SCHEMA,
        )
    assert collect_sorted_rows(
        read_files(spark, [str(tmp_path)], ORDERS_SCHEMA).select(source_file_name())
    ) == sorted(zip(file_names * 2))


def test_assistant_published_marts_does_not_launch_one_task_per_file(spark, tmp_path):
    num_files = get_parallel_listing_file_count(spark)
    results = []
    shop_dir = write_shop(
        tmp_path,
        order_file_lines=make_archive_lines(
            f"{index}.csv" for index in range(num_files)
        ),
    )
    assert (
        get_max_stage_tasks(
            spark, lambda: results.append(assistant_published_marts(spark, shop_dir))
        )
        < num_files
    )
    assert collect_sorted_rows(
        results[0].select("stage", "group_key", "total_orders")
    ) == [("retried", "2024-01", num_files)]


def test_batch_of_landed_files_is_listed_in_few_tasks(spark, tmp_path):
    file_names = [
        f"{index}.csv" for index in range(get_parallel_listing_file_count(spark))
    ]
    row_counts = []
    paths = [
        f"{write_csv(tmp_path, 'orders', name, ORDER_LINE)}/{name}"
        for name in file_names
    ]
    batch_df = create_df(spark, zip(paths), "path string")
    assert get_max_stage_tasks(
        spark,
        lambda: row_counts.append(read_batch_files(batch_df, ORDERS_SCHEMA).count()),
    ) < len(file_names)
    assert row_counts == [len(file_names)]


def test_daily_run_lists_many_subfolders_in_few_tasks(spark, tmp_path):
    raw = tmp_path / "raw"
    num_folders = get_parallel_listing_file_count(spark)
    for table in ("orders", "customers", "products"):
        write_csv(raw, table, "none.csv")
    for index in range(num_folders):
        (raw / "orders" / f"till {index}").mkdir()
        write_csv(raw, "orders", f"till {index}/sales.csv", ORDER_LINE)
    run = DailyRun(date(2024, 1, 6), str(raw), str(tmp_path / "processed"), retries=0)
    assert get_max_stage_tasks(spark, lambda: run.execute(spark)) < num_folders
    assert collect_sorted_rows(spark.table("sales_processed.monthly_trend")) == [
        ("2024-01", num_folders, 10.0 * num_folders)
    ]
