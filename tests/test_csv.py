"""Tests for parsing the shop's CSV dialect. All names, email addresses and malformed lines are synthetic."""

from datetime import date

import pytest

from tests.support import (
    file_lines,
    snapshot_files,
    create_df,
    collect_sorted_rows,
    session_settings,
    write_csv,
)
from tillmart.ingest.quarantine import quarantine_lines
from tillmart.plans.refresh import refresh_with_script
from tillmart.schemas import CUSTOMERS_SCHEMA, FILE_LINES_SCHEMA, ORDERS_SCHEMA
from tillmart.sources.archive import (
    archive_files,
    source_file_name,
    read_archive,
    restore_files,
)
from tillmart.sources.delimited import (
    register_raw_table,
    build_header_line,
    read_files,
    read_folder,
    read_folder_stream,
)
from tillmart.sources.tables import ShopTables
from tillmart.storage import catalog
from tillmart.streaming.files import OrderFileLoader

DAY = date(2024, 1, 5)
# Maps each CSV line to its expected parsed row and quarantine reason (None if valid).
ORDER_LINES = {
    "a,c,p,2,10.005,2024-01-05,done": (("a", "c", "p", 2, 10.005, DAY, "done"), None),
    "b,c,p,+2, 1.5 ,2024-01-05, Done": (("b", "c", "p", 2, 1.5, DAY, " Done"), None),
    r"c,,\N,\N,,\N,": (("c", None, None, None, None, None, None), None),
    "d,c,p,two,1,2024-01-05,done": (
        ("d", "c", "p", None, 1.0, DAY, "done"),
        "bad_quantity",
    ),
    "e,c,p,2147483648,1,2024-01-05,done": (
        ("e", "c", "p", None, 1.0, DAY, "done"),
        "bad_quantity",
    ),
    "f,c,p,1,$5,2024-01-05,done": (("f", "c", "p", 1, None, DAY, "done"), "bad_price"),
    "g,c,p,1,1,2024-02-30,done": (("g", "c", "p", 1, 1.0, None, "done"), "bad_date"),
    "h,c,p,1,1,03/15/2024,done": (("h", "c", "p", 1, 1.0, None, "done"), "bad_date"),
    "i,c": (("i", "c", None, None, None, None, None), "field_count"),
    "j,c,p,1,1,2024-01-05,done,extra": (
        ("j", "c", "p", 1, 1.0, DAY, "done"),
        "field_count",
    ),
    "k,c,p,1,1,2024-01-05,done"
    + "," * 300_000: (("k", "c", "p", 1, 1.0, DAY, "done"), "field_count"),
    "l1,c,p,1,5d,2024-01-05,done": (
        ("l1", "c", "p", 1, None, DAY, "done"),
        "bad_price",
    ),
    "l2,c,p,1,12F,2024-01-05,done": (
        ("l2", "c", "p", 1, None, DAY, "done"),
        "bad_price",
    ),
    "l3,c,p,1,0x1p3,2024-01-05,done": (
        ("l3", "c", "p", 1, None, DAY, "done"),
        "bad_price",
    ),
    "m,c,p,-1,.5,+12024-01-05,done": (
        ("m", "c", "p", -1, 0.5, None, "done"),
        "bad_date",
    ),
    "n,\0c,p,٣,1,2024-01-05,done": (
        ("n", "\0c", "p", None, 1.0, DAY, "done"),
        "bad_quantity",
    ),
    build_header_line(ORDERS_SCHEMA): (
        ("order_id", "customer_id", "product_id", None, None, None, "status"),
        "repeated_header",
    ),
}


def test_reader_nulls_malformed_fields_and_skips_only_first_line_of_each_file(
    spark, tmp_path
):
    lines = list(ORDER_LINES)
    write_csv(tmp_path, "orders", "first.csv", *lines[:4], "", "   ")
    write_csv(tmp_path, "orders", "second.csv", *lines[4:])
    folder = write_csv(tmp_path, "orders", "header only.csv")
    assert collect_sorted_rows(read_folder(spark, folder, ORDERS_SCHEMA)) == [
        row for row, _ in ORDER_LINES.values()
    ]


def by_stream(spark, raw):
    loader = OrderFileLoader(spark, f"{raw} loaded")
    loader.start(read_folder_stream(spark, f"{raw}/orders")).awaitTermination()
    return loader.read()


def by_script(spark, raw):
    refresh_with_script(spark, raw, f"{raw} marts")
    return spark.table("sales.orders")


def by_restoring(spark, raw):
    restore_files(
        archive_files(spark, f"{raw}/orders"),
        f"{raw} restored",
        ORDERS_SCHEMA,
        lines_per_piece=10,
    )
    return read_folder(spark, f"{raw} restored", ORDERS_SCHEMA)


READERS = {
    "folder": lambda spark, raw: read_folder(spark, f"{raw}/orders", ORDERS_SCHEMA),
    "table": lambda spark, raw: spark.table(register_raw_table(spark, "orders", raw)),
    "archive": lambda spark, raw: read_archive(
        archive_files(spark, f"{raw}/orders"), ORDERS_SCHEMA
    ),
    "stream": by_stream,
    "script": by_script,
    "restored": by_restoring,
}


@pytest.mark.parametrize("reader", READERS)
def test_all_readers_agree_on_malformed_headers_and_values(spark, tmp_path, reader):
    raw = tmp_path / "the shop's files"
    write_csv(raw, "customers", "none.csv")
    write_csv(raw, "products", "none.csv")
    write_csv(
        raw, "orders", "split [in] {several}.csv", "\t", *ORDER_LINES, "", "   ", "\t"
    )
    first_lines = ["", "  ", "\t", "\N{BYTE ORDER MARK}", "row"]
    for index, first_line in enumerate(first_lines):
        (raw / "orders" / f"{index}.csv").write_bytes(
            f"{first_line}\r\n \r\nrow\r\n".encode()
        )
    id_only_rows = [
        (order_id, *[None] * 6)
        for order_id in ["\t", "\t", *["row"] * len(first_lines)]
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200k"}):
        rows = collect_sorted_rows(
            READERS[reader](spark, str(raw)).select(*ORDERS_SCHEMA.names)
        )
    assert rows == sorted([*id_only_rows, *(row for row, _ in ORDER_LINES.values())])


def test_quotes_are_literal_unless_quoting_is_enabled(spark, tmp_path):
    folder = write_csv(
        tmp_path,
        "customers",
        "a.csv",
        'c1,"Doe, ""Sam""",sam@shop.example,North,2024-01-05',
    )
    assert collect_sorted_rows(read_folder(spark, folder, CUSTOMERS_SCHEMA)) == [
        ("c1", '"Doe', ' ""Sam"""', "sam@shop.example", None)
    ]
    quoted_df = read_folder(spark, folder, CUSTOMERS_SCHEMA, quoted=True)
    assert collect_sorted_rows(quoted_df) == [
        ("c1", 'Doe, "Sam"', "sam@shop.example", "North", DAY)
    ]


def test_reregistering_table_finds_new_files_and_unregistering_keeps_them(
    spark, tmp_path
):
    raw = tmp_path / "the shop's files"
    write_csv(raw, "products", "a.csv", "p1,Mouse,1.5,Electronics")
    assert spark.table(register_raw_table(spark, "products", str(raw))).count() == 1
    write_csv(raw, "products", "b.csv", "p2,Mouse,1.5,Electronics")
    raw_snapshot = snapshot_files(raw)
    assert spark.table(register_raw_table(spark, "products", str(raw))).count() == 2
    catalog.unregister(spark, "sales.products")
    assert (
        not spark.catalog.tableExists("sales.products")
        and snapshot_files(raw) == raw_snapshot
    )


@pytest.mark.parametrize("lines_per_piece", [150, 1_000_000])
def test_restore_preserves_archived_rows_and_file_names(
    spark, awkward_dir, tmp_path, lines_per_piece
):
    archive_df = ShopTables(spark, awkward_dir).file_lines("orders")
    restore_files(archive_df, str(tmp_path), ORDERS_SCHEMA, lines_per_piece)
    restored_df = read_files(spark, [str(tmp_path)], ORDERS_SCHEMA)
    assert collect_sorted_rows(restored_df.drop("file_path")) == collect_sorted_rows(
        read_archive(archive_df, ORDERS_SCHEMA).drop("landed_at")
    )
    assert {("_marked+%41=#.csv",), ("ü/small.csv.gz",)} < set(
        collect_sorted_rows(restored_df.select(source_file_name()))
    )


def test_archive_preserves_line_numbers_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "long +%41.csv": [f"line {n}" * (n % 3) for n in range(1, 600)],
        "short.csv": ["", "only"],
    }
    for name, lines in lines_by_file.items():
        folder = write_csv(tmp_path / "new files", "orders", name, *lines)
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        archive_df = archive_files(spark, folder + "/")
    expected = [
        row[:3]
        for name, lines in lines_by_file.items()
        for row in file_lines(name, [build_header_line(ORDERS_SCHEMA), *lines])
    ]
    assert collect_sorted_rows(archive_df.drop("landed_at")) == expected


def test_every_data_line_is_either_valid_or_quarantined(spark, tmp_path):
    lines = file_lines(
        "a.csv", [build_header_line(ORDERS_SCHEMA).upper(), "", *ORDER_LINES]
    ) + file_lines("b.csv", ["no header"])
    valid_df, quarantined_df = quarantine_lines(
        create_df(spark, lines, FILE_LINES_SCHEMA), str(tmp_path)
    )
    expected_reasons = {
        line: reason for line, (_, reason) in ORDER_LINES.items() if reason
    } | {"no header": "lost_as_header"}
    assert collect_sorted_rows(valid_df) == [
        row for row, reason in ORDER_LINES.values() if not reason
    ]
    assert collect_sorted_rows(quarantined_df.select("line_text", "reason")) == sorted(
        expected_reasons.items()
    )
