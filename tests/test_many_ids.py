"""Marts are built without collecting per-customer or per-product totals to the Spark driver."""

from datetime import timedelta
from hashlib import sha256

import pytest

from tests.support import (
    file_lines,
    collect_sorted_rows,
    collect_stage_metrics,
    write_csv,
    write_shop,
)
from tillmart.adhoc.jobs import assistant_published_marts
from tillmart.plans.drill import FIRST_RUN_AT
from tillmart.plans.marts import PRODUCT_MART, REGION_MART
from tillmart.plans.refresh import refresh, refresh_with_script
from tillmart.schemas import RAW_TABLE_SCHEMAS
from tillmart.sources.delimited import build_header_line
from tillmart.sources.tables import LINE_TABLES

# The synthetic IDs are SHA-256 digests, so they cannot be compressed below ID_BYTES each.
ID_BYTES = sha256().digest_size
IDS = [sha256(str(index).encode()).hexdigest() for index in range(5000)]
LINES = {
    "orders": [
        f"o{index},{key},{key},2,5.0,2024-01-05,completed"
        for index, key in enumerate(IDS)
    ],
    "customers": [f"{key},,,North,2023-01-01" for key in IDS],
    "products": [f"{key},Mouse,6.0,Electronics" for key in IDS],
}


def get_max_stage_result_bytes(spark, action):
    return max(stage.resultSize() for stage in collect_stage_metrics(spark, action))


@pytest.mark.parametrize("rebuild", [refresh, refresh_with_script])
def test_refresh_does_not_collect_per_id_rows_to_driver(spark, tmp_path, rebuild):
    raw = str(tmp_path / "raw")
    processed = str(tmp_path / "processed")
    for table, lines in LINES.items():
        write_csv(raw, table, "all.csv", *lines)
    assert get_max_stage_result_bytes(
        spark, lambda: rebuild(spark, raw, processed)
    ) < ID_BYTES * len(IDS)
    assert collect_sorted_rows(spark.table(REGION_MART.table)) == [
        ("North", len(IDS), 10.0 * len(IDS), 10.0)
    ]
    assert collect_sorted_rows(spark.table(PRODUCT_MART.table)) == [
        (key, "Mouse", "Electronics", 2, 10.0) for key in sorted(IDS)
    ]


def test_assistant_published_marts_does_not_collect_per_id_rows_to_driver(
    spark, tmp_path
):
    landed_at = FIRST_RUN_AT - timedelta(days=1)
    results = []
    archives = {
        LINE_TABLES[table]: file_lines(
            "all.csv", [build_header_line(RAW_TABLE_SCHEMAS[table]), *lines], landed_at
        )
        for table, lines in LINES.items()
    }
    shop_dir = write_shop(tmp_path, **archives)
    assert get_max_stage_result_bytes(
        spark, lambda: results.append(assistant_published_marts(spark, shop_dir))
    ) < ID_BYTES * len(IDS)
    north_df = results[0].filter("group_key = 'North'").select("stage", "total_orders")
    assert collect_sorted_rows(north_df) == [
        (stage, len(IDS)) for stage in ("first_run", "retried", "stopped")
    ]
