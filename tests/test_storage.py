"""Test that tables survive interrupted writes and intermediate results stay in the checkpoint directory."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import length

from tests.support import snapshot_files, create_df, collect_sorted_rows
from tillmart.plans.jobs import mart_atomic_replace
from tillmart.storage import catalog
from tillmart.storage.generations import Generations
from tillmart.storage.partitions import PartitionedTable
from tillmart.storage.scratch import (
    discarding_intermediates,
    materialize,
    new_scratch_path,
)
from tillmart.storage.tables import (
    ICEBERG,
    replace_processed_table,
    get_session_table_format,
)

KEY_VALUE_SCHEMA = "key string, value int"


def test_uncommitted_generation_is_ignored_and_retried_generation_is_read_once(
    spark, tmp_path
):
    store = Generations(spark, str(tmp_path), "id bigint")
    assert store.latest_number() is None and store.latest_or_empty().isEmpty()
    store.write(spark.range(1))
    store.write(spark.range(1, 2), number=1)
    store.write(spark.range(2, 3), number=1)
    # Simulate partial files left by two failed writes.
    for dir_name in ("g1-2", "g2-0"):
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "part-0.parquet").write_text("half a file")
    assert collect_sorted_rows(store.latest()) == [(2,)]
    assert collect_sorted_rows(store.latest(before=1)) == [(0,)]
    store.write(spark.range(3, 4))
    assert collect_sorted_rows(store.all()) == [(0,), (2,), (3,)]


def test_repeated_writes_retain_at_most_two_versions_per_partition(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, length("key"))
    expected = {"untouched": 0}
    table.replace(create_df(spark, expected.items(), KEY_VALUE_SCHEMA))
    for i in range(40):
        updates = {"k" * (1 + i % 3): i, "every time": i}
        table.replace(create_df(spark, updates.items(), KEY_VALUE_SCHEMA))
        expected |= updates
    assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert (
        collect_sorted_rows(table.read({2, 77})) == [("kk", 37)]
        and len(table.read({2}).inputFiles()) == 1
    )
    assert (
        max(
            Counter(
                partition_dir.name for partition_dir in tmp_path.glob("g*/part=*")
            ).values()
        )
        == 2
    )
    assert len(list(tmp_path.glob("g*"))) <= 5


def test_retention_only_removes_generations_from_current_run(spark, tmp_path):
    Generations(spark, str(tmp_path)).write(spark.range(1))
    store = Generations(spark, str(tmp_path), keep=2)
    for _ in range(4):
        store.write(spark.range(1))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["g0-0", "g3-0", "g4-0"]
    assert [Path(path).name for path in store.superseded()] == ["g0-0"]


def test_intermediates_use_checkpoint_dir_and_cleanup_is_scoped_to_context(spark):
    def get_data_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    retained_dir = get_data_dir(materialize(spark.range(3)))
    with discarding_intermediates(spark):
        scoped_dir = get_data_dir(materialize(spark.range(3)))
        assert scoped_dir.exists() and scoped_dir.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert retained_dir.exists() and not scoped_dir.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(
        master="yarn", applicationId="any", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=stub_context))


def test_replace_rejects_managed_table_to_prevent_data_loss(spark, tmp_path):
    catalog.create_namespace(spark, "sales_processed")
    spark.range(3).write.saveAsTable("sales_processed.hand_made")
    with pytest.raises(ValueError, match="not an external table"):
        replace_processed_table(spark.range(1), "hand_made", str(tmp_path))
    assert spark.table("sales_processed.hand_made").count() == 3


def test_replace_allows_schema_change(spark, tmp_path):
    replace_processed_table(spark.range(1), "evolving", str(tmp_path))
    assert collect_sorted_rows(
        replace_processed_table(
            create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), "evolving", str(tmp_path)
        )
    ) == [("a", 1)]
    assert len(list(Path(tmp_path, "evolving").iterdir())) == 2


@pytest.mark.parametrize("partition_by", [[], ["key"]], ids=["plain", "partitioned"])
def test_replace_succeeds_when_table_files_have_expired(spark, tmp_path, partition_by):
    df = create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    catalog.register_external_table(
        spark, "sales_processed.expired", str(tmp_path / "long gone"), df.schema
    )
    replace_processed_table(df, "expired", str(tmp_path), partition_by=partition_by)
    assert collect_sorted_rows(
        spark.table("sales_processed.expired").select("key", "value")
    ) == [("a", 1)]


def test_explicit_iceberg_format_does_not_fall_back_to_parquet(spark, tmp_path):
    with pytest.raises(ValueError, match="runtime jar"):
        replace_processed_table(
            spark.range(1), "wanted_as_iceberg", str(tmp_path), table_format="iceberg"
        )
    assert not snapshot_files(tmp_path)


def test_mart_replace_logs_parquet_fallback_without_iceberg(spark, empty_dir, caplog):
    mart_atomic_replace(spark, empty_dir)
    assert "replaced as parquet tables" in caplog.text


def test_iceberg_table_is_replaced_in_single_commit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.catalog.spark_catalog",
        "org.apache.iceberg.spark.SparkSessionCatalog",
    )
    session.conf.set(
        "spark.sql.catalog.spark_catalog.catalog-impl",
        "org.apache.iceberg.inmemory.InMemoryCatalog",
    )
    try:
        spark._jvm.org.apache.iceberg.IcebergBuild.version()
    except TypeError:
        pytest.skip("the Iceberg runtime jar is not on the class path")
    assert get_session_table_format(session) == ICEBERG
    for num_rows in (1, 2):
        replaced_df = replace_processed_table(
            session.range(num_rows), "committed", str(tmp_path), ICEBERG
        )
    assert (
        replaced_df.count()
        == session.table("sales_processed.committed.snapshots").count()
        == 2
    )
