"""Spark catalog helpers for external tables and views. Metadata only: no data is copied or deleted."""

from collections.abc import Mapping, Sequence
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillmart.storage.files import qualify_path

_LAYOUT_PROPERTY = "tillmart.layout"


def quoted(name: str) -> str:
    """Quote one part of an identifier with backticks, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def _quote_identifier(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))


def escape_literal(text: str) -> str:
    """Escape text for use in a single-quoted Spark SQL string literal."""
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"'{escape_literal(key)}' = '{escape_literal(value)}'"
        for key, value in properties.items()
    )


def create_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace if it does not exist."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)}")


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's properties from the catalog."""
    return {
        row.key: row.value
        for row in spark.sql(f"SHOW TBLPROPERTIES {_quote_identifier(name)}").collect()
    }


def set_table_properties(
    spark: SparkSession, name: str, properties: Mapping[str, str]
) -> None:
    """Add or update table properties."""
    spark.sql(
        f"ALTER TABLE {_quote_identifier(name)} SET TBLPROPERTIES ({_format_properties(properties)})"
    )


def is_partitioned(spark: SparkSession, name: str) -> bool:
    """Return whether a table has partition columns."""
    return any(column.isPartition for column in spark.catalog.listColumns(name))


def unregister(spark: SparkSession, name: str) -> None:
    """Drop an external table or view. Managed tables are rejected because dropping one deletes its files."""
    if not spark.catalog.tableExists(name):
        return
    object_type = {"EXTERNAL": "TABLE", "VIEW": "VIEW"}.get(
        spark.catalog.getTable(name).tableType
    )
    if object_type is None:
        raise ValueError(f"{name} is not an external table, so it is left as it is")
    spark.sql(f"DROP {object_type} {_quote_identifier(name)}")


def register_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Register `namespace.table` as an external table at `location`, replacing any existing registration.

    Changing only the location of an unpartitioned table is a single atomic catalog update, so
    readers never see a missing table or a mix of old and new rows. A partitioned table is created
    under a staging name and renamed only after all its partitions are recovered.
    """
    quoted_table = _quote_identifier(name)
    location_clause = f"LOCATION '{escape_literal(qualify_path(spark, location))}'"
    columns_ddl = ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    )
    layout = f"({columns_ddl}) USING {file_format}"
    if options:
        layout += f" OPTIONS ({_format_properties(options)})"
    if partition_by:
        layout += f" PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
    table_ddl = f"{layout} {location_clause} TBLPROPERTIES ({_format_properties({_LAYOUT_PROPERTY: layout})})"

    create_namespace(spark, name.rpartition(".")[0])
    if partition_by:
        staging_table = f"{name}_staged"
        unregister(spark, staging_table)
        spark.sql(f"CREATE TABLE {_quote_identifier(staging_table)} {table_ddl}")
        spark.catalog.recoverPartitions(staging_table)
        unregister(spark, name)
        spark.sql(
            f"ALTER TABLE {_quote_identifier(staging_table)} RENAME TO {quoted_table}"
        )
    elif (
        spark.catalog.tableExists(name)
        and get_table_properties(spark, name).get(_LAYOUT_PROPERTY) == layout
    ):
        spark.sql(f"ALTER TABLE {quoted_table} SET {location_clause}")
    else:
        unregister(spark, name)
        spark.sql(f"CREATE TABLE {quoted_table} {table_ddl}")


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Register `namespace.table` as a view, replacing any existing registration unless the query is unchanged."""
    properties = {_LAYOUT_PROPERTY: sha256(query.encode()).hexdigest()}
    if not (
        spark.catalog.tableExists(name)
        and get_table_properties(spark, name).items() >= properties.items()
    ):
        unregister(spark, name)
        spark.sql(
            f"CREATE VIEW {_quote_identifier(name)} TBLPROPERTIES ({_format_properties(properties)}) AS {query}"
        )


def register_snapshot(
    spark: SparkSession, name: str, iceberg_table: str, properties: Mapping[str, str]
) -> None:
    """Register `namespace.table` as a view pinned to an Iceberg table's current snapshot, ignoring later commits."""
    source_table = _quote_identifier(iceberg_table)
    snapshot_id = (
        spark.sql(f"SELECT snapshot_id FROM {source_table}.refs WHERE name = 'main'")
        .first()
        .snapshot_id
    )
    create_namespace(spark, name.rpartition(".")[0])
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(name)} TBLPROPERTIES ({_format_properties(properties)}) "
        f"AS SELECT * FROM {source_table} VERSION AS OF {snapshot_id}"
    )
