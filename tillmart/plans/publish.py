"""Publish tables to the catalog under the names that analysts query."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from tillmart.functions import money
from tillmart.operators.columns import aggregate_per_column
from tillmart.plans.marts import MARTS, Mart
from tillmart.schemas import (
    ANALYST_RAW_NAMESPACE,
    PUBLISHED_NAMESPACE,
    RAW_NAMESPACE,
    RAW_TABLE_SCHEMAS,
)
from tillmart.sources.delimited import register_raw_table
from tillmart.sources.tables import ShopTables
from tillmart.storage import catalog
from tillmart.storage.files import join_path
from tillmart.storage.generations import Generations
from tillmart.storage.tables import ICEBERG, PARQUET

_RUN_PROPERTY = "tillmart.run_stamp"


def published_name(mart: Mart) -> str:
    """Return the qualified table name that exposes a mart as of the last successful daily run."""
    return f"{PUBLISHED_NAMESPACE}.{mart.name}"


def publish_raw_tables(tables: ShopTables) -> list[str]:
    """Register orders, customers and products in `sales` and `sales_raw`, and return their qualified names."""
    names = []
    for namespace in (RAW_NAMESPACE, ANALYST_RAW_NAMESPACE):
        for table, schema in RAW_TABLE_SCHEMAS.items():
            names.append(f"{namespace}.{table}")
            catalog.register_external_table(
                tables.spark, names[-1], tables.path(f"raw_{table}"), schema
            )
    return names


def publish_raw_folders(spark: SparkSession, raw_location: str) -> None:
    """Register the orders, customers and products CSV folders in the analyst-facing `sales_raw` namespace."""
    for table in RAW_TABLE_SCHEMAS:
        register_raw_table(spark, table, raw_location, ANALYST_RAW_NAMESPACE)


def _publications(spark: SparkSession, processed_location: str) -> Generations:
    """Return the publication log: a single-row generation per successful run, with its stamp and mart paths."""
    schema = ", ".join(
        f"{column} string" for column in ("run_stamp", *(mart.name for mart in MARTS))
    )
    return Generations(spark, join_path(processed_location, "publications"), schema)


def _register_published_tables(
    spark: SparkSession, publication: Mapping[str, str]
) -> None:
    for mart in MARTS:
        catalog.register_external_table(
            spark,
            published_name(mart),
            publication[mart.name],
            spark.table(mart.table).schema,
        )
        catalog.set_table_properties(
            spark, published_name(mart), {_RUN_PROPERTY: publication["run_stamp"]}
        )


def publish_marts(
    spark: SparkSession,
    processed_location: str,
    run_stamp: str,
    table_format: str = PARQUET,
) -> None:
    """Point the published tables at the current version of each mart and tag them with `run_stamp`.

    Parquet marts are pinned to their latest generation folder, Iceberg marts to their current snapshot.
    """
    if table_format == ICEBERG:
        for mart in MARTS:
            catalog.register_snapshot(
                spark, published_name(mart), mart.table, {_RUN_PROPERTY: run_stamp}
            )
        return
    publication = {"run_stamp": run_stamp}
    for mart in MARTS:
        publication[mart.name] = Generations(
            spark, join_path(processed_location, mart.name)
        ).latest_folder()
    record = spark.range(1, numPartitions=1).select(
        *(lit(value).alias(key) for key, value in publication.items())
    )
    _publications(spark, processed_location).write(record)
    _register_published_tables(spark, publication)


def register_existing_tables(
    spark: SparkSession,
    raw_location: str | None = None,
    processed_location: str | None = None,
) -> None:
    """Register tables over the files from earlier runs, for sessions without a persistent catalog."""
    if raw_location:
        publish_raw_folders(spark, raw_location)
    if processed_location:
        for mart in MARTS:
            generations = Generations(spark, join_path(processed_location, mart.name))
            catalog.register_external_table(
                spark,
                mart.table,
                generations.latest_folder(),
                generations.latest().schema,
            )
        if (
            publication := _publications(spark, processed_location)
            .latest_or_empty()
            .first()
        ):
            _register_published_tables(spark, publication.asDict())


def summarize_published(spark: SparkSession) -> DataFrame:
    """Return one row per published mart with its run stamp, row count and column totals."""

    def summarize_mart(mart: Mart) -> DataFrame:
        name = published_name(mart)
        counts = [
            (
                F.sum(column) if column in mart.measures else lit(None).cast("long")
            ).alias(column)
            for column in ("total_orders", "units_sold")
        ]
        return spark.table(name).select(
            lit(mart.name).alias("table_name"),
            lit(catalog.get_table_properties(spark, name)[_RUN_PROPERTY]).alias(
                "run_stamp"
            ),
            count("*").alias("row_count"),
            *counts,
            money.to_dollars(money.total(money.to_cents("total_revenue"))).alias(
                "total_revenue"
            ),
        )

    return reduce(DataFrame.unionByName, map(summarize_mart, MARTS))


def list_columns(spark: SparkSession, table_names: Sequence[str]) -> DataFrame:
    """Return one row per column of the given tables, with the row count and non-null count.

    A table registered in several namespaces with the same schema and files is scanned only once.
    """
    namespaces_by_table = defaultdict(list)
    for name in table_names:
        (namespace, table), df = name.split("."), spark.table(name)
        namespaces_by_table[
            table, df.schema.simpleString(), frozenset(df.inputFiles())
        ].append(namespace)

    def profile_columns(table: str, namespaces: list[str]) -> DataFrame:
        df = spark.table(f"{namespaces[0]}.{table}")
        column_stats = aggregate_per_column(
            table, df, lambda column: {"filled_count": count(column)}
        )
        return column_stats.select(explode(lit(namespaces)).alias("namespace"), "*")

    return reduce(
        DataFrame.unionByName,
        (
            profile_columns(key[0], namespaces)
            for key, namespaces in namespaces_by_table.items()
        ),
    )
