"""PII erasure (names and emails) for long-inactive accounts. Ids and regions are retained, so marts are unaffected."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, when

from tillmart.functions.dates import utc_date
from tillmart.operators.dimensions import distinct_keys
from tillmart.operators.skew import lookup_join
from tillmart.storage.files import join_path
from tillmart.storage.generations import Generations
from tillmart.storage.scratch import discarding_intermediates, materialize

log = logging.getLogger(__name__)

PII_COLUMNS = ("name", "email")


def _is_recent(df: DataFrame, cutoff: date) -> Column:
    """Return whether a row has an order, signup or account update on or after the cutoff. Never null."""
    if "order_date" in df.columns:
        activity_date = col("order_date")
    elif "changed_at" in df.columns:
        activity_date = greatest("signup_date", utc_date("changed_at"))
    else:
        activity_date = col("signup_date")
    return (activity_date >= cutoff).eqNullSafe(True)


class AccountTables:
    """The customer table and its change feed, stored under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        table_names = ("raw_customers", "customer_updates")
        self._tables = {
            name: Generations(spark, join_path(location, name), keep=1)
            for name in table_names
        }

    def create(self, customers: DataFrame, updates: DataFrame) -> None:
        """Write an initial copy of each table that does not exist yet."""
        for table, df in zip(self._tables.values(), (customers, updates)):
            if table.latest_number() is None:
                table.write(df)

    def erase_inactive(
        self, cutoff: date, order_tables: Sequence[DataFrame]
    ) -> dict[str, int]:
        """Null out inactive accounts' PII, add an `erased` flag and return the erased row count per table.

        An account is active if it has a recent row here or in `order_tables`; a row without an id is active
        if it is itself recent. Ids and dates are unchanged, so rerunning is safe, even after an interruption.

        Files written earlier in this run are deleted. The library does not delete files from previous runs:
        they are reported in a warning and by `leftovers`, and erasure is complete only once they are removed.
        """
        tables, erased_counts = self.read(), {}
        recent_ids = [
            df.filter(_is_recent(df, cutoff)).select("customer_id")
            for df in (*tables.values(), *order_tables)
        ]
        with discarding_intermediates(self.spark):
            active_ids = materialize(
                distinct_keys(reduce(DataFrame.union, recent_ids), "customer_id")
            )
            for name, df in tables.items():
                should_erase = col("is_active").isNull() & ~_is_recent(df, cutoff)
                erasure_columns = {
                    column: when(~should_erase, col(column)) for column in PII_COLUMNS
                } | {"erased": should_erase}
                flagged = lookup_join(
                    df,
                    active_ids.withColumn("is_active", lit(True)),
                    "customer_id",
                    "left",
                )
                redacted = flagged.withColumns(erasure_columns).select(
                    *df.drop("erased").columns, "erased"
                )
                erased_counts[name] = (
                    self._tables[name].write(redacted).filter("erased").count()
                )
                log.info("%s: %d rows are erased", name, erased_counts[name])
        if stale_folders := self.leftovers():
            log.warning(
                "delete these folders of earlier runs, which may still hold erased data: %s",
                stale_folders,
            )
        return erased_counts

    def read(self) -> dict[str, DataFrame]:
        """Return both tables, keyed by name."""
        return {name: table.latest() for name, table in self._tables.items()}

    def leftovers(self) -> list[str]:
        """List the remaining folders of superseded or incomplete generations."""
        return [
            folder for table in self._tables.values() for folder in table.superseded()
        ]
