"""Validate and run untrusted SQL.

Validation uses Spark's own parser and analyzer, so comments and string literals cannot
hide a statement or be mistaken for one.
"""

import json
import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import timedelta
from threading import Event, Thread

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from tillmart.schemas import (
    ANALYST_RAW_NAMESPACE,
    MART_NAMESPACE,
    PUBLISHED_NAMESPACE,
    RAW_NAMESPACE,
)
from tillmart.storage.catalog import quoted

SALES_NAMESPACES = (
    RAW_NAMESPACE,
    ANALYST_RAW_NAMESPACE,
    MART_NAMESPACE,
    PUBLISHED_NAMESPACE,
)

_SESSION_CONF = {
    # Ad-hoc joins are not salted, so rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.scripting.enabled": "false",
    "spark.sql.variable.substitute": "false",
}
# Query plan nodes that can run Java methods or shell commands.
_UNSAFE_NODES = ("CallMethodViaReflection", "TryReflect", "ScriptTransformation")
_SKIPPABLE_PREFIX_PATTERN = r"(?:[\s(]|--[^\r\n]*+)*+"
_SELECT_PREFIX_PATTERN = re.compile(
    rf"{_SKIPPABLE_PREFIX_PATTERN}(?:/\*.*?\*/{_SKIPPABLE_PREFIX_PATTERN})?(?:SELECT|WITH)\b",
    re.IGNORECASE | re.DOTALL,
)


class NotReadOnlyError(ValueError):
    """Raised when the SQL is not a single read-only query over the allowed tables."""


class ReadOnlySql:
    """An isolated Spark session that shares the caller's catalog and runs only read-only queries."""

    def __init__(
        self, spark: SparkSession, namespaces: Collection[str] = SALES_NAMESPACES
    ):
        self._namespaces = {namespace.lower() for namespace in namespaces}
        self._session = spark.newSession()
        inherited_conf = {
            key: value
            for key, value in spark.conf.getAll.items()
            if spark.conf.isModifiable(key)
        }
        for key, value in (inherited_conf | _SESSION_CONF).items():
            self._session.conf.set(key, value)

    def accept_paths_under(self, project: str) -> None:
        """Register a warehouse-style alias for each table: `project.namespace.table` in one pair of backticks."""
        for namespace in filter(self._session.catalog.databaseExists, self._namespaces):
            for table in self._session.catalog.listTables(namespace):
                if not table.isTemporary:
                    name = f"{namespace}.{table.name}"
                    self._session.table(name).createOrReplaceTempView(
                        quoted(f"{project}.{name}")
                    )

    @contextmanager
    def time_limit(self, timeout: timedelta) -> Iterator[None]:
        """Cancel the Spark jobs that this thread runs in the block once `timeout` has elapsed."""
        sc = self._session.sparkContext
        tag = f"time-limit-{uuid.uuid4().hex}"
        finished = Event()

        def cancel_on_timeout() -> None:
            wait_seconds = timeout.total_seconds()
            # Keep cancelling: a query runs as several jobs, and the timeout may expire between two of them.
            while not finished.wait(wait_seconds):
                sc.cancelJobsWithTag(tag)
                wait_seconds = 1

        sc.addJobTag(tag)
        Thread(target=cancel_on_timeout, daemon=True).start()
        try:
            yield
        finally:
            finished.set()
            sc.removeJobTag(tag)

    def query(self, sql_text: str) -> DataFrame:
        """Return the full result of a single SELECT or WITH ... SELECT as a lazy DataFrame.

        Raises `NotReadOnlyError` for anything else, or Spark's own error for an unresolved name.
        """
        if not _SELECT_PREFIX_PATTERN.match(sql_text):
            raise NotReadOnlyError("expected one SELECT query")
        try:
            # DESCRIBE QUERY accepts only a single query and does not execute it.
            self._session.sql(f"DESCRIBE QUERY {sql_text}")
        except ParseException as error:
            raise NotReadOnlyError(
                f"expected one SELECT query: {error.getMessage()}"
            ) from None
        result = self._session.sql(sql_text)
        json.loads(
            result._jdf.queryExecution().analyzed().toJSON(),
            object_hook=self._check_node,
        )
        return result

    def _check_node(self, node: dict) -> None:
        if str(node.get("class")).endswith(_UNSAFE_NODES):
            raise NotReadOnlyError("a query may not call Java methods or run scripts")
        if (
            str(node.get("product-class")).endswith(".AliasIdentifier")
            and node["qualifier"]
        ):
            namespace = str(node["qualifier"]).strip("[]").split(", ")[-1]
            if namespace.lower() not in self._namespaces:
                raise NotReadOnlyError(
                    f"tables in {namespace} are not open to ad-hoc queries"
                )
