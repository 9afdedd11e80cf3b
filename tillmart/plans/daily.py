"""The scheduled daily run: refresh the marts, then publish them."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.new_files import refresh_from_new_files
from tillmart.plans.publish import (
    publish_marts,
    publish_raw_folders,
    summarize_published,
)
from tillmart.plans.refresh import MartListener, refresh
from tillmart.storage.tables import PARQUET

log = logging.getLogger(__name__)


class RunFailed(RuntimeError):
    """Raised when a step of the daily run fails after exhausting its retries."""


@dataclass(frozen=True)
class DailyRun:
    """A daily pipeline run. The logical date is only a label and does not filter the raw files.

    The published tables are updated only after all three marts are written. A run that fails earlier
    leaves them pointing at the previous run's files and is safe to rerun. With `new_files_only`,
    order files already aggregated by an earlier incremental run are skipped.
    """

    logical_date: date
    raw_location: str
    processed_location: str
    retries: int = 1
    retry_delay: timedelta = timedelta(minutes=5)
    table_format: str = PARQUET
    new_files_only: bool = False

    @property
    def stamp(self) -> str:
        return self.logical_date.strftime("%Y%m%d")

    def execute(
        self, spark: SparkSession, on_replaced: MartListener | None = None
    ) -> DataFrame:
        """Refresh and publish the marts and return their summary. Raise `RunFailed` if either step fails."""
        locations = self.raw_location, self.processed_location
        refresh_fn = refresh_from_new_files if self.new_files_only else refresh
        self._step(
            "refresh",
            lambda: refresh_fn(spark, *locations, self.table_format, on_replaced),
        )
        self._step("publish", lambda: self._publish(spark))
        return summarize_published(spark)

    def _publish(self, spark: SparkSession) -> None:
        publish_raw_folders(spark, self.raw_location)
        publish_marts(spark, self.processed_location, self.stamp, self.table_format)

    def _step(self, name: str, action: Callable[[], object]) -> None:
        for retries_left in range(self.retries, -1, -1):
            try:
                action()
            except Exception as error:
                if not retries_left:
                    raise RunFailed(
                        f"run {self.stamp} failed in its {name} step: {error}"
                    ) from error
                log.warning(
                    "run %s: %s failed, next try in %s: %s",
                    self.stamp,
                    name,
                    self.retry_delay,
                    error,
                )
                time.sleep(self.retry_delay.total_seconds())
            else:
                log.info("run %s: %s succeeded", self.stamp, name)
                return
