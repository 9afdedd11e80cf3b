"""A failure recovery drill for the daily run, using the archived files."""

import logging
from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime, timedelta, timezone

from tillmart.plans.daily import DailyRun, RunFailed
from tillmart.plans.marts import REGION_MART, Mart
from tillmart.sources.archive import landed_before, restore_folders
from tillmart.sources.tables import ShopTables
from tillmart.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

FIRST_RUN_AT = datetime(2025, 1, 1, tzinfo=timezone.utc)


def run_restart_drill(
    tables: ShopTables,
    processed_location: str,
    first_run_at: datetime,
    fail_after: Mart = REGION_MART,
) -> Iterator[str]:
    """Execute three runs, yielding a stage name after each so the caller can inspect the published tables.

    'first_run' processes the files that landed before `first_run_at`. 'stopped' processes all files
    and fails after writing the `fail_after` mart. 'retried' reruns the failed run.
    """

    def inject_failure(mart: Mart) -> None:
        if mart == fail_after:
            raise InterruptedError(f"stopped by the drill after {mart.name}")

    first_run = DailyRun(
        first_run_at.date(), new_scratch_path(tables.spark), processed_location
    )
    restore_folders(tables, first_run.raw_location, landed_before(first_run_at))
    first_run.execute(tables.spark)
    yield "first_run"

    second_run = replace(
        first_run, logical_date=first_run.logical_date + timedelta(days=1)
    )
    restore_folders(tables, second_run.raw_location, ~landed_before(first_run_at))
    try:
        replace(second_run, retries=0).execute(tables.spark, on_replaced=inject_failure)
    except RunFailed as error:
        log.warning("%s", error)
    yield "stopped"

    second_run.execute(tables.spark)
    yield "retried"
