"""Registry of jobs by name. Each job takes a SparkSession and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillmart.adhoc import jobs as adhoc
from tillmart.changes import jobs as changes
from tillmart.estimates import jobs as estimates
from tillmart.graphs import jobs as graphs
from tillmart.ingest import jobs as ingest
from tillmart.models import jobs as models
from tillmart.plans import jobs as plans
from tillmart.quality import jobs as quality
from tillmart.reports import jobs as reports
from tillmart.streaming import jobs as streaming

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: member
    for module in (
        plans,
        adhoc,
        ingest,
        reports,
        quality,
        changes,
        streaming,
        graphs,
        estimates,
        models,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
